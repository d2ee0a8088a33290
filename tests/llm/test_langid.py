import random

from farebox.llm.langid import fit_languages, identify_languages

SYLLABLES = {"xa": ["the", "ing", "er", "and", "ou"], "xb": ["ção", "ão", "de", "que", "lh"], "xc": ["sch", "ung", "ein", "ü", "zu"]}


def made_up_text(rng, lang, n):
    """Text of an invented language, made of its syllables."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_and_rejection(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(1, 200)), lang) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id < 300"), per_language=50)
    assert sorted(set(model.languages)) == sorted(SYLLABLES) and len(model.languages) == 9
    out = identify_languages(df.where("doc_id >= 300"), model).collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.98 * len(out)
    assert not any(r.rejected for r in out) and all(0 < r.score <= 1 for r in out)


def test_odd_texts(spark):
    rng = random.Random(4)
    train = [(i, made_up_text(rng, lang, 80), lang) for i, lang in enumerate([*SYLLABLES] * 10)] + [(None, None, None), (99, None, "xa"), (98, "1 2", "xb"), (97, "a", None)]
    df = spark.createDataFrame(train, "doc_id long, text string, lang string")
    model = fit_languages(df)
    texts = [None, "", "12 — 3!", "日本語の文章です", "the", "THE AND " * 200_000, "the", "…😀"]
    odd = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, Score double")
    out = identify_languages(odd, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in out] == ["und"] * 3 + [out[3].lang_pred, "xa", "xa", "xa", "und"]
    assert out[3].lang_pred in SYLLABLES
    assert [r.rejected for r in out] == [True, True, True, True, False, False, False, True]
    none = fit_languages(df.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, none).collect()} == {("und", 0.0)}
    assert identify_languages(odd.limit(0), model).collect() == []
