import random
import re

from farebox.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width):
    """Covered words by comparing every window with every other."""
    smallest = {}
    words = [WORD.findall(text or "") for _, text in rows]
    for (doc, _), w in zip(rows, words):
        if doc is not None:
            for i in range(len(w) - width + 1):
                window = tuple(w[i : i + width])
                smallest[window] = min(smallest.get(window, doc), doc)
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        if doc is not None:
            for i in range(len(w) - width + 1):
                if smallest[tuple(w[i : i + width])] < doc:
                    gone.update(range(i, i + width))
        out.append((doc, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return sorted(out, key=repr)


def found(spark, rows, width):
    df = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, hashes string, N_Words int")
    out = remove_repeats(df, width=width)
    assert out.columns == ["doc_id", "text", "hashes", "n_words", "n_removed"]
    return sorted(((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in out.collect()), key=repr)


def test_equals_comparison_of_all_windows(spark):
    rng = random.Random(5)
    shared = [" ".join(rng.choice("abcdef") for _ in range(20)) for _ in range(3)]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choice(["a", "b", "ö", "日本", "e f"]) for _ in range(rng.randrange(15))) for _ in range(3)]
        if i % 3:
            parts.insert(1, rng.choice(shared))
        rows.append((i * 2**33 - 7, rng.choice([" ", "\n", "\t \r\n"]).join(parts)))
    assert found(spark, rows, 4) == expected(rows, 4)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}" for i in range(200_000))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a b c d"), (4, "a b c d"), (5, "x a b c d"), (None, "a b c d"), (6, long), (7, long), (7, "a b")]
    assert found(spark, rows, 4) == expected(rows, 4)


def test_clean_text_is_unchanged_and_empty_input_is_empty(spark):
    df = spark.createDataFrame([(1, " one\n two  three ")], "doc_id long, text string")
    assert remove_repeats(df, width=2).first().text == " one\n two  three "
    assert remove_repeats(df.limit(0)).collect() == []
