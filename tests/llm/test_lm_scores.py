import math
import random
from collections import Counter

import pytest

from farebox.llm import lm_scores


def plain_scores(rows, order):
    words = [(i, (t or "").split()) for i, t in rows]
    times = Counter(tuple(t[at : at + n]) for _, t in words for n in range(1, order + 1) for at in range(len(t) - n + 1))
    total = sum(len(t) for _, t in words)

    def score(ngram):
        if len(ngram) == 1:
            return math.log(max(times[ngram] - 1, 0.5) / max(total - 1, 1))
        if times[ngram] > 1:
            return math.log((times[ngram] - 1) / (times[ngram[:-1]] - 1))
        return math.log(0.4) + score(ngram[1:])

    out = {}
    for i, t in words:
        n, s = out.get(i, (0, 0.0))
        out[i] = (n + len(t), s + sum(score(tuple(t[max(0, at - order + 1) : at + 1])) for at in range(len(t))))
    return out


def check(spark, rows):
    out = lm_scores.score_documents(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")).collect()
    want = plain_scores(rows, 3)
    assert len(out) == len(want)
    for r in out:
        n, score = want[r.doc_id]
        assert r.n_words == n and (r.mean_log_score is None) == (n == 0)
        assert r.log_score == pytest.approx(score, abs=1e-6)


@pytest.mark.parametrize("words", [1_500_000, 1000])
def test_equals_plain_counting(spark, monkeypatch, words):
    monkeypatch.setattr(lm_scores, "BLOCK_WORDS", words)
    monkeypatch.setattr(lm_scores, "PART_WORDS", words)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(2500)] + ["the"] * 600 + ["of"] * 600 + ["é"]
    rows = [(i * 3, " ".join(rng.choice(words) for _ in range(rng.randrange(90)))) for i in range(300)] + [(1, None), (2, " "), (5, "the"), (5, "of the")]
    check(spark, rows)


def test_rare_words_of_a_large_vocabulary_keep_their_own_counts(spark):
    rng = random.Random(8)
    check(spark, [(i, " ".join(f"w{rng.randrange(400_000)}" for _ in range(1000))) for i in range(300)])


def test_common_text_scores_higher_and_empty_table(spark):
    rows = [(i, "a common phrase that many texts repeat") for i in range(50)] + [(99, "many phrase texts a that repeat common")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.mean_log_score for r in lm_scores.score_documents(df).collect()}
    assert scores[0] > scores[99] + 1
    assert lm_scores.score_documents(df.limit(0)).collect() == []
