import math
import random
import re
from collections import Counter

import pytest

from farebox.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    terms = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    having = Counter(word for _, t in terms for word in t)
    wanted = {}
    for i, t in queries:
        wanted.setdefault(i, set()).update(terms_of(t))
    out = []
    for item, words in wanted.items():
        scores = []
        for i, t in terms:
            m = 100 - 50 + 50 * t.total() * n_docs // n_terms
            weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) for w in words}
            score = sum(weight[w] * (1_000_000_000 * t[w] // (1000 * t[w] + 20 * m)) for w in words)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block, bits", [(1 << 22, 12), (500, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, block, bits):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "SLOT_BITS", bits)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["the", "The", "of", "É", "é", "x_y", "a-b"] * 20
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(120)))) for i in range(700)]
    docs += [(1000 + i, docs[i][1]) for i in range(40)] + [(3, "the w1"), (None, "w2 w3"), (2000, None), (2001, "..."), (2002, "the " * 30000)]
    queries = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(30)]
    queries += [(4, "w7 w8"), (None, "w9 of"), (90, None), (91, "?!"), (92, "unseen")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    out = search.rank_documents(df, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    assert sorted(map(tuple, out), key=str) == sorted(plain_ranking(docs, queries, 7), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "A")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search.rank_documents(docs, queries).collect()] == [("q", 1, 1)]
    assert search.rank_documents(docs.limit(0), queries).collect() == []
    assert search.rank_documents(docs, queries.limit(0)).collect() == []
