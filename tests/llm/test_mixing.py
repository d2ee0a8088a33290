import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm.mixing import mix_sources, word_count


def plain_targets(sizes, shares=(5, 2, 1), most=3):
    """Hand out the sum by share; cap and share the excess again until it fits."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    share = {s: shares[i % len(shares)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(share[s] for s in free)
        over = {s for s in free if level * share[s] > most * sizes[s]}
        if not over:
            return target | {s: level * share[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "Z", "é", "𝄞", None, ""]), rng.choice([0, 1, 7, 400, None]), rng.random()) for i in range(900)]
    rows += [(1000, "tiny", 3, 1.0), (1001, "none", 0, None), rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, target double")
    out = mix_sources(df, buckets=16, weight=None).collect()
    assert len(out) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[1]] += r[2] or 0
    want = plain_targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * (r.size or 0)
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 0.5
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(df.repartition(7), buckets=16).collect()))


def test_whole_epochs_come_first_and_better_documents_earlier(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "small").otherwise("x").alias("source"), F.lit(10).alias("size"), F.when(F.col("id") % 8 < 4, 9.0).otherwise(1.0).alias("w"))
    out = mix_sources(df, weight="w").collect()
    small = [r for r in out if r.source == "small"]
    assert {r.taken // 10 for r in small} <= {2, 3}
    extra = [r.w for r in small if r.taken == 30]
    assert extra.count(9.0) > 1.3 * extra.count(1.0)


def test_words_and_empty_input(spark):
    df = spark.createDataFrame([(None,), ("",), (" a\tb c\r\nd ",)], "text string")
    assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [0, 0, 3]
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).collect() == []
