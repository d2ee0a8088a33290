import hashlib
import math
import random

from farebox.llm.clusters import cluster_vectors


def plain_clusters(rows, clusters, rounds, length):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in starts[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {n: sum(d for _, d, m in found if m == n) for n in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, d, n in found]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")


def test_equals_plain_rounds(spark):
    rng = random.Random(4)
    # Eighths are exact in single precision.
    rows = [(i, [rng.randrange(-16, 16) / 8 + (i % 5) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (None, rows[9][1]), (400, None), (401, []), (402, [1.0] * 5), (403, [None] * 6), (404, [float("nan")] * 6), (405, [float("inf")] * 6)]
    out = cluster_vectors(frame(spark, rows), clusters=9, length=6).collect()
    assert sorted(map(tuple, out), key=str) == sorted(plain_clusters(rows, 9, 5, 6), key=str)


def test_few_none_and_huge_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, -1.0]), (3, [0.0, -1.0])]
    out = cluster_vectors(frame(spark, rows), length=2).collect()
    assert sorted(map(tuple, out)) == sorted(plain_clusters(rows, 40, 5, 2))
    assert cluster_vectors(frame(spark, rows).limit(0)).collect() == []
    far = cluster_vectors(frame(spark, [*rows, (4, [3e38, -3e38])]), clusters=1, length=2).collect()
    assert len(far) == 4 and all(r.distance > 0 for r in far)
