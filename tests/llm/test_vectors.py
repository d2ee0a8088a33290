import numpy as np

from farebox.llm import vectors
from farebox.llm.vectors import beam_search, build_graph, nearest_vectors


def brute_force(rows, queries, k):
    """All cosines in double precision, ties to the smaller id."""
    usable = {i: np.array(v, np.float64) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in usable:
            scores = [(-(usable[q] @ v) / (np.linalg.norm(usable[q]) * np.linalg.norm(v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in scores)[:k]]
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + 0.7 * rng.normal(size=24)).astype(np.float32).tolist()) for i in range(9000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = brute_force(rows, range(0, 9000, 50), 5)
    found = {}
    for r in nearest_vectors(df, df.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values()) and len(found) == 180
    hits = sum(len({i for i, _ in found[q].values()} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * 180


def some_points(count, size):
    """Distinct vectors of length one."""
    points = np.random.default_rng(2).normal(size=(count, size)).astype(np.float32)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_kept_neighbours_lead_in_different_directions():
    points = some_points(600, 16)
    edges, _ = build_graph(points, degree=8, beam=20, margin=1.4)
    between = 1 - points.astype(np.float64) @ points.T
    for node, row in enumerate(edges):
        row = row[row >= 0]
        away = between[node, row]
        assert len(row) and node not in row and len(set(row)) == len(row) and (np.diff(away) > -1e-6).all()
        assert all((1.4 * between[near, row[i + 1 :]] > away[i + 1 :] - 1e-6).all() for i, near in enumerate(row))


def test_search_looks_up_known_distances():
    points = some_points(600, 16)
    edges, start = build_graph(points)
    found, away = beam_search(points, edges, start, points[:50], 30)
    # Only the start point is left to compute with.
    unknown = np.full_like(points, np.nan)
    unknown[start] = points[start]
    known = 1 - np.einsum("id,jd->ij", points[:50], points)
    again, away_again = beam_search(unknown, edges, start, points[:50], 30, known)
    assert (found == again).all() and np.allclose(away, away_again, atol=1e-6)


def test_queries_in_several_steps_and_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 40)
    monkeypatch.setattr(vectors, "SEARCH_ROWS", 7)
    found = {}
    for r in nearest_vectors(df, df.where("vec_id % 3 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = brute_force(rows, range(0, 300, 3), 5)
    hits = sum(len(set(found[q]) & {i for i, _ in want[q]}) for q in want)
    assert len(found) == 100 and hits >= 0.99 * 500


def test_odd_vectors_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(30, 0, -1)] + [(50, [1.0, 2.0, 0.5]), (100, [-1.0, 0.0, 0.0]), (150, [0.0, 0.0, 0.0]), (200, None)]
    rows += [(250, [nan, 1.0, 1.0]), (300, [None, 1.0, 1.0]), (350, [inf, 1.0, 1.0]), (400, [1.0, 2.0]), (450, []), (500, [1e30, 2e30, 0.5e30]), (50, [1.0, 2.0, 0.5])]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, score double")
    found = {}
    for r in nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    assert found[50] == found[500] == [(i, 1.0) for i in range(1, 6)]
    assert len(found[100]) == 5 and sorted(found) == [50, 100, 500]
    assert nearest_vectors(df.limit(0), df).collect() == []


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(df, df.where("vec_id = 1 or vec_id is null")).orderBy("query_id", "rank").collect()
    # Both vectors of id 1 ask, and neither finds the other.
    assert [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 0.707107), (1, 3, 3, 0.707107), (1, 4, 2, 0.0)]
