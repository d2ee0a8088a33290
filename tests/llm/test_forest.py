import numpy as np
import pytest

from farebox.llm import forest


def plain_links(rows, least=0.93):
    """(id, links, smallest id reachable, whether it is its own) by comparing all pairs."""
    good = [label is not None and v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v, label in rows]
    units = [np.array(v) / np.linalg.norm(v) if g else None for (_, v, _), g in zip(rows, good)]
    near = [[i != j and good[i] and good[j] and a[2] == b[2] and len(a[1]) == len(b[1]) and units[i] @ units[j] >= least for j, b in enumerate(rows)] for i, a in enumerate(rows)]
    near = np.array(near)
    name = np.array([r[0] for r in rows])
    while True:
        new = np.array([min([name[i], *name[near[i]]]) for i in range(len(rows))])
        if (new == name).all():
            return [(r[0], int(near[i].sum()), int(name[i]), bool(r[0] == name[i])) for i, r in enumerate(rows)]
        name = new


def made_up(rng, count, size=16):
    centres = rng.normal(size=(count // 12, size))
    return [(i, (centres[i % len(centres)] + 0.25 * rng.normal(size=size)).astype(np.float32).tolist(), i % 3) for i in range(count)]


@pytest.mark.parametrize("leaf, count", [(1024, 300), (60, 1200)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, leaf, count):
    monkeypatch.setattr(forest, "LEAF_VECTORS", leaf)
    rng = np.random.default_rng(2)
    rows = made_up(rng, count)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 15, [1.0] * 16, [2.0] * 16, [1.0] * 16, [0.0, 1.0], [-0.0, 1.0]]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, rows[0][1], None), (6001, rows[0][1], rows[0][2]), (6002, rows[0][1], 7), rows[4]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    want, out = sorted(plain_links(rows)), sorted(map(tuple, forest.near_duplicate_vectors(df).collect()))
    assert sum(n for _, n, _, _ in want) > 500
    assert len(out) == len(want)
    # A pair may be parted in every tree, if seldom. None may be made up.
    assert all(a[0] == b[0] and a[1] <= b[1] for a, b in zip(out, want))
    assert sum(a[1] for a in out) >= 0.999 * sum(b[1] for b in want)
    if leaf == 1024:
        assert out == want


def test_a_large_group_of_near_copies_is_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_VECTORS", 50)
    rng = np.random.default_rng(3)
    rows = [(i, (np.ones(8) + 0.01 * rng.normal(size=8)).tolist(), "x") for i in range(10, 410)]
    rows += [(i, [1.0] * 8, "x") for i in range(500, 700)] + [(i, [-1.0] * 4 + [1.0] * 4, "x") for i in range(700, 703)]
    out = forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted(map(tuple, out)) == [(i, 599, 10, i == 10) for i in [*range(10, 410), *range(500, 700)]] + [(i, 2, 700, i == 700) for i in range(700, 703)]


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 1.0], 1), (4, [1.0, 1.0], 1), (None, [1.0, -1.0], 1)], "vec_id long, embedding array<float>, label int")
    out = forest.near_duplicate_vectors(df).collect()
    assert sorted(map(tuple, out), key=str) == [(4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False)]
    assert forest.near_duplicate_vectors(df.limit(0)).collect() == []
