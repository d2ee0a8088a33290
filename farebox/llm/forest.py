"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits vectors again and again at the median of a random direction. Vectors
near a split go to both sides, so that a close pair is seldom parted, and each
tree draws other directions, so that hardly any pair is parted in all of them. Only
vectors of one leaf are compared, by exact cosine.

Equal vectors are one class with a count, and pairs are never written out: a leaf
returns for each class how many vectors it links with there, and one link towards
its group. A pair that meets in several leaves counts in the first. Leaves that
are still too large are dealt in blocks, and every block meets every other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.columns import map_texts
from farebox.llm.components import connected_components
from farebox.llm.scratch import Scratch
from farebox.llm.vectors import usable
from farebox.operators.enrich import checked_broadcast

TREES = 6
LEAF_VECTORS = 1024
#: Vectors that the splits are fitted on; all vectors are then sent down the trees.
FIT_VECTORS = 1 << 16
_LEAST_FIT = 8


class Tree(NamedTuple):
    """A direction for each level, and the split of each node; node n has the
    children 2n and 2n + 1, the root is 1."""

    directions: np.ndarray
    splits: np.ndarray


def unit_vectors(rows: list) -> np.ndarray:
    """Vectors of one length, scaled to length one; extreme values don't overflow."""
    vectors = np.array(rows, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_forest(sample: list[list[float]], depth: int, trees: int) -> list[Tree]:
    """Fit the splits of all trees. A node is split where its part of the sample has
    its median, down to a few vectors."""
    longest = max(map(len, sample), default=1)
    units = np.zeros((len(sample), longest))
    for size in {*map(len, sample)}:
        at = [i for i, v in enumerate(sample) if len(v) == size]
        units[at, :size] = unit_vectors([sample[i] for i in at])
    depth = min(depth, int(math.log2(max(1, len(sample) / _LEAST_FIT))))
    forest = []
    for tree in range(trees):
        directions = np.random.default_rng(tree).normal(size=(longest, depth))
        directions /= np.linalg.norm(directions, axis=0)
        splits, node = np.zeros(1 << depth), np.ones(len(units), np.int64)
        for level in range(depth):
            along = units @ directions[:, level]
            order = np.lexsort((along, node))
            first = np.searchsorted(node[order], np.arange(1 << level, (2 << level) + 1))
            middle = np.minimum((first[:-1] + first[1:]) // 2, len(units) - 1)
            splits[1 << level : 2 << level] = along[order][middle[: 1 << level]]
            node = 2 * node + (along >= splits[node])
        forest.append(Tree(directions, splits))
    return forest


def find_leaves(units: np.ndarray, depth: np.ndarray, forest: list[Tree], spill: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that a vector reaches, given how deep each goes."""
    rows, leaves = [], []
    for number, (directions, splits) in enumerate(forest):
        along = units @ directions[: units.shape[1]]
        row, node = np.arange(len(units)), np.ones(len(units), np.int64)
        for level in range(directions.shape[1]):
            deeper = depth[row] > level
            past = along[row, level] - splits[node % len(splits)]
            left, right = deeper & (past < spill), deeper & (past >= -spill)
            row, node = (np.concatenate([x[~deeper], y[left], z[right]]) for x, y, z in ((row, row, row), (node, 2 * node, 2 * node + 1)))
        # Without a split, all trees are the same leaf.
        own = (node > 1) | (number == 0)
        rows.append(row[own])
        leaves.append(np.where(node > 1, number << 40 | node, 0)[own])
    return np.concatenate(rows), np.concatenate(leaves)


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        front = np.array([start]) if root[start] < 0 else np.zeros(0, int)
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root


def compare_leaf(units: np.ndarray, block: np.ndarray, leaf: int, leaves: list[np.ndarray], least: float) -> np.ndarray:
    """Which vectors of a leaf are linked and have met in no earlier leaf. Of two
    blocks, only vectors of different ones are compared."""
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(axis=1))
    if len(some):
        member = np.repeat(some, [len(leaves[i]) for i in some])
        code = np.concatenate([leaves[i] for i in some])
        member, code = member[code < leaf], code[code < leaf]
        order = np.argsort(code, kind="stable")
        for met in np.split(member[order], np.flatnonzero(np.diff(code[order])) + 1):
            if len(met) > 1:
                linked[np.ix_(met, met)] = False
    return linked


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link if they have the same label and length and a cosine of ``least`` or
    more. ``n_links`` counts the vectors that a row links with, ``component_id`` is the
    smallest id reachable over links, its own included, and ``kept`` marks the row that
    has it. Rows whose label is NULL, or whose vector is NULL, all zeros or holds NULL
    or non-finite components, link with nothing. Repeated rows are vectors of their
    own. Rows without an id link like others but never name a group.
    """
    scratch = Scratch(vectors.sparkSession)
    # Adding zero turns a negative zero into the usual one.
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.expr(f"transform({vector}, x -> x + float(0))").alias("v"))
    rows = rows.withColumn("class", F.when(F.expr(f"label is not null and {usable('v')}"), F.xxhash64("label", "v")))
    classes = rows.where("class is not null").groupBy("class", "label", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    classes = scratch.write(classes.withColumn("size", F.size("v")))

    sizes = scratch.write(classes.groupBy("label", "size").agg(F.count("*").alias("n")))
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    fit = classes.where(F.pmod("class", F.lit(max(1, (total or 0) // FIT_VECTORS))) == 0).select("v")
    forest = grow_forest([r.v for r in fit.collect()], math.ceil(math.log2(max(1, (largest or 0) / LEAF_VECTORS))), TREES)
    depth = F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("n") / LEAF_VECTORS))).cast("int")
    deep = classes.join(checked_broadcast(sizes.select("label", "size", depth.alias("depth"))), ["label", "size"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, size, depth = batch["v"].to_pylist(), batch["size"].to_numpy(), batch["depth"].to_numpy()
            leaves: list = [None] * len(batch)
            for length in np.unique(size):
                at = np.flatnonzero(size == length)
                # Half of what a pair at the threshold usually differs by in one direction.
                spill = math.sqrt((2 - 2 * least) / length) / 2
                row, leaf = find_leaves(unit_vectors([listed[i] for i in at]), depth[at], forest, spill)
                order = np.argsort(row, kind="stable")
                for i, own in zip(at, np.split(leaf[order], np.flatnonzero(np.diff(row[order])) + 1)):
                    leaves[i] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    deep = deep.select("class", "label", "size", "v", "copies", "depth")
    routed = scratch.write(map_texts(deep, route, deep.withColumn("leaves", F.array(F.lit(0).cast("long"))).schema))
    at_leaf = ["label", "size", "leaf"]
    full = routed.select("label", "size", F.explode("leaves").alias("leaf")).groupBy(*at_leaf).count().where(F.col("count") > 2 * LEAF_VECTORS)
    full = scratch.write(full.select(*at_leaf, F.ceil(F.col("count") / LEAF_VECTORS).alias("blocks")))
    placed = routed.withColumn("leaf", F.explode("leaves")).join(checked_broadcast(full), at_leaf, "left").fillna(1, ["blocks"])
    placed = placed.withColumn("block", F.pmod("class", "blocks"))
    meets = F.expr("transform(sequence(0L, blocks - 1), other -> least(block, other) * blocks + greatest(block, other))")
    placed = placed.withColumn("pair", F.explode(meets)).select(*at_leaf, "pair", "block", "class", "copies", "v", "leaves")

    def compare(group: pa.Table) -> pa.Table:
        copies, names = group["copies"].to_numpy(), group["class"].to_numpy()
        leaves = [np.array(x) for x in group["leaves"].to_pylist()]
        blocks = group["block"].to_numpy()
        linked = compare_leaf(unit_vectors(group["v"].to_pylist()), blocks, group["leaf"][0].as_py(), leaves, least)
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        return pa.table({"class": names[some], "links": linked @ copies[some], "root": names[some][_groups(linked)]})

    found = scratch.write(placed.groupBy(*at_leaf, "pair").applyInArrow(compare, "class long, links long, root long"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    edges = found.where("class != root").select(F.greatest("class", "root").alias("a"), F.least("class", "root").alias("b"))
    roots = connected_components(edges, scratch).select(F.col("a").alias("class"), F.col("b").alias("root"))
    linked = classes.select("class", "copies", "least_id").join(links, "class", "left").where("copies > 1 or links > 0")
    linked = linked.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = scratch.write(linked.join(named, "root").select("class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"))
    out = rows.select("vec_id", "class").join(linked, "class", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.equal_null("vec_id", component).alias("kept"))
