"""Approximate nearest neighbours by a robustly pruned graph in every shard.

Distinct vectors are dealt over shards of bounded size. Each shard becomes a
directed graph: a greedy search from the shard's centre proposes neighbours for
each vector, and of these an edge is kept only if no kept neighbour is nearer to
its end by a margin, so that the few edges lead in different directions. A
query runs a beam search through every shard, and the best of all shards win.
Scores are exact cosines of the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.scratch import Scratch

SHARD_VECTORS = 4096
QUERY_BLOCK = 1 << 14  # queries that share one copy of a shard
SEARCH_ROWS = 512  # queries that advance together
DEGREE = 24
BEAM = 48
SEARCH_BEAM = 128
MARGIN = 1.4  # on squared distances


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision; scaling by the largest
    component first keeps extreme values from overflowing."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def beam_search(
    points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int, distances: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points found for each query, nearest first, and their distances
    (one minus the cosine); missing ones are -1 at an infinite distance.

    All queries advance together: each expands its nearest point not yet
    expanded, until none is left in any beam. ``distances`` has those of each query
    to all points if they are known already; else they are computed as points are met.
    """
    count = len(queries)
    found = np.full((count, beam), -1)
    away = np.full((count, beam), np.inf, np.float32)
    done = np.ones((count, beam), bool)
    found[:, 0], away[:, 0], done[:, 0] = start, 1 - queries @ points[start], False
    met = np.zeros((count, len(points)), bool)
    met[:, start] = True
    while True:
        at = done.argmin(axis=1)
        active = np.flatnonzero(~done[np.arange(count), at])
        if not len(active):
            return found, away
        at = at[active]
        done[active, at] = True
        near = edges[found[active, at]]
        # A point met before is in the beam already, or too far away for it.
        fresh = (near >= 0) & ~met[active[:, None], near]
        asking, ends = active[np.nonzero(fresh)[0]], near[fresh]
        met[asking, ends] = True
        distance = np.full(near.shape, np.inf, np.float32)
        distance[fresh] = 1 - np.einsum("nd,nd->n", points[ends], queries[asking]) if distances is None else distances[asking, ends]
        # Only beams that a nearer point enters are sorted again.
        closer = distance < away[active, -1:]
        gains = closer.any(axis=1)
        active, near, distance, closer = active[gains], near[gains], distance[gains], closer[gains]
        all_found, all_away = np.hstack([found[active], np.where(closer, near, -1)]), np.hstack([away[active], distance])
        all_done = np.hstack([done[active], ~closer])
        order = np.argsort(all_away, axis=1, kind="stable")[:, :beam]
        found[active], away[active], done[active] = (np.take_along_axis(x, order, axis=1) for x in (all_found, all_away, all_done))


def prune(between: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, margin: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node, nearest first, by the
    distances ``between`` all points.

    Of the candidates left, the nearest is kept, and all go that are nearer to it,
    by ``margin``, than to the node.
    """
    away = between[nodes[:, None], candidates]
    away[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    # From here on, one entry per candidate left, those of a node side by side.
    left = np.isfinite(away)
    row, candidates, away = np.nonzero(left)[0], candidates[left], away[left]
    kept = np.full((len(nodes), degree), -1)
    for i in range(degree):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        best = candidates[first]
        kept[row[first], i] = best
        best = np.repeat(best, np.diff(first, append=len(row)))
        # Flat positions are looked up several times faster than pairs of indices.
        stay = margin * between.take(best * len(between) + candidates) > away
        stay[first] = False
        row, candidates, away = row[stay], candidates[stay], away[stay]
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, margin: float = MARGIN) -> tuple[np.ndarray, int]:
    """Edges (a row of neighbours per point, padded with -1) and the start point.

    Search and pruning ask for the same distances many times over, so those of all
    pairs are computed once: 4 bytes each, 64 MB for a shard of 4,096 vectors.
    """
    count = len(points)
    between = np.einsum("id,jd->ij", points, points)
    np.subtract(1, between, out=between)
    draw = np.random.default_rng(count)
    start = int(np.argmax(points @ points.mean(axis=0)))
    edges = draw.integers(0, count, (count, degree)) if count > degree else np.tile(np.arange(degree), (count, 1)) % count
    for pass_margin in (1.0, margin):
        order = draw.permutation(count)
        for low in range(0, count, 256):
            nodes = order[low : low + 256]
            found, _ = beam_search(points, edges, start, points[nodes], beam, between[nodes])
            edges[nodes] = prune(between, nodes, np.hstack([found, edges[nodes]]), degree, pass_margin)
            # The new neighbours learn of the node too, and are pruned in turn.
            ends, sources = edges[nodes].ravel(), np.repeat(nodes, degree)
            ends, sources = ends[ends >= 0], sources[ends >= 0]
            by_end = np.argsort(ends, kind="stable")
            ends, sources = ends[by_end], sources[by_end]
            targets, first, times = np.unique(ends, return_index=True, return_counts=True)
            while len(targets):
                offered = first[:, None] + np.arange(degree)
                offered = np.where(np.arange(degree) < times[:, None], sources[np.minimum(offered, len(sources) - 1)], -1)
                fresh = ~(offered[:, :, None] == edges[targets][:, None, :]).any(axis=2)
                edges[targets] = prune(between, targets, np.hstack([edges[targets], np.where(fresh, offered, -1)]), degree, pass_margin)
                more = times > degree
                targets, first, times = targets[more], first[more] + degree, times[more] - degree
    return edges, start


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place").reset_index(drop=True)
    edges, start = build_graph(_unit(np.stack(rows["vector"]).astype(np.float64)).astype(np.float32))
    # Edges name vectors by their place in the shard.
    return rows.assign(at=np.arange(len(rows)), edges=list(edges.astype(np.int32)), start=start).drop(columns="place")


def usable(vector: str) -> str:
    """SQL condition: the vector has finite components only, and not just zeros."""
    return f"forall({vector}, x -> x is not null and abs(x) < double('inf')) and exists({vector}, x -> x != 0)"


def build_index(vectors: DataFrame, scratch: Scratch, copies: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Graphs over all distinct vectors of ``vectors``, a row per vector with the
    ``copies`` smallest ids that have it. More copies could never be among the
    nearest, since ties go to the smaller id."""
    rows = vectors.where(f"{key} is not null and {usable(vector)}").select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).distinct()
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    groups = rows.withColumn("copy", place).where(F.col("copy") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    groups = scratch.write(groups.withColumn("size", F.size("vector")).withColumn("place", F.xxhash64("vector")))
    shards = max(1, math.ceil(groups.count() / SHARD_VECTORS))
    sharded = groups.withColumn("shard", F.pmod("place", F.lit(shards)))
    schema = sharded.drop("place").schema.add("at", "integer").add("edges", T.ArrayType(T.IntegerType())).add("start", "integer")
    return scratch.write(sharded.groupBy("size", "shard").applyInPandas(_index_shard, schema))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each
    query, by cosine, ties to the smaller id.

    A query never finds its own id. Vectors that are NULL, all zeros or hold NULL or
    non-finite components take no part, on either side; vectors of different
    lengths never meet. With fewer than ``k`` candidates all found are returned.
    Every block of queries meets every shard; that is the search itself.
    """
    scratch = Scratch(vectors.sparkSession)
    index = build_index(vectors, scratch, k + 1, key, vector)
    asked = queries.where(f"{key} is not null and {usable(vector)}").select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("query")).distinct()
    asked = scratch.write(asked.withColumn("size", F.size("query")))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    shards = index.select("size", "shard").distinct().toDF("size", "part")
    asked = asked.join(shards, "size").withColumnsRenamed({"size": "length"})
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph) and len(block):
            graph = graph.sort_values("at").reset_index(drop=True)
            exact, wanted = (_unit(np.stack(x).astype(np.float64)) for x in (graph["vector"], block["query"]))
            points, edges, start = exact.astype(np.float32), np.stack(graph["edges"]), int(graph["start"][0])
            ids = [copies.tolist() for copies in graph["ids"]]
            for low in range(0, len(wanted), SEARCH_ROWS):
                part = wanted[low : low + SEARCH_ROWS]
                found, _ = beam_search(points, edges, start, part.astype(np.float32), max(SEARCH_BEAM, 8 * k))
                for query, own, row in zip(block["query_id"][low:], part, found):
                    row = row[row >= 0]
                    scores = exact[row] @ own
                    pairs = [(-s, i) for s, p in zip(scores.tolist(), row.tolist()) for i in ids[p] if i != query]
                    out += [(query, i, -s) for s, i in sorted(pairs)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    pairs = graphs.groupBy("size", "shard", "block").cogroup(asked.groupBy("length", "part", "block"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
