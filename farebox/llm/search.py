"""Ranked word search with hashed max-sketches.

A document's impacts (how much each of its terms can add to a score, before the
term's weight) fold into a sketch: terms share slots by hash, and a slot keeps the
largest impact. Looking up the terms of a query in it gives a score that the
document can't exceed. Documents are scored exactly in the order of these bounds,
until no bound reaches the worst score among the best found.

Queries travel to the documents in blocks of bounded size; texts are never
shuffled. A first search through a small share of the documents gives every query
a score to beat, so that tasks return little that is not among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farebox.llm.columns import map_texts
from farebox.llm.words import ALPHANUMERIC, as_texts, runs_of, split_words, text_slices, word_hashes

SLOT_BITS = 12
BLOCK_BYTES = 1 << 22
#: One document in so many is searched first.
FIRST_LOOK = 32
_STEP = 64
_LOOKUP_ROWS = 128
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


class Queries(NamedTuple):
    """Queries and their distinct terms: ``term[first[i]:first[i + 1]]`` are the places
    in ``hashes`` of the terms of query i."""

    ids: list
    hashes: np.ndarray
    term: np.ndarray
    first: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, only A to Z lower-cased, and each text's first one."""
    words = split_words(texts, ALPHANUMERIC)
    return word_hashes(words._replace(data=_lower[words.data])), words.first


def _query_blocks(queries: DataFrame, item: str, text: str) -> Iterator[Queries]:
    """All queries with terms. Texts of one id are one query."""
    rows = queries.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null")
    blocks = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        hashes, first = _terms(as_texts(pa.array([r.text for r in found], pa.large_string())))
        terms: dict = {}
        for r, a, b in zip(found, first, first[1:]):
            if a < b:
                terms.setdefault(r.item, []).append(hashes[a:b])
        if terms:
            each = [np.unique(np.concatenate(t)) for t in terms.values()]
            known, places = np.unique(np.concatenate(each), return_inverse=True)
            yield Queries(list(terms), known, places, np.cumsum([0, *map(len, each)]))


def _known(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the query terms among ``of``, and which query term each is."""
    at = np.minimum(np.searchsorted(hashes, of), len(hashes) - 1)
    found = np.flatnonzero(hashes[at] == of)
    return found, at[found]


def count_terms(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each query term the documents
    that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.hashes)
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            texts = as_texts(batch.column(0))
            for low, high in text_slices(texts):
                hashes, first = _terms(texts[low:high])
                totals[-2:] += np.count_nonzero(np.diff(first)), len(hashes)
                found, term = _known(queries.hashes, hashes)
                row = np.searchsorted(first, found, "right") - 1
                totals[:size] += np.bincount(np.unique(row * size + term) % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(totals)], ["place", "n"])

    counted = map_texts(docs, run, "place long, n long").groupBy("place").agg(F.sum("n"))
    totals = np.zeros(len(queries.hashes) + 2, np.int64)
    for place, n in counted.collect():
        totals[place] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Impacts(NamedTuple):
    """Impacts of the terms of some documents: their sketches, and those of the query
    terms by ``document * number of query terms + term``, in rising order."""

    sketches: np.ndarray
    places: np.ndarray
    values: np.ndarray


def fold_impacts(hashes: np.ndarray, first: np.ndarray, n_docs: int, n_terms: int, known: np.ndarray) -> Impacts:
    """Sketch documents, given all their terms and the size of the corpus."""
    lengths = np.diff(first)
    row = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    runs = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])]))
    times = np.diff(runs, append=len(hashes))
    hashes, row = hashes[runs], row[runs]
    # Long texts count as m > 100 and need more occurrences for the same impact.
    m = np.array([50 + 50 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
    impact = 1_000_000_000 * times // (1000 * times + 20 * m[row])
    slot = row << SLOT_BITS | (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    ends = runs_of(slot)[:-1]
    sketches = np.zeros(len(lengths) << SLOT_BITS, np.float32)  # impacts are below 2^24
    sketches[slot[ends]] = np.maximum.reduceat(impact, ends)
    found, term = _known(known, hashes)
    return Impacts(sketches.reshape(len(lengths), -1), row[found] * len(known) + term, impact[found])


def upper_bounds(sketches: np.ndarray, queries: Queries, weights: np.ndarray) -> np.ndarray:
    """For each document and query, a score that the document can't exceed."""
    slots = (queries.hashes[queries.term] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    weight = weights[queries.term].astype(np.float64)
    parts = [np.add.reduceat(sketches[at : at + _LOOKUP_ROWS, slots] * weight, queries.first[:-1], axis=1) for at in range(0, len(sketches), _LOOKUP_ROWS)]
    return np.concatenate(parts)


def exact_scores(impacts: Impacts, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of the documents ``rows`` for a query with these terms."""
    if not len(impacts.places):
        return np.zeros(len(rows), np.int64)
    wanted = rows[:, None] * len(weights) + terms
    at = np.minimum(np.searchsorted(impacts.places, wanted), len(impacts.places) - 1)
    return np.where(impacts.places[at] == wanted, impacts.values[at], 0) @ weights[terms]


class _Best:
    """The best documents found for one query, and the score to reach."""

    def __init__(self, k: int, floor: int):
        self.k, self.floor = k, floor
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.floor = max(self.floor, int(self.scores[-1]))


def _search(docs: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, floors: dict, k: int, schema) -> DataFrame:
    item_type = to_arrow_type(schema["item_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k, floors.get(i, 1)) for i in queries.ids]
        for batch in batches:
            texts, ids = as_texts(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False)
            for low, high in text_slices(texts):
                hashes, first = _terms(texts[low:high])
                if not len(hashes):
                    continue
                impacts = fold_impacts(hashes, first, n_docs, n_terms, queries.hashes)
                bounds = upper_bounds(impacts.sketches, queries, weights)
                hopeful = (bounds >= [b.floor for b in best]).any(axis=0)
                for i in np.flatnonzero(hopeful):
                    rows = np.flatnonzero(bounds[:, i] >= best[i].floor)
                    rows = rows[np.argsort(-bounds[rows, i], kind="stable")]
                    terms = queries.term[queries.first[i] : queries.first[i + 1]]
                    for at in range(0, len(rows), _STEP):
                        if bounds[rows[at], i] < best[i].floor:
                            break
                        step = rows[at : at + _STEP]
                        best[i].add(exact_scores(impacts, step, terms, weights), ids[low + step])
        counts = [len(b.ids) for b in best]
        if any(counts):
            item = pa.array([i for i, n in zip(queries.ids, counts) for _ in range(n)], item_type)
            yield pa.RecordBatch.from_arrays([item, *(pa.array(np.concatenate([getattr(b, c) for b in best])) for c in ("ids", "scores"))], schema.names)

    return map_texts(docs, run, schema)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each query, by summed
    term weights; equal scores by rising id. Documents without a term of the query
    have no rank.

    A term is a run of letters, digits and characters beyond ASCII. A NULL text has
    none. Repeated rows are documents of their own; rows without an id are counted
    but not ranked. Query rows of equal id are one query; NULL is an id too.
    """
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = queries.select(F.col(item).alias("item_id")).schema.add("doc_id", "long").add("score", "long")
    named = source.where("doc_id is not null")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _query_blocks(queries, item, text):
        n_docs, n_terms, having = count_terms(source.select("text"), block)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
        corpus = (block, weights, n_docs, n_terms)
        few = _search(named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), *corpus, {}, k, schema)
        floors = {r.item_id: r.score for r in _ranked(few, k).where(F.col("rank") == k).collect()}
        found = found.unionByName(_search(named, *corpus, floors, k, schema))
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
