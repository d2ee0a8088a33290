"""Find benchmark items inside documents.

Items and documents are compared by their word shingles (lower-case runs of
letters and digits). An item is found in a document that holds at least
``containment`` of the item's distinct shingles, however long the document is.

Candidates come from MinHash values. A document at the threshold lacks at most
a fifth of an item's shingles (at 0.8), so of any larger number of them it has
at least one. Items are therefore partitioned by size, in powers of two, and
each item is sketched by its smallest shingle hashes, one more than a document
may lack at the upper size of its partition: no match can be missed. Documents
are searched for the sketches' hashes, and candidates are verified by comparing
the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.columns import map_texts
from farebox.llm.words import ALPHANUMERIC, Words, as_texts, split_words, text_slices, window_hashes, word_hashes

# Items are sent to the tasks in blocks of about this many bytes of text; a
# larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16_000_000


class Items(NamedTuple):
    """One block of items: the words in a shingle, ids and shingles, and the
    sorted sketch hashes with the item each belongs to."""

    width: int
    ids: list
    shingles: list[frozenset[bytes]]
    hashes: np.ndarray
    owner: np.ndarray


def _shingles(words: Words, row: int, width: int) -> frozenset[bytes]:
    low, high = words.first[row], words.first[row + 1]
    parts = [words.data[s:e].tobytes() for s, e in zip(words.start[low:high], words.end[low:high])]
    return frozenset(b" ".join(parts[i : i + width]) for i in range(max(1, len(parts) - width + 1)) if parts)


def _hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text; a text below ``width`` words is one shingle."""
    single = word_hashes(words)
    hashes, bounds = window_hashes(single, words.first, width)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if not len(short):
        return hashes, bounds
    whole = np.concatenate([window_hashes(single[words.first[i] : words.first[i + 1]], np.array([0, counts[i]]), counts[i])[0] for i in short])
    hashes = np.insert(hashes, bounds[short], whole)
    extra = np.zeros(len(counts), np.int64)
    extra[short] = 1
    return hashes, bounds + np.concatenate([[0], np.cumsum(extra)])


def _sketch(ids: list, texts: list, width: int, containment: float) -> Items:
    words = split_words(pc.utf8_lower(as_texts(pa.array(texts, pa.large_string()))), ALPHANUMERIC)
    hashes, bounds = _hashes(words, width)
    sketches, owner = [], []
    for i in range(len(ids)):
        distinct = np.unique(hashes[bounds[i] : bounds[i + 1]])
        if len(distinct):
            partition = 1 << math.ceil(math.log2(len(distinct)))
            lacking = math.floor(partition * (1 - containment) + 1e-9)
            sketches.append(distinct[: lacking + 1])
            owner.append(np.full(len(sketches[-1]), i))
    joined = np.concatenate([np.zeros(0, np.uint64), *sketches])
    order = np.argsort(joined, kind="stable")
    return Items(width, ids, [_shingles(words, i, width) for i in range(len(ids))], joined[order], np.concatenate([np.zeros(0, np.int64), *owner])[order])


def _search(column: pa.Array, items: Items, containment: float) -> Iterator[tuple[int, int, float]]:
    """(row, item, share of its shingles found) for every match in the column."""
    texts = pc.utf8_lower(as_texts(column))
    known = np.zeros(1 << 20, bool)  # by the lower bits of a hash
    known[items.hashes & np.uint64(len(known) - 1)] = True
    for low, high in text_slices(texts):
        words = split_words(texts[low:high], ALPHANUMERIC)
        hashes, bounds = _hashes(words, items.width)
        at = np.flatnonzero(known[hashes & np.uint64(len(known) - 1)])
        first, last = (np.searchsorted(items.hashes, hashes[at], side) for side in ("left", "right"))
        rows = np.searchsorted(bounds, at, "right") - 1
        candidates: dict[int, set[int]] = {}
        for row, a, b in zip(rows.tolist(), first.tolist(), last.tolist()):
            if a < b:
                candidates.setdefault(row, set()).update(items.owner[a:b].tolist())
        for row, found in candidates.items():
            own = _shingles(words, row, items.width)
            for item in found:
                share = len(items.shingles[item] & own) / len(items.shingles[item])
                if share >= containment - 1e-9:
                    yield low + row, item, share


def _blocks(benchmark: DataFrame, width: int, containment: float, item: str, text: str) -> Iterator[Items]:
    """Items to search for in one pass; those of fewer than ``width`` words take
    a pass for each length, with shingles as long as they are."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = pc.utf8_lower(as_texts(pa.array([r.text for r in rows], pa.large_string())))
        widths = np.minimum(np.diff(split_words(texts, ALPHANUMERIC).first), width).tolist()
        for own in sorted({*widths} - {0}):
            chosen = [r for r, n in zip(rows, widths) if n == own]
            yield _sketch([r.item for r in chosen], [r.text for r in chosen], own, containment)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    containment: float = 0.8,
    key: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, item_id, containment), one row per document and item found in it.

    An item of fewer than ``width`` words is one shingle of its own length, found
    wherever a document has these words in a row. Texts without words, or NULL,
    match nothing. Repeated documents and items give one row per pair of ids.
    """
    columns = [F.col(key).alias("doc_id"), F.col(text).alias("text")]
    source = docs.select(*columns)
    schema = source.select("doc_id").schema.add("item_id", benchmark.schema[item].dataType).add("containment", "double")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, width, containment, item, text):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(_search(batch.column(1), items, containment))
                columns = [
                    batch.column(0).take(pa.array([row for row, _, _ in hits], pa.int64())),
                    pa.array([items.ids[i] for _, i, _ in hits], item_type),
                    pa.array([share for _, _, share in hits], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        item_type = pa.array(items.ids).type if items.ids else pa.int64()
        if items.ids:
            found = found.unionByName(map_texts(source, run, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, containment: float = 0.8, item: str = "item_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the documents in which a benchmark item is found. They
    are filtered where they lie; nothing is shuffled."""
    for items in _blocks(benchmark, width, containment, item, text):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, _, _ in _search(batch.column(text), items, containment)]] = False
                yield batch.filter(pa.array(clean))

        if items.ids:
            docs = map_texts(docs, run, docs.schema)
    return docs
