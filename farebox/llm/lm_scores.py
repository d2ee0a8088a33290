"""Score documents with a stupid-backoff model of the whole corpus.

The score of a word after the words before it is the share of that n-gram among
all that begin like it; for an n-gram seen nowhere else it is 0.4 times the score
after one word less, and in the end the word's share of the corpus. Every
occurrence is scored against the counts of all others, so that no document
vouches for itself.

Words and n-grams are told apart by full 64-bit hashes. Documents are dealt to
blocks. Each block counts its own n-grams, so that the most frequent one comes
from it once like any other. The counts are dealt by hash and added up, and every
block gets the totals of its own n-grams back to score its documents with. No
task holds a table of the corpus. The counts travel in sorted order as compressed
steps, about 6 bytes for each n-gram of a block.

Words and pairs are counted first. A longer n-gram can only occur twice if both
n-grams within it do, so only those are counted at all; the others, most of them,
are known to occur once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.mixing import word_count
from farebox.llm.words import BASE, as_texts, runs_of, split_words, spread, text_slices, word_hashes

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 1_500_000
PART_WORDS = 2_000_000


def _pack(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, so that their zeros compress."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpack(packed: pa.Scalar, size: int) -> np.ndarray:
    data = pa.decompress(packed.as_buffer(), decompressed_size=8 * size, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, size).T).view(np.uint64).ravel()


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, a row for each length; how
    many words of its text stand before each word; and the words of each text."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in text_slices(texts):
        words = split_words(texts[low:high])
        hashes.append(word_hashes(words))
        sizes.append(np.diff(words.first))
    sizes = np.concatenate(sizes)
    ngrams = np.zeros((ORDER, sizes.sum()), np.uint64)
    ngrams[0] = np.concatenate(hashes)
    for n in range(1, ORDER):
        ngrams[n, 1:] = spread(ngrams[n - 1, :-1] * np.uint64(BASE) + ngrams[0, 1:])
    return ngrams, np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _whole(before: np.ndarray) -> np.ndarray:
    """Which n-grams lie within one text."""
    return before >= np.arange(ORDER)[:, None]


def _restore(ngrams: np.ndarray, totals: pa.Table) -> np.ndarray:
    """How often each of a block's n-grams occurs in the corpus."""
    times = np.zeros(len(ngrams), np.int64)
    if len(ngrams):
        order = np.argsort(ngrams)
        totals = totals.sort_by("part")
        each = np.concatenate([_unpack(p, n) for p, n in zip(totals["times"], totals["size"].to_pylist())])
        times[order] = np.repeat(each, np.diff(runs_of(ngrams[order])))
    return times


class Block(NamedTuple):
    """N-grams of a block's texts, how often they occur in the corpus as far as that is
    counted, and which of them to count next."""

    ngrams: np.ndarray
    before: np.ndarray
    sizes: np.ndarray
    times: np.ndarray
    open: np.ndarray


def _block(texts: pa.ChunkedArray, totals: pa.Table | None, counted: int) -> Block:
    """A block after ``counted`` rounds of counting: words and pairs, then one length
    a round."""
    ngrams, before, sizes = _ngrams(as_texts(texts))
    times, whole = np.ones(ngrams.shape, np.int64), _whole(before)
    due = whole & (np.arange(ORDER)[:, None] < 2)
    for done in range(counted):
        times[due] = _restore(ngrams[due], totals.filter(pc.equal(totals["round"], done)))
        due, n = np.zeros_like(whole), done + 2
        if n < ORDER:
            due[n, 1:] = whole[n, 1:] & (times[n - 1, 1:] > 1) & (times[n - 1, :-1] > 1)
    return Block(ngrams, before, sizes, times, due)


def _log_scores(times: np.ndarray, before: np.ndarray, total: int) -> np.ndarray:
    """Log score of each word, given how often its n-grams occur in the corpus."""
    # A word seen nowhere else counts half.
    scores = np.log(np.maximum(times[0] - 1, 0.5) / max(total - 1, 1))
    for n in range(1, ORDER):
        scores[before >= n] += math.log(BACKOFF)
        seen = np.flatnonzero(times[n] > 1)
        scores[seen] = np.log((times[n, seen] - 1) / (times[n - 1, seen - 1] - 1))
    return scores


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every document id.

    ``log_score`` sums the natural logarithms over all words; the first word of a
    text is scored alone. A text without words has 0 words, score 0 and a NULL
    mean. Rows of equal id count as one document; rows without an id are counted
    in the model but not scored.
    """
    total = docs.agg(F.sum(word_count(F.col(text)))).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, total / PART_WORDS))))
    block = F.pmod(F.xxhash64(key, text), F.lit(total // BLOCK_WORDS + 1)).cast("int")
    blocks = docs.select(block.alias("block"), F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).groupBy("block")

    def count(block: int, done: int, texts: pa.ChunkedArray, totals: pa.Table | None = None) -> pa.Table:
        """The next n-grams of a block and how often each occurs there, by part."""
        own = _block(texts, totals, done)
        ngrams = np.sort(own.ngrams[own.open])
        runs = runs_of(ngrams)
        ngrams, times = ngrams[runs[:-1]], np.diff(runs)
        ends = runs_of(ngrams >> np.uint64(64 - bits))
        packed = [(_pack(np.diff(ngrams[a:b], prepend=np.uint64(0))), _pack(times[a:b])) for a, b in zip(ends, ends[1:])]
        parts = (ngrams[ends[:-1]] >> np.uint64(64 - bits)).astype(np.int32)
        return pa.table({
            "part": pa.array(parts), "round": pa.array([done] * len(parts), pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
            "size": pa.array(np.diff(ends), pa.int32()), "ngrams": pa.array([p[0] for p in packed], pa.binary()), "times": pa.array([p[1] for p in packed], pa.binary()),
        })

    def add_up(rows: pa.Table) -> pa.Table:
        """How often the n-grams of each block occur in all blocks."""
        sizes = rows["size"].to_pylist()
        ngrams = np.concatenate([np.cumsum(_unpack(p, n), dtype=np.uint64) for p, n in zip(rows["ngrams"], sizes)])
        times = np.concatenate([_unpack(p, n) for p, n in zip(rows["times"], sizes)])
        order = np.argsort(ngrams)
        runs = runs_of(ngrams[order])
        times[order] = np.repeat(np.add.reduceat(times[order], runs[:-1]), np.diff(runs))
        packed = [_pack(t) for t in np.split(times, np.cumsum(sizes)[:-1])]
        return rows.select(["part", "round", "block", "size"]).append_column("times", pa.array(packed, pa.binary()))

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        """Words and score of each text of a block."""
        own = _block(rows["text"], totals, ORDER - 1)
        sums = np.bincount(np.repeat(np.arange(len(own.sizes)), own.sizes), _log_scores(own.times, own.before, total), len(own.sizes))
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(own.sizes), "log_score": pa.array(sums)})

    def counter(done: int):
        return lambda of, rows, totals: count(of[0].as_py(), done, rows["text"], totals)

    shape = "part int, round int, block int, size int"
    counts = blocks.applyInArrow(lambda of, rows: count(of[0].as_py(), 0, rows["text"]), f"{shape}, ngrams binary, times binary")
    totals = counts.groupBy("part").applyInArrow(add_up, f"{shape}, times binary")
    for done in range(1, ORDER - 1):
        counts = blocks.cogroup(totals.groupBy("block")).applyInArrow(counter(done), f"{shape}, ngrams binary, times binary")
        totals = totals.unionByName(counts.groupBy("part").applyInArrow(add_up, f"{shape}, times binary"))
    scores = blocks.cogroup(totals.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    scores = scores.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return scores.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
