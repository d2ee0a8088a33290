"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: bit i is set if it is set in over half of
the hashes of the document's word shingles. Documents whose fingerprints differ
in at most ``max_distance`` bits are linked, and linked documents form groups.

Links are found on distinct fingerprints, so copies are never paired. Each
fingerprint is embedded as the bit counts of its 32 two-bit segments. The
Manhattan distance of two such vectors never exceeds the bit distance, so for
linked fingerprints it is at most ``max_distance``. With the segments dealt over
enough groups, the vectors of two linked fingerprints are then equal in one of
the groups or differ there by one in a single segment. Each group is a grid of
whole vectors: a join on the cell finds a fingerprint's own cell and those one
step above, and the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from farebox.llm.columns import map_texts
from farebox.llm.components import connected_components
from farebox.llm.scratch import Scratch

HASH_SEED = 42
SEGMENTS = 32
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.frombuffer(b"".join([xxh64_digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at : at + _CHUNK], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            marks = pa.array([fingerprint(t or b"", shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["doc_id", "fingerprint"])

    source = docs.select(F.col(key).cast("long"), F.col(text))
    return map_texts(source, run, "doc_id long, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """Bit counts of all two-bit segments, each in the two bits of its segment."""
    odd, lower = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    one = bits.bitwiseXOR(odd).bitwiseAND(lower)
    return one.bitwiseOR(F.shiftleft(bits.bitwiseAND(odd).bitwiseAND(lower), 1))


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def close_pairs(marks: DataFrame, max_distance: int) -> DataFrame:
    """Pairs a > b of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may come up once per group of segments.
    """
    if not 0 < max_distance < SEGMENTS:
        raise ValueError("max_distance must be from 1 to 31")
    groups = (max_distance + 2) // 2
    edges = [SEGMENTS * g // groups for g in range(groups + 1)]
    counts = _segment_counts(F.col("fingerprint"))
    own, above = [], []
    for g in range(groups):
        segments = range(edges[g], edges[g + 1])
        vector = counts.bitwiseAND(F.lit(_signed(sum(3 << 2 * s for s in segments))))
        own.append(F.struct(F.lit(g).alias("grid"), vector.alias("cell")))
        above.append(F.struct(F.lit(g).alias("grid"), vector.alias("cell")))
        for s in segments:
            count = F.shiftrightunsigned(vector, 2 * s).bitwiseAND(F.lit(3))
            # One more in this segment: 0 becomes 1, 1 becomes 2.
            raised = F.when(count == 0, vector.bitwiseXOR(F.lit(_signed(1 << 2 * s)))).when(
                count == 1, vector.bitwiseXOR(F.lit(_signed(3 << 2 * s)))
            )
            above.append(F.when(count < 2, F.struct(F.lit(g).alias("grid"), raised.alias("cell"))))
    left = marks.select(F.col("fingerprint").alias("x"), F.explode(F.array(*own)).alias("at"))
    right = marks.select(F.col("fingerprint").alias("y"), F.explode(F.array(*above)).alias("at")).where("at is not null")
    pairs = left.select("x", "at.*").join(right.select("y", "at.*"), ["grid", "cell"])
    near = pairs.where((F.col("x") != F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance))
    return near.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest
    document id reachable over links, the document itself included. A text that
    is NULL, empty or blank has fingerprint zero and links like any other. Rows
    without an id belong to the group of their fingerprint but never name it.
    """
    scratch = Scratch(docs.sparkSession)
    marks = scratch.write(fingerprints(docs, shingle, key, text))
    classes = scratch.write(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(close_pairs(classes, max_distance), scratch)
    roots = roots.select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = scratch.write(rooted.select("fingerprint", "root").join(named, "root").drop("root"))
    return marks.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest
    id stays, once. Rows without an id stay."""
    groups = near_duplicate_groups(docs, shingle, max_distance, key, text)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = docs.where(F.col(key).isNotNull()).join(first, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.where(F.col(key).isNull()))
