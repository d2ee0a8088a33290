"""Identify the language of texts by the nearest centroid.

A text becomes a vector of its letter n-grams (one to three bytes of lower-case
text, anything but letters counting as one gap), weighted by TF-IDF and scaled
to length one. Each language has several centroids, found by clustering its
training texts, since texts of one language come in several styles. The nearest
centroid by cosine names the language; a text far from every centroid is
rejected. Since a short text has few n-grams and so a low cosine with anything,
nearness for this purpose is the cosine over the root of the number of distinct
n-grams, which is the mean weight that the centroid gives to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.columns import free_name, map_texts, without
from farebox.llm.words import as_texts, text_bytes, text_slices

DIMENSIONS = 1 << 13
_SLICE = 1 << 18
_codes = np.arange(256)
_LETTER = (_codes >= 128) | ((_codes >= ord("a")) & (_codes <= ord("z")))
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centroid
    idf: np.ndarray
    centroids: np.ndarray
    least: float  # a text less near than this to every centroid is rejected


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams: a row per text, a column per bin."""
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1] & (rows[1:] == rows[:-1])  # the first gap behind a letter
    codes, rows = np.where(letter, data, 32)[kept].astype(np.uint64), rows[kept]
    counts = np.zeros(len(texts) * DIMENSIONS, np.int64)
    grams = np.zeros(len(codes), np.uint64)
    for n in range(1, 4):
        if len(codes) < n:
            break
        grams = grams[: len(codes) - n + 1] * np.uint64(256) + codes[n - 1 :]
        bins = (grams + np.uint64(n << 24)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 13)
        inside = rows[: len(grams)] == rows[n - 1 :]
        counts += np.bincount((rows[: len(grams)] * DIMENSIONS + bins.astype(np.int64))[inside], minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _nearness(cosine: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return cosine / np.sqrt(np.maximum((counts > 0).sum(axis=1), 1))


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centroids by k-means on the cosine, from well-spread first members."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(
    docs: DataFrame, per_language: int = 300, clusters: int = 3, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Learn centroids from at most ``per_language`` texts of each language,
    drawn by a hash of the id. Rows without a text or a language teach nothing.

    A text is rejected later if it is less than half as near to its centroid as
    the farthest of these texts.
    """
    ids = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(key).alias("id"), F.col(lang).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(as_texts(batch.column(1)))
            bins, counts = [], []
            for low, high in text_slices(texts, _SLICE):
                for row in gram_counts(texts[low:high]):
                    bins.append(np.flatnonzero(row).astype(np.uint16).tobytes())
                    counts.append(row[row > 0].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bins, pa.binary()), pa.array(counts, pa.binary())], ["lang", "bins", "counts"])

    source = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    # At most per_language ids of each language: small enough to broadcast.
    sample = source.where("lang is not null and text is not null").join(F.broadcast(ids), "id", "left_semi").select("lang", "text")
    rows = sorted(map_texts(sample, count, "lang string, bins binary, counts binary").collect())
    seen = np.zeros(DIMENSIONS)
    for _, bins, _ in rows:
        seen[np.frombuffer(bins, np.uint16)] += 1
    idf = np.log((1 + len(rows)) / (1 + seen)).astype(np.float32) + np.float32(0.1)
    languages, centroids, least = [], [np.zeros((0, DIMENSIONS), np.float32)], 1.0
    for language in sorted({r[0] for r in rows}):
        own = [r for r in rows if r[0] == language and r[1]]  # with a letter
        counts = np.zeros((len(own), DIMENSIONS), np.float32)
        for row, (_, bins, n) in zip(counts, own):
            row[np.frombuffer(bins, np.uint16)] = np.frombuffer(n, np.uint32)
        if not len(own):
            continue
        vectors = _vectors(counts, idf)
        found = _cluster(vectors, clusters)
        least = min(least, float(_nearness((vectors @ found.T).max(axis=1), counts).min()))
        centroids.append(found)
        languages += [language] * len(found)
    return LanguageModel(languages, idf, np.concatenate(centroids), least / 2)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (cosine with the nearest centroid, 0
    to 1) and ``rejected``.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected, as
    is every text if the model learned no language. A rejected text with letters
    still names its nearest language. Input columns named like a result give way.
    """
    docs = without(docs, "lang_pred", "score", "rejected")
    lettered = free_name(docs, "has_letter")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.languages, object)
        for batch in batches:
            texts = pc.utf8_lower(as_texts(batch.column(text)))
            best, names = np.zeros(len(batch)), np.full(len(batch), UNKNOWN, object)
            far = np.ones(len(batch), bool)
            for low, high in text_slices(texts, _SLICE) if len(languages) else ():
                counts = gram_counts(texts[low:high])
                cosine = _vectors(counts, model.idf) @ model.centroids.T
                best[low:high] = cosine.max(axis=1).clip(0, 1)
                names[low:high] = languages[cosine.argmax(axis=1)]
                far[low:high] = _nearness(best[low:high], counts) < model.least
            known = batch.column(lettered).to_numpy(zero_copy_only=False)
            names[~known], best[~known], far[~known] = UNKNOWN, 0, True
            passed = [c for c in batch.schema.names if c != lettered]
            results = [pa.array(names, pa.string()), pa.array(best), pa.array(far)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *results], [*passed, "lang_pred", "score", "rejected"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}).schema
    return map_texts(docs.withColumn(lettered, has_letter(F.col(text))), run, schema)
