"""Remove passages that repeat across documents.

A window is ``width`` consecutive words of one document. Each word covered by a
window whose word sequence also starts in a document with a smaller id is
removed; windows are judged on the input, not on what is left of it.

Every window of every document is hashed (Rabin-Karp), and the hashes are dealt
over the cluster by their leading bits, packed into binary columns. Before that
exchange each task keeps only the smallest document id of a hash it met more
than once, and reports the others as repeats at once, so a passage that a third
of all documents share sends one entry per task and not one per document. The
repeats then meet their documents, where neighbouring windows merge into
maximal intervals.

Two different windows are taken for equal with a probability of about n^2 / 2^65
for n windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.columns import free_name, map_texts, without
from farebox.llm.words import as_texts, runs_of, split_words, text_slices, window_hashes, word_hashes

# Windows held in a task at once, and bytes of text per packed group: they
# bound memory whatever the size of the input.
HELD_WINDOWS = 1_000_000
GROUP_BYTES = 8_000_000

# Either the packed windows of a group, or those known to repeat in the documents
# of a bucket. Buckets deal out documents by id; there is one more of them than
# groups, an odd number, so that ids in even steps spread too.
_NAMES = ["part", "windows", "repeats"]
_PACKED = "part int, windows binary, repeats binary"


def _smallest(hashes: np.ndarray, ids: np.ndarray):
    """Per distinct hash its smallest id, and the entries with a larger one."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    runs = runs_of(hashes)
    least = np.minimum.reduceat(ids, runs[:-1]) if len(ids) else ids
    later = ids > np.repeat(least, np.diff(runs))
    return hashes[runs[:-1]], least, hashes[later], ids[later]


def _pack(hashes: np.ndarray, ids: np.ndarray, known: int) -> bytes:
    """Entries in the order of their ids, small enough to shuffle: ``known`` leading
    bytes of each hash follow from the group, and the steps between ids lie byte
    by byte, so that their many zeros compress."""
    steps = np.diff(ids, prepend=np.int64(0)).astype("<i8").view(np.uint8).reshape(-1, 8)
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 - known].tobytes() + steps.T.tobytes()


def _unpack(packed: bytes, top: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    data, width = np.frombuffer(packed, np.uint8), 8 if top is None else 7
    count = len(data) // (width + 8)
    hashes = np.full((count, 8), top or 0, np.uint8)
    hashes[:, :width] = data[: width * count].reshape(count, width)
    steps = np.ascontiguousarray(data[width * count :].reshape(8, count).T).view("<i8").ravel()
    return hashes.view("<u8").ravel(), np.cumsum(steps)


def _packed_by(groups: np.ndarray, hashes: np.ndarray, ids: np.ndarray, known: int) -> tuple[pa.Array, pa.Array]:
    """One binary value per group."""
    order = np.lexsort((ids, groups))
    groups, hashes, ids = groups[order], hashes[order], ids[order]
    runs = runs_of(groups)
    packed = [_pack(hashes[a:b], ids[a:b], known) for a, b in zip(runs, runs[1:])]
    return pa.array(groups[runs[:-1]], pa.int32()), pa.array(packed, pa.binary())


def _pack_windows(width: int, parts: int):
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def pack(held: list) -> Iterator[pa.RecordBatch]:
        hashes, ids, late_hashes, late_ids = _smallest(*(np.concatenate(x) for x in zip(*held)))
        part, packed = _packed_by((hashes >> shift).astype(np.int32), hashes, ids, 1)
        yield pa.RecordBatch.from_arrays([part, packed, pa.nulls(len(part), pa.binary())], _NAMES)
        bucket, repeats = _packed_by(late_ids % (parts + 1), late_hashes, late_ids, 0)
        yield pa.RecordBatch.from_arrays([bucket, pa.nulls(len(bucket), pa.binary()), repeats], _NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), as_texts(batch.column(1))
            for low, high in text_slices(texts):
                words = split_words(texts[low:high])
                hashes, bounds = window_hashes(word_hashes(words), words.first, width)
                held.append((hashes, np.repeat(ids[low:high], np.diff(bounds))))
                count += len(hashes)
                if count >= HELD_WINDOWS:
                    yield from pack(held)
                    held, count = [], 0
        if count:
            yield from pack(held)

    return run


def _find_repeats(parts: int):
    """Compare the windows of one group at a time; groups arrive in order."""
    shift = parts.bit_length() - 1 - 8

    def report(found: list) -> pa.RecordBatch:
        hashes, ids = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays(list(_packed_by(ids % (parts + 1), hashes, ids, 0)), ["part", "repeats"])

    def compare(held: list) -> tuple[np.ndarray, np.ndarray]:
        return _smallest(*(np.concatenate(x) for x in zip(*held)))[2:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, found, count = None, [], [], 0
        for batch in batches:
            known = pc.is_null(batch.column("windows"))
            yield batch.filter(known).select(["part", "repeats"])
            rows = batch.filter(pc.invert(known))
            for part, packed in zip(rows.column("part").to_pylist(), rows.column("windows")):
                if part != group and held:
                    found.append(compare(held))
                    count += len(found[-1][0])
                    held = []
                    if count >= HELD_WINDOWS:
                        yield report(found)
                        found, count = [], 0
                group = part
                held.append(_unpack(packed.as_buffer(), part >> shift))
        if held:
            found.append(compare(held))
        if found:
            yield report(found)

    return run


def _cut(data: np.ndarray, start: np.ndarray, size: int, covered: np.ndarray) -> bytes:
    """The text without its covered words and the white space behind them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    places = np.append(start, size)[edges]
    kept, at = [], 0
    for low, high in zip(places[::2], places[1::2]):
        kept.append(data[at:low].tobytes())
        at = high
    return b"".join([*kept, data[at:size].tobytes()])


def _remove(width: int, key: str, text: str, bucket: str, mark: str):
    def shorten(texts: pa.Array, known: list) -> tuple[list, np.ndarray, np.ndarray]:
        words = split_words(texts)
        n_words = np.diff(words.first)
        removed, out = np.zeros(len(texts), np.int64), {}
        if any(k is not None for k in known):
            hashes, bounds = window_hashes(word_hashes(words), words.first, width)
            begins = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
            for i, repeated in enumerate(known):
                if repeated is None or not n_words[i]:
                    continue
                hit = np.flatnonzero(np.isin(hashes[bounds[i] : bounds[i + 1]], repeated))
                change = np.zeros(n_words[i] + 1, np.int64)
                np.add.at(change, hit, 1)
                np.add.at(change, hit + width, -1)
                covered = np.cumsum(change)[:-1] > 0
                removed[i] = covered.sum()
                if removed[i]:
                    start = words.start[words.first[i] : words.first[i + 1]] - begins[i]
                    data = words.data[begins[i] : begins[i + 1]]
                    out[i] = _cut(data, start, len(data), covered).decode()
        return out, n_words, removed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The repeats of a bucket arrive before its documents.
        last, marks, hashes, owners = None, [], None, None
        for batch in batches:
            known = []
            for at, doc, packed in zip(*(batch.column(c).to_pylist() for c in (bucket, key, mark))):
                if at != last:
                    last, marks, hashes = at, [], None
                if packed is not None:
                    marks.append(_unpack(packed))
                    continue
                if marks and hashes is None:
                    hashes, owners = (np.concatenate(x) for x in zip(*marks))
                    order = np.argsort(owners, kind="stable")
                    hashes, owners = hashes[order], owners[order]
                low, high = np.searchsorted(owners, [doc, doc + 1]) if marks and doc is not None else (0, 0)
                known.append(hashes[low:high] if low < high else None)
            rows = batch.filter(pc.is_null(batch.column(mark)))
            texts = as_texts(rows.column(text))
            n_words, removed, kept = [], [], {}
            for low, high in text_slices(texts):
                out, words, gone = shorten(texts[low:high], known[low:high])
                kept |= {low + i: value for i, value in out.items()}
                n_words.append(words)
                removed.append(gone)
            if not len(rows):
                continue
            column = rows.column(text)
            if kept:
                changed = np.zeros(len(rows), bool)
                changed[list(kept)] = True
                column = pc.replace_with_mask(column, pa.array(changed), pa.array([kept[i] for i in sorted(kept)], column.type))
            names = [c for c in rows.schema.names if c not in (bucket, mark)]
            columns = [column if c == text else rows.column(c) for c in names]
            columns += [pa.array(np.concatenate(x), pa.int64()) for x in (n_words, removed)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, width: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their text, plus ``n_words``
    (words of the input) and ``n_removed``.

    A NULL text has no words and stays NULL; a document without repeats keeps its
    text unchanged. Rows of equal id never count as repeats of each other, and
    each is returned. A row without an id is kept whole and repeats nothing.
    Input columns named like the two new ones give way to them; all others pass.
    """
    docs = without(docs, "n_words", "n_removed")
    mark = free_name(docs, "repeated_windows")
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text))
    size = source.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 << max(8, math.ceil(math.log2(max(1, size / GROUP_BYTES))))
    packed = map_texts(source, _pack_windows(width, parts), _PACKED)
    grouped = packed.repartition("part").sortWithinPartitions("part")
    repeats = map_texts(grouped, _find_repeats(parts), "part int, repeats binary")
    bucket = free_name(docs, "bucket")
    # Rows without an id repeat nothing and may lie anywhere.
    spread = F.pmod(F.coalesce(F.col(key).cast("long"), F.xxhash64(text)), F.lit(parts + 1)).cast("int")
    both = docs.withColumns({bucket: spread, mark: F.lit(None).cast("binary")}).unionByName(repeats.toDF(bucket, mark), allowMissingColumns=True)
    both = both.repartition(bucket).sortWithinPartitions(bucket, F.col(mark).isNull())
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return map_texts(both, _remove(width, key, text, bucket, mark), schema)
