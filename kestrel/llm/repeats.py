"""Removes passages that an earlier document already has, word by word.

Most windows of a corpus occur once, so the costly part, grouping windows
exactly, is kept for those that may repeat. A first pass over the texts counts
windows in count-min sketches, one for each part of the corpus, and adds them up.
Collisions can only raise a count, so no repeated window is estimated below two.
A second pass sends just the windows estimated repeated on to be grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bitmaps import in_bitmap
from kestrel.llm.words import SPACED_WORDS_CASED, mix, shingle_hashes, text_slices, word_hashes
from kestrel.sources.tables import read_table, save_table

SEEDS = (0x3C6EF372FE94F82B, 0xA54FF53A5F1D36F1)  # one row of counters for each
SEGMENT_BITS = 22  # counters that one task adds up, as a power of two
WINDOWS_AT_ONCE = 2_000_000
_NO_ID = 2 ** 63 - 1  # documents without an id come after all others
_ENTRIES = np.dtype([("window", "<u8"), ("doc", "<i8")])


def text_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the position of each among all words, and each text's first word."""
    hashes, bounds = word_hashes(texts, SPACED_WORDS_CASED)
    windows = shingle_hashes(hashes, size)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + size <= ends)  # none runs on into the next text
    return windows[at], at, bounds


def _seeded(windows: np.ndarray, row: int) -> np.ndarray:
    return mix(windows ^ np.uint64(SEEDS[row]))


def _sketch(windows: np.ndarray, row_bits: int) -> pa.RecordBatch:
    """The counters that ``windows`` raise, as steps from one to the next; counts above two are left at two."""
    parts = []
    for row in range(len(SEEDS)):
        slots = np.sort(_seeded(windows, row) >> np.uint64(64 - row_bits))
        rising = np.ones(len(slots), bool)
        rising[2:] = slots[2:] != slots[:-2]
        segments = np.arange(0, 2 ** row_bits, 2 ** SEGMENT_BITS, dtype=np.uint64)
        starts = np.append(np.searchsorted(slots, segments), len(slots))
        for segment, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            if a < b:
                steps = np.diff(slots[a:b][rising[a:b]], prepend=segments[segment]).astype("<u4")
                planes = steps.view(np.uint8).reshape(-1, 4).T  # most high bytes are zero and compress well
                parts.append((row, segment, b - a, planes.tobytes()))
    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
    columns = zip(*parts) if parts else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "segment", "n", "steps"])


def repeat_filter(docs: DataFrame, size: int, row_bits: int) -> tuple[np.ndarray, int]:
    """For every counter of the merged sketch whether it is two or more, as a bitmap a row; and the number of windows.

    A row has 2**row_bits counters for every corpus. One with far more windows than
    counters lets more single windows through, at worst all: the exact grouping
    then handles 16 bytes for each window, and its result is the same.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                held.append(text_windows(texts, size)[0])
                if sum(map(len, held)) >= WINDOWS_AT_ONCE:
                    yield _sketch(np.concatenate(held), row_bits)
                    held = held[:1]
        yield _sketch(np.concatenate(held), row_bits)

    def add(key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, n = np.zeros(2 ** SEGMENT_BITS, np.uint8), 0
        for batch in sketches:
            for windows, planes in zip(batch["n"].to_pylist(), batch["steps"].to_pylist()):
                steps = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                slots = np.cumsum(steps, dtype=np.int64)
                counters[slots] = np.minimum(counters[slots] + 1, 2)
                counters[slots[1:][steps[1:] == 0]] = 2
                n += windows
        bits = np.packbits(counters >= 2, bitorder="little")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
                                          pa.array([n], pa.int64()), pa.array([bits.tobytes()], pa.binary())],
                                         ["row", "segment", "n", "bits"])

    sketches = docs.select("text").mapInArrow(count, "row int, segment int, n long, steps binary")
    merged = save_table(sketches.groupBy("row", "segment").applyInArrow(add, "row int, segment int, n long, bits binary"), "sketch")
    bitmaps = np.zeros((len(SEEDS), -(-2 ** row_bits // 2 ** SEGMENT_BITS), 2 ** SEGMENT_BITS // 8), np.uint8)
    n_windows = 0
    for part in merged.toLocalIterator():  # as many bits as there are counters
        bitmaps[part["row"], part["segment"]] = np.frombuffer(part["bits"], np.uint8)
        n_windows += part["n"] if part["row"] == 0 else 0
    return bitmaps.reshape(len(SEEDS), -1)[:, : 2 ** row_bits // 8], n_windows


def _later_copies(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Splits distinct (window, document) pairs into those of each window's first document and all others."""
    entries = entries[np.lexsort((entries["doc"], entries["window"]))]
    new = np.ones(len(entries), bool)
    new[1:] = entries["window"][1:] != entries["window"][:-1]
    distinct = new.copy()
    distinct[1:] |= entries["doc"][1:] != entries["doc"][:-1]
    return entries[new], entries[distinct & ~new]


def _by_document(entries: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The documents of ``entries``, and each one's windows as a list."""
    entries = entries[np.argsort(entries["doc"], kind="stable")]
    docs, starts = np.unique(entries["doc"], return_index=True)
    offsets = pa.array(np.append(starts, len(entries)).astype(np.int32))
    return pa.array(docs), pa.ListArray.from_arrays(offsets, pa.array(entries["window"].view(np.int64)))


def repeated_windows(docs: DataFrame, size: int, row_bits: int) -> DataFrame:
    """``doc, windows``: hashes of the windows of each of ``docs(doc long, text)`` that a smaller ``doc`` has as well.

    Each task settles its own copies and passes on a window's first document
    only, so a window that very many documents share is a few rows for each task.
    """
    bitmaps, n_windows = repeat_filter(docs, size, row_bits)
    n_buckets = max(1, n_windows // WINDOWS_AT_ONCE)
    fields = ["doc", "windows", "bucket", "entries"]
    schema = "doc long, windows array<long>, bucket int, entries binary"

    def settle(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, later = _later_copies(entries)
        docs_, windows = _by_document(later)
        yield pa.RecordBatch.from_arrays([docs_, windows, pa.nulls(len(docs_), pa.int32()), pa.nulls(len(docs_), pa.binary())], fields)
        bucket = ((first["window"] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)  # rises with the window
        used, starts = np.unique(bucket, return_index=True)
        packed = [first[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(first)])]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.nulls(len(used), windows.type), pa.array(used),
                                          pa.array(packed, pa.binary())], fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, _ENTRIES)]
        for batch in batches:
            ids = batch["doc"].to_numpy()
            for first, texts in text_slices(batch["text"]):
                windows, at, bounds = text_windows(texts, size)
                maybe = np.ones(len(windows), bool)
                for row, bitmap in enumerate(bitmaps):
                    maybe[maybe] = in_bitmap(bitmap, _seeded(windows[maybe], row))
                found = np.empty(np.count_nonzero(maybe), _ENTRIES)
                found["window"] = windows[maybe]
                found["doc"] = ids[first + np.searchsorted(bounds, at[maybe], side="right") - 1]
                held.append(found)
                if sum(map(len, held)) >= WINDOWS_AT_ONCE:
                    yield from settle(np.concatenate(held))
                    held = held[:1]
        yield from settle(np.concatenate(held))

    def across(table: pa.Table) -> pa.Table:
        _, later = _later_copies(np.frombuffer(b"".join(table["entries"].to_pylist()), _ENTRIES))
        return pa.table({"doc": later["doc"], "window": later["window"].view(np.int64)})

    found = save_table(docs.mapInArrow(search, schema), "repeat-candidates")
    shared = found.where("bucket is not null").select("bucket", "entries").groupBy("bucket")
    settled = found.where("doc is not null").select("doc", F.explode("windows").alias("window"))
    copies = settled.union(shared.applyInArrow(across, "doc long, window long"))
    return save_table(copies.groupBy("doc").agg(F.collect_list("window").alias("windows")), "repeated-windows")


def remove_repeats(docs: DataFrame, size: int = 13, row_bits: int = 28) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs(doc_id long, text, ...)``.

    A word goes when it lies in a run of ``size`` words that also starts in a
    document with a smaller doc_id; runs are judged on the texts as given. Words
    lie between ASCII white space and are compared as they are, runs by 64-bit
    hashes. ``text`` has the words that stay, joined by one space. ``row_bits``
    sizes the sketch (two rows of that power of two), not the result.

    Null, empty and blank texts have no words and give an empty text; a text with
    fewer than ``size`` words stays whole. Rows with the same doc_id don't remove
    each other's words, and rows without one come after all others. Other columns
    are not read.
    """
    ranked = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"))
    repeated = repeated_windows(ranked.select("doc", "text"), size, row_bits)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                windows, at, bounds = text_windows(texts, size)
                starts = np.searchsorted(at, bounds)
                removed, kept = np.zeros(len(texts), np.int64), []
                for k, (text, gone) in enumerate(zip(texts, batch["windows"].slice(first, len(texts)))):
                    words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                    if gone.is_valid:
                        own = slice(starts[k], starts[k + 1])
                        hit = at[own][np.isin(windows[own].view(np.int64), gone.values.to_numpy())] - bounds[k]
                        change = np.zeros(len(words) + 1, np.int64)
                        change[hit] += 1
                        change[hit + size] -= 1
                        stays = np.cumsum(change[:-1]) == 0
                        removed[k] = len(words) - np.count_nonzero(stays)
                        words = list(compress(words, stays))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(bounds)), pa.array(removed),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (ranked.join(repeated, "doc", "left").select("doc_id", "text", "windows")
            .mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its passages of 13 words or more that an earlier one has; the text left is given by its hash."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
