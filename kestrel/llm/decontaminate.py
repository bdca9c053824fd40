"""Finds benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words, and a document is
searched for exact occurrences of them. As a set join with full containment, one
necessary token per window is enough: its rarest shingle in the corpus. Only
document shingles equal to such a token are joined; positional and length bounds
place the window around the match, and the words themselves are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bitmaps import in_bitmap, key_bitmap
from kestrel.llm.words import LETTERS_AND_DIGITS, shingle_hashes, text_slices, word_hashes
from kestrel.sources.tables import read_table, save_table

SHINGLE = 3


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of 64-bit hashes as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), _signed(rows.ravel()))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, words, tokens``: the distinct windows of each item as word hashes, and their shingles' hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                hashes, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
                for k in range(len(texts)):
                    own = hashes[bounds[k]: bounds[k + 1]]
                    if not len(own):
                        continue
                    window = np.unique(np.lib.stride_tricks.sliding_window_view(own, min(size, len(own))), axis=0)
                    shingles = np.stack([shingle_hashes(w, min(SHINGLE, len(w))) for w in window])
                    ids = batch["item_id"].slice(first + k, 1).take(pa.array(np.zeros(len(window), np.int64)))
                    yield pa.RecordBatch.from_arrays([ids, _lists(window), _lists(shingles)], ["item_id", "words", "tokens"])

    source = items.select("item_id", "text")
    id_type = source.schema["item_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"item_id {id_type}, words array<long>, tokens array<long>")


def _shingle_frequencies(docs: DataFrame, bitmap: np.ndarray, sizes: list[int]) -> DataFrame:
    """``token, n``: how often shingles that the bitmap lets through occur in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                hashes, _ = word_hashes(texts, LETTERS_AND_DIGITS)
                for size in sizes:  # runs across two texts only add a few counts to an order of rarity
                    tokens = shingle_hashes(hashes, size)
                    token, n = np.unique(tokens[in_bitmap(bitmap, tokens)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([_signed(token), pa.array(n)], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _token_matches(docs: DataFrame, bitmap: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """``doc_id, n_words, matches``: each match has its token, position and the words up to ``reach`` around it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                hashes, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
                found: list[tuple[np.ndarray, np.ndarray]] = []
                for size in sizes:
                    tokens = shingle_hashes(hashes, size)
                    at = np.flatnonzero(in_bitmap(bitmap, tokens))
                    ends = bounds[np.searchsorted(bounds, at, side="right")]
                    at = at[at + size <= ends]
                    found.append((at, tokens[at]))
                at, token = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, token = at[order], token[order]
                text = np.searchsorted(bounds, at, side="right") - 1
                lo, hi = np.maximum(at - reach, bounds[text]), np.minimum(at + reach + 1, bounds[text + 1])
                lengths = hi - lo
                ends = np.cumsum(lengths)
                around = hashes[np.repeat(lo - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)]
                matches = pa.StructArray.from_arrays(
                    [_signed(token), pa.array(at - bounds[text]), pa.array(at - lo),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), _signed(around))],
                    ["token", "at", "before", "around"])
                starts = pa.array(np.searchsorted(at, bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(starts, matches)], ["doc_id", "n_words", "matches"])

    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(search, f"doc_id {id_type}, n_words long, matches array<struct<token: long, at: long, "
                                     "before: long, around: array<long>>>")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """Occurrences of windows of ``items(item_id, text)`` in ``docs(doc_id, text)``.

    Returns the documents as ``doc_id, n_words`` and the occurrences as
    ``doc_id, start, length, item_ids`` (word positions; the items that have this
    window). Windows have ``size`` consecutive words; an item with fewer, but not
    none, is one window. Null and empty texts have no words. A document id is
    expected once; repeated items and overlapping windows are all reported.
    Words are compared by 64-bit hashes, ten in a row for a full window.
    """
    windows = save_table(item_windows(items, size).groupBy("words").agg(
        F.collect_set("item_id").alias("item_ids"), F.first("tokens").alias("tokens")), "windows")
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    tokens = windows.select("words", F.posexplode("tokens").alias("offset", "token"))
    counts = _shingle_frequencies(docs, key_bitmap(tokens, "token"), sizes)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "offset", "token")).alias("r")
    prefix = save_table(tokens.join(counts, "token", "left").groupBy("words").agg(rarest)
                        .join(windows.select("words", "item_ids"), "words")
                        .select("r.token", "r.offset", "words", "item_ids"), "prefixes")
    searched = save_table(_token_matches(docs, key_bitmap(prefix, "token"), sizes, size - 1), "matches")
    found = searched.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*").join(prefix, "token")
    first = F.col("before") - F.col("offset")
    found = found.where((first >= 0) & (first + F.size("words") <= F.size("around")))
    found = found.where(F.slice("around", (first + 1).cast("int"), F.size("words")) == F.col("words"))
    return searched.select("doc_id", "n_words"), found.select(
        "doc_id", (F.col("at") - F.col("offset")).alias("start"), F.size("words").alias("length"), "item_ids")


def contamination_report(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: its words, the words inside any occurrence of a window, and the items that occur.

    ``items_sha256`` is the hash of the item ids, sorted as strings and joined by
    commas. Items without an id count for hit words but not as items. Rows are told
    apart by doc_id and text, so missing and repeated ids don't mix their results.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    documents, found = find_contamination(docs.select(row.alias("doc_id"), "text"), items, size)
    found = save_table(found, "occurrences")
    hits = (found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
            .distinct().groupBy("doc_id").agg(F.count("at").alias("n_hit")))
    named = (found.select("doc_id", F.explode(F.col("item_ids").cast("array<string>")).alias("item_id")).distinct()
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("ids")))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (documents.join(hits, "doc_id", "left").join(named, "doc_id", "left")
            .select("doc_id.doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked for ten-word passages of the benchmark."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
