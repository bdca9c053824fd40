"""Ranks all documents for a set of query items by weighted term matches, with exact integer scores.

The terms are dealt to a few owners by how common they are, rare ones first.
Bundles of items visit the owners one after the other. For a block of documents,
a bundle carries a sparse accumulator per item; each owner cogroups them with its
own postings of that block and adds its terms' contributions. Documents that the
terms still to come can't lift into the best ones of their block are let go on
the way, so common terms rarely add new documents. The best of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bitmaps import in_bitmap, key_bitmap
from kestrel.llm.words import LETTERS_AND_DIGITS, text_slices, word_hashes
from kestrel.operators.windows import top_k_per_group
from kestrel.sources.tables import read_table, save_table

OWNER_SHARES = (0.002, 0.05, 1.0)  # an owner's terms occur in up to this share of the documents
DOCS_PER_BLOCK = 16_384
ITEMS_PER_BUNDLE = 256
TERM_SCALE = 1_000_000  # a term counts less than this, times its weight


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of every item as hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                hashes, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
                ids = batch["item_id"].slice(first, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), np.diff(bounds))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], ["item_id", "term"])

    source = items.select("item_id", "text")
    id_type = source.schema["item_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"item_id {id_type}, term long").distinct()


def _postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, tfs``: a document's number of terms, and how often it has each wanted one."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                hashes, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
                at = np.flatnonzero(in_bitmap(wanted, hashes))
                owner, term = np.searchsorted(bounds, at, side="right") - 1, hashes[at]
                order = np.lexsort((term, owner))
                owner, term = owner[order], term[order]
                new = np.ones(len(at), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])
                heads = np.flatnonzero(new)
                offsets = pa.array(np.searchsorted(owner[heads], np.arange(len(texts) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in
                         (term[heads].view(np.int64), np.diff(np.append(heads, len(at))))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(bounds)), *lists],
                                                 ["doc_id", "n", "terms", "tfs"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, n long, terms array<long>, tfs array<long>")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the row of each."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def _visit(owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds the contributions of one owner's terms to the accumulators of a bundle over a block of documents."""
    last = owner == len(OWNER_SHARES) - 1

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        rows, held_by = _lists(bundle["rows"])
        all_rows, at = np.unique(np.concatenate([rows, postings["row"].to_numpy()]), return_inverse=True)
        scores = np.zeros((len(bundle), len(all_rows)), np.int64)
        doc_of = np.zeros(len(all_rows), np.int64)
        scores[held_by, at[: len(rows)]] = _lists(bundle["scores"])[0]
        doc_of[at[: len(rows)]] = _lists(bundle["docs"])[0]
        doc_of[at[len(rows):]] = postings["doc_id"].to_numpy()

        term, posting = _lists(postings["terms"])
        tf, length = _lists(postings["tfs"])[0], postings["m"].to_numpy()[posting]
        value = 1_000_000_000 * tf // (1000 * tf + 20 * length)
        order = np.argsort(term, kind="stable")
        term, value, column = term[order], value[order], at[len(rows):][posting][order]
        wanted, item = _lists(bundle["terms"])
        weight, owned_by = _lists(bundle["weights"])[0], _lists(bundle["owners"])[0]
        begin, end = np.searchsorted(term, wanted), np.searchsorted(term, wanted, side="right")
        for i, w, a, b in zip(*(v[(owned_by == owner) & (begin < end)] for v in (item, weight, begin, end))):
            scores[i, column[a:b]] += w * value[a:b]

        to_come = np.bincount(item, np.where(owned_by > owner, weight, 0), len(bundle)).astype(np.int64) * TERM_SCALE
        kept = []
        for own, more in zip(scores, to_come):
            found = np.flatnonzero(own)
            if len(found) > k:
                lowest = np.partition(own[found], len(found) - k)[len(found) - k]
                found = found[own[found] + more >= lowest]
                if last:
                    found = found[np.lexsort((all_rows[found], doc_of[found], -own[found]))[:k]]
            kept.append(found)
        offsets = pa.array(np.cumsum([0, *map(len, kept)]).astype(np.int32))
        flat = np.concatenate(kept)
        of_item = np.repeat(np.arange(len(kept)), [len(f) for f in kept])
        for name, values in (("rows", all_rows[flat]), ("docs", doc_of[flat]), ("scores", scores[of_item, flat])):
            bundle = bundle.set_column(bundle.column_names.index(name), name, pa.ListArray.from_arrays(offsets, pa.array(values)))
        return bundle

    return visit


def _each(n: int) -> Column:
    """One row for every number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id long, text, ...)`` for each of ``items(item_id, text, ...)``.

    Returns ``item_id, rank, doc_id, score`` for scores above 0, equal ones by
    ascending doc_id. Terms are runs of letters, digits and non-ASCII characters,
    A-Z read as a-z, and compared by 64-bit hashes. With N documents that have
    terms, L terms in all and n in this document, its length is m = 50 +
    50 n N div L, and a term that df documents have and this one tf times adds
    floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 20 m)).

    Null texts have no terms; items without a matching term have no rows. Rows of
    items with the same id form one item. Each row of ``docs`` is ranked by itself,
    repeated ids too; rows without a doc_id count in N, L and df but can't be
    returned.
    """
    terms = save_table(_item_terms(items), "item-terms")
    found = _postings(docs, key_bitmap(terms, "term")).withColumn("row", F.monotonically_increasing_id())
    found = save_table(found.where("n > 0"), "postings")
    n_docs, n_terms = found.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_blocks = -(-n_docs // DOCS_PER_BLOCK) or 1
    n_bundles = -(-terms.select("item_id").distinct().count() // ITEMS_PER_BUNDLE) or 1

    df = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES[:-1])
    weighed = save_table(terms.join(df, "term").select("item_id", "term", weight.alias("weight"), owner.alias("owner")), "weights")

    parts = [F.collect_list(F.struct("term", "weight", "owner")).alias("t")]
    bundles = weighed.groupBy("item_id").agg(*parts).select(
        F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).alias("bundle"), "item_id", F.col("t.term").alias("terms"),
        F.col("t.weight").alias("weights"), F.col("t.owner").cast("array<long>").alias("owners"),
        *(F.array().cast("array<long>").alias(c) for c in ("rows", "docs", "scores")))
    bundles = bundles.withColumn("block", _each(n_blocks))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bundles.schema)

    length = F.expr(f"50 + (50 * n * {n_docs}L) div {max(1, n_terms)}L").alias("m")
    blocked = found.where("doc_id is not null").select(
        F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block"), "row", F.col("doc_id").cast("long"), length, "terms", "tfs")
    for number in range(len(OWNER_SHARES)):
        owned = _owned(blocked, key_bitmap(weighed.where(F.col("owner") == number), "term"))
        owned = owned.withColumn("bundle", _each(n_bundles))
        bundles = (bundles.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
                   .applyInArrow(_visit(number, k), schema))
    best = bundles.select("item_id", F.explode(F.arrays_zip("rows", "docs", "scores")).alias("b")).select(
        "item_id", F.col("b.docs").alias("doc_id"), F.col("b.scores").alias("score"), F.col("b.rows").alias("row"))
    ranked = top_k_per_group(best, ["item_id"], [F.desc("score"), F.asc("doc_id"), F.asc("row")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _owned(postings: DataFrame, terms: np.ndarray) -> DataFrame:
    """The postings of one owner's terms; documents without any are left out."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            (term, row), tf = _lists(table["terms"]), _lists(table["tfs"])[0]
            own = in_bitmap(terms, term.view(np.uint64))
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(row[own], minlength=len(table)))).astype(np.int32))
            for name, values in (("terms", term[own]), ("tfs", tf[own])):
                table = table.set_column(table.column_names.index(name), name, pa.ListArray.from_arrays(offsets, pa.array(values)))
            yield from table.filter(pa.array(np.diff(offsets) > 0)).to_batches()

    return postings.mapInArrow(pick, "block long, row long, doc_id long, m long, terms array<long>, tfs array<long>")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
