"""Prepares a training corpus from ``documents``: filters, removes copies and leaks, and packs sequences.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
before the next stage reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontaminate, language, packing, shingle_join, tokens, toxicity
from kestrel.sources.tables import read_table, save_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that are more likely toxic than not."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents without letters and those that two languages fit about equally well.

    When no document has a known language there is nothing to learn from, and all with letters stay.
    """
    model = language.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language(F.col("text"), model)
    return docs.where((found["lang"] != language.UNDETERMINED) & ~found["ambiguous"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group linked by five-word shingle sets that are at least 80% alike.

    Rows with the same doc_id and text count once; different texts are told apart even if they share a doc_id.
    """
    key, rows = F.col("doc_id"), docs
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        key, rows = F.xxhash64("doc_id", "text"), docs.dropDuplicates(["doc_id", "text"])
    found = shingle_join.similar_documents(rows.select(key.alias("doc_id"), "text"), size=5, percent=80)
    groups = found.select(F.col("doc_id").alias("row_key"), "component_id")
    if rows is not docs:  # the smallest key is not that of the smallest doc_id
        groups = groups.join(rows.select(key.alias("row_key"), "doc_id"), "row_key")
        first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"].alias("first"))
        groups = groups.join(first, "component_id").select("row_key", F.col("first").alias("component_id"))
    copies = groups.where("row_key != component_id").select(F.col("row_key").alias("copy_key"))
    return rows.join(copies, key == F.col("copy_key"), "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that contain a ten-word passage of the benchmark, whatever their ids."""
    key = F.xxhash64("text")
    texts = docs.select(key.alias("doc_id"), "text")
    _, found = decontaminate.find_contamination(texts, read_table(spark, tables_dir, "benchmark"))
    leaked = found.select(F.col("doc_id").alias("leaked_key")).distinct()
    return docs.join(leaked, key == F.col("leaked_key"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name)
    return docs
