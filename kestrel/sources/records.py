"""CSV files whose quoted fields hold line breaks, in any encoding that keeps ASCII bytes apart, read in parallel.

A file is cut into blocks wherever Spark likes. Whether a line begins inside a
quoted field depends on the number of quotes before it: each block counts its
own, and one row a block carries the sum on. So no task reads a whole file.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.sources.tables import save_table

# An empty field without quotes is null, one in quotes is empty text; no field equals this marker.
CSV_OPTIONS = {"escape": '"', "nullValue": "\0", "multiLine": "true"}


def csv_records_scan(spark: SparkSession, path: str, schema: StructType, encoding: str = "utf-8", header: bool = True) -> DataFrame:
    """The records of the CSV file or folder at ``path`` under ``schema``.

    Text fields may stand in double quotes, with quotes inside doubled; commas,
    line breaks and white space in quotes belong to the value. Works for UTF-8,
    Latin-1, GB18030 and others in which a quote or line-feed byte is never part of
    another character. With ``header``, the first record of every file is left
    out. Blank lines between records are skipped. A record that doesn't fit has
    nulls, and its text in the column ``_corrupt_record`` if ``schema`` has it.
    """
    value = F.col("value")
    odd = (F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))) % 2
    # Saved, so that blocks and line numbers stay the same in all steps below.
    lines = save_table(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), odd.alias("odd"), value.cast("binary").alias("value")), "csv-lines")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("quotes"), F.min("line").alias("first")).select(
        "file", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes"),
        F.first("first").over(Window.partitionBy("file").orderBy("block")).alias("header"))
    within = Window.partitionBy("file", "block").orderBy("line")
    quotes = F.col("quotes") + F.sum("odd").over(within) - F.col("odd")
    marked = lines.join(blocks, ["file", "block"]).withColumn("start", F.when(quotes % 2 == 0, F.col("line")))
    marked = marked.withColumn("start", F.last("start", ignorenulls=True).over(within))
    carried = marked.groupBy("file", "block").agg(F.max("start").alias("last")).select(
        "file", "block", F.last("last", ignorenulls=True).over(before).alias("carried"))
    placed = marked.join(carried, ["file", "block"]).withColumn("start", F.coalesce("start", "carried"))
    if header:
        placed = placed.where("start != header")
    records = placed.groupBy("start").agg(F.array_sort(F.collect_list(F.struct("line", "value"))).alias("lines"))
    text = _decoded(F.col("lines.value"), encoding)
    parsed = F.from_csv("text", schema.simpleString(), CSV_OPTIONS).alias("record")
    return records.select(text.alias("text")).where("text != ''").select(parsed).select("record.*")


def _decoded(lines: Column, encoding: str) -> Column:
    """The lines of a record joined and decoded; bytes that the encoding lacks become replacement characters."""
    @F.arrow_udf("string")
    def decode(records: pa.Array) -> pa.Array:
        return pa.array([b"\n".join(r).decode(encoding, "replace").removesuffix("\r") for r in records.to_pylist()], pa.string())

    return decode(lines)
