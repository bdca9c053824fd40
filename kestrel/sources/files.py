"""File readers and SQL over registered views.

CSV options are explicit: a header, doubled quotes as the escape, and either
an inferred schema (one extra pass over the file) or a declared one (no extra
pass, preferred for large inputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_infer_scan(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def csv_schema_scan(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """CSV read against a declared schema."""
    return spark.read.schema(schema).csv(path, header=header, escape='"')


def csv_encoded_scan(spark: SparkSession, path: str, encoding: str, header: bool = True,
                     schema: StructType | str | None = None) -> DataFrame:
    """CSV in a non-UTF-8 encoding (for example ISO-8859-1), quoted fields may span lines."""
    reader = spark.read.option("encoding", encoding).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path, header=header)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def sql_over_view(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Registers each DataFrame as a temporary view under its keyword name and runs ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def table_from_rows(spark: SparkSession, rows, schema: StructType | str | None = None) -> DataFrame:
    """A table from Python tuples or a pandas frame, typed by ``schema`` or inferred."""
    return spark.createDataFrame(rows, schema)
