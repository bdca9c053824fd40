"""A stored table that grows by whole batches.

The rows of a batch are written first. They can't be read until one commit
record, a single file, names them; so a refused or interrupted batch leaves no row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.quality import constraint_audit


class AppendReport(NamedTuple):
    """``n_rows`` appended, or the ``broken`` rules with the number of rows that break each."""

    batch: int
    n_rows: int
    broken: dict[str, int]


class BatchTable:
    """Rows under ``<path>/rows``, commit records under ``<path>/commits``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], not_null: Sequence[str] = ()):
        self.spark, self.path, self.key, self.not_null = spark, path.rstrip("/"), list(key), list(not_null)

    def create(self, rows: DataFrame, batch: int = 0) -> AppendReport:
        """Stores the first batch, under the same rules as later ones."""
        return self._store(rows, batch, self.broken_rules(rows))

    def append(self, rows: DataFrame, batch: int) -> AppendReport:
        """Stores ``rows`` as ``batch`` if all of them keep the rules, and else none. A stored batch is never repeated."""
        stored = self._commits().where(F.col("batch") == batch).first()
        if stored:
            return AppendReport(batch, stored["n_rows"], {})
        broken = self.broken_rules(rows)
        clashes = rows.join(self.read().select(self.key), self.key, "left_semi").count()
        return self._store(rows, batch, broken | ({"already_stored": clashes} if clashes else {}))

    def read(self) -> DataFrame:
        """All committed rows with their ``batch``."""
        rows = self.spark.read.parquet(f"{self.path}/rows")
        return rows.join(self._commits().select("written", "batch"), "written").drop("written")

    def broken_rules(self, rows: DataFrame) -> dict[str, int]:
        """Rows that break the key or not-null rule among themselves, by rule."""
        audit = constraint_audit(rows, self.key, self.not_null).groupBy("rule").agg(F.sum("n_rows").alias("n"))
        return {r["rule"]: r["n"] for r in audit.collect()}

    def _commits(self) -> DataFrame:
        return self.spark.read.schema("batch int, written string, n_rows long").parquet(f"{self.path}/commits")

    def _store(self, rows: DataFrame, batch: int, broken: dict[str, int]) -> AppendReport:
        if broken:
            return AppendReport(batch, 0, broken)
        written = f"w{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/written={written}"
        rows.write.parquet(folder)
        n_rows = self.spark.read.schema(rows.schema).parquet(folder).count()
        commit = self.spark.createDataFrame([(batch, written, n_rows)], "batch int, written string, n_rows long")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return AppendReport(batch, n_rows, {})
