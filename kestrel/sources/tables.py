"""Parquet tables, the shared work folder and size-checked broadcasts.

Jobs write their intermediate and final tables under the shared folder the
cluster names in ``spark.checkpoint.dir`` (``kestrel.work.dir`` overrides it).
Each process writes into its own run folder, so a job never overwrites or
deletes anything it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN_ID = uuid.uuid4().hex[:12]

# Default row bound for broadcasting a side of a join without a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``kestrel.work.dir``, else ``spark.checkpoint.dir``."""
    for key in ("kestrel.work.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task runs in this process, so a fresh local folder is shared.
        folder = tempfile.mkdtemp(prefix="kestrel-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared work folder: set spark.checkpoint.dir (or kestrel.work.dir) to a folder every executor can reach"
    )


def run_folder(spark: SparkSession) -> str:
    """This process's run folder under the shared work folder."""
    return f"{work_dir(spark)}/kestrel-runs/{_RUN_ID}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh path for table ``name`` inside this process's run folder."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete the shuffle files of a job once it ends, not when the driver next collects garbage."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet into the run folder and returns the table read back.

    Reading the written files back cuts the lineage, so later stages start from
    stored data instead of recomputing the plan, and a lost executor only costs
    the tasks of the current stage.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _shuffles_cleaned(spark):
        writer.parquet(path)
    return spark.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` to the shared checkpoint folder (never to executor-local storage)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/kestrel-checkpoints")
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and the join shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
