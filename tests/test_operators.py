from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kestrel.sources import files


def test_csv_round_trips(spark, tmp_path):
    # Made-up rows for the test, including a doubled quote and a null.
    df = spark.createDataFrame([(1, 'say "hi"', 2.5), (2, None, None), (3, "café", 1.0)], "id int, s string, x double")
    path = str(tmp_path / "csv")
    df.write.csv(path, header=True, escape='"')
    inferred = files.csv_infer_scan(spark, path)
    declared = files.csv_schema_scan(spark, path, "id int, s string, x double", header=True)
    for got in (inferred, declared):
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in df.collect())
    latin = str(tmp_path / "latin")
    df.write.option("encoding", "ISO-8859-1").csv(latin, header=True, escape='"')
    back = files.csv_encoded_scan(spark, latin, "ISO-8859-1", schema="id int, s string, x double")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_sql_over_view(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id int, k string")
    out = files.sql_over_view(spark, "SELECT k, count(id) AS n FROM t GROUP BY k", t=df)
    assert sorted(out.collect(), key=str) == sorted([("a", 2), (None, 1)], key=str)


def test_block_positions_with_a_hot_group(spark):
    from pyspark.sql import Window

    from kestrel.operators import windows

    # Made-up requests: group 1 holds about 90% of the rows, with ties on t broken by id.
    df = spark.range(0, 5000).select(
        F.col("id"), F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(1)).alias("g"),
        (F.col("id") % 997).alias("t"))
    got = windows.ordered_position(df, ["g"], [F.col("t"), F.col("id")], split=F.col("t"), buckets=16)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).cast("bigint"))
    assert got.select("id", "g", "t", "position").exceptAll(want.select("id", "g", "t", "position")).count() == 0
    assert got.count() == 5000


def test_block_running_sum(spark):
    from pyspark.sql import Window

    from kestrel.operators import windows

    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).cast("double").alias("s"), (F.col("id") % 5).alias("v"))
    got = windows.global_running_sum(df, "s", "v", "before", buckets=8)
    want = df.withColumn("before", F.coalesce(F.sum("v").over(
        Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert got.select("s", "v", "before").exceptAll(want.select("s", "v", "before")).count() == 0
