"""Churn jobs on ``subscribers``: typed ingest with quarantine, the churn tree and usage scatter data."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from kestrel.functions.columns import key_unit
from kestrel.operators import models, quality, reports
from kestrel.sources.tables import run_path, save_table

_PERIODS = ["day", "eve", "night", "intl"]
SUBSCRIBERS_SCHEMA = StructType(
    [StructField("state", StringType()), StructField("account_length", IntegerType()),
     StructField("area_code", IntegerType()), StructField("international_plan", StringType()),
     StructField("voice_mail_plan", StringType()), StructField("number_vmail_messages", IntegerType())]
    + [f for p in _PERIODS for f in (StructField(f"total_{p}_minutes", DoubleType()),
                                     StructField(f"total_{p}_calls", IntegerType()),
                                     StructField(f"total_{p}_charge", DoubleType()))]
    + [StructField("customer_service_calls", IntegerType()), StructField("churn", StringType())]
)
COLUMNS = [f.name for f in SUBSCRIBERS_SCHEMA.fields]
CATEGORICAL = ["state", "international_plan", "voice_mail_plan"]
NUMERIC = [c for c, f in zip(COLUMNS, SUBSCRIBERS_SCHEMA.fields)
           if c not in CATEGORICAL and c != "churn" and not c.endswith("_charge")]
USAGE_COLUMNS = ["total_day_minutes", "total_eve_minutes", "total_night_minutes", "total_intl_minutes",
                 "customer_service_calls"]


def read_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribers under the declared schema."""
    return spark.read.schema(SUBSCRIBERS_SCHEMA).parquet(f"{tables.rstrip('/')}/subscribers.parquet")


def _churn_label():
    return F.when(F.col("churn") == "True", 1).when(F.col("churn") == "False", 0)


def subscribers_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed subscribers without incomplete rows or unknown labels, each exact repeat kept once, plus churn_label."""
    raw = read_subscribers(spark, tables)
    any_null = None
    for c in COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    clean, bad = quality.split_by_rules(raw, [("missing_value", any_null), ("unknown_label", _churn_label().isNull())])
    save_table(bad, "subscribers_quarantine")
    out = clean.distinct().withColumn("churn_label", _churn_label().cast("int"))
    return save_table(out, "subscribers_clean")


SUBSCRIBERS_INGEST_SQL = "SELECT DISTINCT *, CASE churn WHEN 'True' THEN 1 ELSE 0 END AS churn_label FROM subscribers WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS) + " AND churn IN ('True', 'False')"


def churn_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Decision tree for churn on an 80/20 row-hash split; test rows with prediction and churn probability.

    Text columns are indexed by falling frequency (unseen values get an extra
    index); the tree gets at least as many bins as there are states and
    class-balanced row weights. Held-out AUC goes to a metrics table.
    """
    raw = read_subscribers(spark, tables)
    feats = CATEGORICAL + NUMERIC
    data = raw.na.drop(subset=feats).distinct().withColumn("label", _churn_label().cast("double"))
    data = data.where(F.col("label").isNotNull())
    row_key = F.to_json(F.struct(*[F.col(c) for c in COLUMNS]))
    data = data.withColumn("split", F.when(key_unit(row_key, "0:") < 0.8, "train").otherwise("test")).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    stats = train.agg(F.countDistinct("state").alias("states"), F.count(F.lit(1)).alias("n"),
                      F.sum("label").alias("pos")).first()
    n, pos = float(stats["n"]), float(stats["pos"] or 0.0)
    # Churners are rare; weighting both classes to equal total mass keeps the tree from predicting "stay" everywhere.
    w_pos = n / (2.0 * pos) if pos else 1.0
    w_neg = n / (2.0 * (n - pos)) if n > pos else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1, w_pos).otherwise(w_neg))
    tree = models.tree(maxBins=max(60, int(stats["states"]) + 2), seed=42, weightCol="weight")
    model = Pipeline(stages=models.categorical_pipeline(CATEGORICAL, NUMERIC, one_hot=False) + [tree]).fit(train)
    scored = model.transform(test).select("state", "churn", "label", models.positive_probability().alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    scored = save_table(scored, "churn_predictions")
    auc = reports.roc_auc(scored, "label", "probability").first()["auc"]
    spark.createDataFrame([(auc,)], "test_auc double").write.parquet(run_path(spark, "churn_metrics"))
    data.unpersist()
    return scored.select("state", "churn", "prediction", "probability")


def usage_pair_density(spark: SparkSession, tables: str) -> DataFrame:
    """2-D bin counts (10 x 10 per column range) for every pair of usage columns."""
    return reports.pairwise_density(read_subscribers(spark, tables).select(*USAGE_COLUMNS), USAGE_COLUMNS, bins=10)


def _usage_sql() -> str:
    cols = USAGE_COLUMNS
    rng = ", ".join(f"min({c})::DOUBLE AS lo{i}, max({c})::DOUBLE AS hi{i}" for i, c in enumerate(cols))
    bins = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN hi{i} = lo{i} THEN 0 ELSE "
        f"CAST(least(greatest(floor(({c} - lo{i}) / ((hi{i} - lo{i}) / 10.0)), 0), 9) AS INTEGER) END AS b{i}"
        for i, c in enumerate(cols))
    parts = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            parts.append(f"SELECT '{cols[i]}' AS x_col, '{cols[j]}' AS y_col, b{i} AS x_bin, b{j} AS y_bin, count(*) AS count "
                         f"FROM b WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL GROUP BY b{i}, b{j}")
    return f"WITH r AS (SELECT {rng} FROM subscribers), b AS (SELECT {bins} FROM subscribers, r)\n" + \
        "\nUNION ALL\n".join(parts)


USAGE_PAIR_DENSITY_SQL = _usage_sql()
