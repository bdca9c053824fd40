"""Passenger jobs: profiling, null counts, mean fill, features, key-hash sampling and the survival model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import key_unit, map_codes, string_length
from kestrel.operators import models, reports
from kestrel.sources.tables import read_table, run_path, save_table

# Port of embarkation codes; any other value (or null) is 0.
EMBARKED_CODES = {"C": 1, "Q": 2, "S": 3}
# Sampling fractions per survival label; unlisted labels are dropped.
SAMPLE_FRACTIONS = {0: 0.1, 1: 0.5}
PROFILE_COLUMNS = ["Age", "Fare", "SibSp", "Parch", "Pclass"]


def passenger_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls in every passenger column, with the row count, from one scan."""
    return reports.null_counts(read_table(spark, tables, "passengers"))


PASSENGER_NULL_COUNTS_SQL = """
SELECT column_name, n_null, n_rows FROM (
  SELECT count(*) AS n_rows,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\"" for c in
    ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
) + """
  FROM passengers) UNPIVOT (n_null FOR column_name IN (PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked))
"""


def passenger_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric passenger columns."""
    return reports.describe_columns(read_table(spark, tables, "passengers"), PROFILE_COLUMNS)


PASSENGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS n, avg(\"{c}\"::DOUBLE) AS mean, "
    f"CASE WHEN count(\"{c}\") >= 2 THEN stddev_samp(\"{c}\"::DOUBLE) END AS stddev, "
    f"min(\"{c}\")::DOUBLE AS min, max(\"{c}\")::DOUBLE AS max FROM passengers"
    for c in PROFILE_COLUMNS
)


def mean_fill(df: DataFrame, cols: list[str], flag_suffix: str | None = None) -> DataFrame:
    """Replaces nulls in each column with that column's own mean (one tiny aggregate, broadcast)."""
    means = df.agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))  # a single row
    for c in cols:
        if flag_suffix:
            out = out.withColumn(f"{c.lower()}{flag_suffix}", F.col(c).isNull())
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"__mean_{c}")))
    return out.drop(*[f"__mean_{c}" for c in cols])


def passenger_mean_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Age and Fare with nulls replaced by each column's own mean, and flags for filled values."""
    p = read_table(spark, tables, "passengers").select("PassengerId", "Age", "Fare")
    out = mean_fill(p, ["Age", "Fare"], flag_suffix="_filled")
    return out.select("PassengerId", "Age", "Fare", "age_filled", "fare_filled")


PASSENGER_MEAN_FILL_SQL = """
SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM passengers)) AS Age,
       coalesce(Fare, (SELECT avg(Fare) FROM passengers)) AS Fare,
       Age IS NULL AS age_filled, Fare IS NULL AS fare_filled
FROM passengers
"""


def feature_columns(df: DataFrame) -> DataFrame:
    """Derived survival features that need no fitted statistics."""
    return df.select(
        "*",
        F.when(F.col("Sex") == "male", 0).otherwise(1).alias("sex_code"),
        map_codes("Embarked", EMBARKED_CODES, 0).alias("embarked_code"),
        string_length("Name").alias("name_length"),
        F.col("Cabin").isNotNull().cast("int").alias("has_cabin"),
        (F.col("SibSp") + F.col("Parch") + 1).alias("family_size"),
    )


def passenger_features(spark: SparkSession, tables: str) -> DataFrame:
    """The survival model's features for every passenger, Age and Fare mean-filled over all passengers."""
    p = feature_columns(read_table(spark, tables, "passengers"))
    filled = mean_fill(p, ["Age", "Fare"])
    return filled.select("PassengerId", "Pclass", "sex_code", "embarked_code", "name_length", "has_cabin",
                         F.col("Age").alias("age"), F.col("Fare").alias("fare"), "family_size")


PASSENGER_FEATURES_SQL = """
SELECT PassengerId, Pclass, CASE WHEN Sex = 'male' THEN 0 ELSE 1 END AS sex_code,
       CASE Embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 WHEN 'S' THEN 3 ELSE 0 END AS embarked_code,
       length(Name) AS name_length, CASE WHEN Cabin IS NULL THEN 0 ELSE 1 END AS has_cabin,
       coalesce(Age, (SELECT avg(Age) FROM passengers)) AS age, coalesce(Fare, (SELECT avg(Fare) FROM passengers)) AS fare,
       SibSp + Parch + 1 AS family_size
FROM passengers
"""


def stratified_sample(df: DataFrame, label: str, fractions: dict, key: str, prefix: str = "0:") -> DataFrame:
    """Keeps a row when its key hash is below its label's fraction; unlisted labels are dropped.

    Reproducible by key, independent of partitioning and of other rows.
    """
    u = key_unit(key, prefix)
    expr = None
    for value, f in fractions.items():
        cond = F.col(label) == F.lit(value)
        expr = F.when(cond, F.lit(float(f))) if expr is None else expr.when(cond, F.lit(float(f)))
    frac = expr.otherwise(F.lit(-1.0))
    return df.withColumn("u", u).where(F.col("u") < frac)


def passenger_stratified_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled passengers sampled 10% of non-survivors and 50% of survivors, by key hash."""
    p = read_table(spark, tables, "passengers").select("PassengerId", "Survived")
    return stratified_sample(p, "Survived", SAMPLE_FRACTIONS, "PassengerId").select("PassengerId", "Survived", "u")


_U_SQL = "(('0x' || substr(md5('0:' || CAST(PassengerId AS VARCHAR)), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"

PASSENGER_STRATIFIED_SAMPLE_SQL = f"""
SELECT PassengerId, Survived, u FROM (SELECT PassengerId, Survived, {_U_SQL} AS u FROM passengers)
WHERE (Survived = 0 AND u < 0.1) OR (Survived = 1 AND u < 0.5)
"""


def split_by_key(df: DataFrame, key: str, train_share: float, prefix: str = "0:") -> DataFrame:
    """Adds ``split`` = 'train' when the key hash is below ``train_share``, else 'test'."""
    return df.withColumn("split", F.when(key_unit(key, prefix) < train_share, "train").otherwise("test"))


def passenger_train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled passengers split 80/20 by key hash."""
    p = read_table(spark, tables, "passengers").where(F.col("Survived").isNotNull()).select("PassengerId")
    return split_by_key(p, "PassengerId", 0.8)


PASSENGER_TRAIN_TEST_SPLIT_SQL = f"""
SELECT PassengerId, CASE WHEN {_U_SQL} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM passengers WHERE Survived IS NOT NULL
"""


def survivors_by_port_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Survivors per port of embarkation, answered by SQL over a registered view."""
    read_table(spark, tables, "passengers").createOrReplaceTempView("passengers")
    return spark.sql(
        "SELECT Embarked, count(PassengerId) AS count FROM passengers WHERE Survived = 1 GROUP BY Embarked")


SURVIVORS_BY_PORT_SQL = "SELECT Embarked, count(PassengerId) AS count FROM passengers WHERE Survived = 1 GROUP BY Embarked"

SURVIVAL_FEATURES = ["Pclass", "sex_code", "Age", "Fare", "SibSp", "Parch", "name_length", "embarked_code"]


def survival_features(passengers: DataFrame) -> DataFrame:
    """The survival model's input columns; ``label`` is null where ``Survived`` is."""
    doubles = {c: F.col(c).cast("double") for c in ("Age", "Fare")}
    return feature_columns(passengers).withColumns(doubles | {"label": F.col("Survived").cast("double")})


def survival_pipeline() -> Pipeline:
    """Fills Age and Fare with the training rows' means, then a random forest of 20 trees, depth 5, 32 bins and Gini impurity."""
    from pyspark.ml.feature import Imputer

    return Pipeline(stages=[
        Imputer(inputCols=["Age", "Fare"], outputCols=["Age", "Fare"], strategy="mean"),
        VectorAssembler(inputCols=SURVIVAL_FEATURES, outputCol="features", handleInvalid="keep"),
        models.forest(numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=42, labelCol="label"),
    ])


def survival_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest (20 trees, depth 5, 32 bins, Gini) on 80% of labelled passengers, scored on the rest.

    Age and Fare are filled with training-split means (an Imputer fitted on the
    training rows only). The fitted pipeline is saved and held-out accuracy and
    AUC are written to a metrics table.
    """
    p = survival_features(read_table(spark, tables, "passengers").where(F.col("Survived").isNotNull()))
    p = split_by_key(p, "PassengerId", 0.8)
    train, test = p.where(F.col("split") == "train"), p.where(F.col("split") == "test")
    model = survival_pipeline().fit(train)
    model.write().save(run_path(spark, "survival_model"))
    scored = model.transform(test).select(
        "PassengerId", "Survived", models.positive_probability().alias("probability"), "label",
    ).withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    scored = save_table(scored, "survival_predictions")
    acc = scored.agg(F.avg((F.col("prediction") == F.col("Survived")).cast("double"))).first()[0]
    auc = reports.roc_auc(scored, "Survived", "probability").first()["auc"]
    spark.createDataFrame([(acc, auc)], "accuracy double, auc double").write.parquet(run_path(spark, "survival_metrics"))
    return scored.select("PassengerId", "Survived", "prediction", "probability")


def passenger_survival_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The survival model, trained on all labelled passengers, gives each one without a label a probability of survival.

    Passengers with nulls are scored as well. Without any labelled passenger there is no model and no row.
    """
    p = survival_features(read_table(spark, tables, "passengers"))
    labelled = p.where("label is not null")
    if labelled.isEmpty():
        return spark.createDataFrame([], "PassengerId long, prediction int, probability double")
    scored = survival_pipeline().fit(labelled).transform(p.where("label is null"))
    return scored.select("PassengerId", models.positive_probability().alias("probability")).select(
        "PassengerId", (F.col("probability") >= 0.5).cast("int").alias("prediction"), "probability")
