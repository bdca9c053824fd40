"""Credit jobs on ``borrowers``: cleaning, cohort reports, rule metrics, segments.

Every report is a single scan: cohort counts are conditional aggregates, so
the borrowers table is read once per report however many cohorts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import models, relational, reports
from kestrel.sources.tables import read_table

AGE_EDGES = [0, 25, 35, 50, 70, 100]
# Age grades: (grade, lowest age, highest age), both ends inclusive.
AGE_GRADES = [("young", 18, 29), ("adult", 30, 44), ("middle", 45, 59), ("senior", 60, 74), ("elder", 75, 120)]
SENTINELS = (96, 98)


def borrowers_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Renames the credit columns and nulls the sentinel past-due codes 96/98 and impossible age 0."""
    b = read_table(spark, tables, "borrowers")

    def no_sentinel(c: str):
        return F.when(~F.col(c).isin(*SENTINELS), F.col(c))

    return b.select(
        "borrower_id",
        F.col("serious_dlq_2yrs").alias("y"),
        F.when(F.col("age") != 0, F.col("age")).alias("age"),
        no_sentinel("past_due_30_59").alias("days_30_59"),
        no_sentinel("past_due_60_89").alias("days_60_89"),
        no_sentinel("late_90_days").alias("days_90"),
        "monthly_income",
    )


BORROWERS_CLEAN_SQL = """
SELECT borrower_id, serious_dlq_2yrs AS y, CASE WHEN age <> 0 THEN age END AS age,
       CASE WHEN past_due_30_59 NOT IN (96, 98) THEN past_due_30_59 END AS days_30_59,
       CASE WHEN past_due_60_89 NOT IN (96, 98) THEN past_due_60_89 END AS days_60_89,
       CASE WHEN late_90_days NOT IN (96, 98) THEN late_90_days END AS days_90,
       monthly_income
FROM borrowers
"""


def credit_age_band_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Good (0) and bad (1) borrowers per age band; inner edges count in both neighbouring bands."""
    b = read_table(spark, tables, "borrowers").select("age", "serious_dlq_2yrs")
    out = reports.band_label_counts(b, "age", AGE_EDGES, "serious_dlq_2yrs", closed="both")
    return out.select(F.col("lo").cast("int"), F.col("hi").cast("int"), "n_negative", "n_positive")


CREDIT_AGE_BAND_COUNTS_SQL = """
WITH bands(lo, hi) AS (VALUES (0, 25), (25, 35), (35, 50), (50, 70), (70, 100))
SELECT lo, hi,
       count(b.age) FILTER (WHERE b.serious_dlq_2yrs = 0) AS n_negative,
       count(b.age) FILTER (WHERE b.serious_dlq_2yrs = 1) AS n_positive
FROM bands LEFT JOIN borrowers b ON b.age BETWEEN bands.lo AND bands.hi
GROUP BY lo, hi
"""


def credit_default_report(spark: SparkSession, tables: str) -> DataFrame:
    """Overall default share, defaults by (overlapping) age band and by past-due history, in one scan."""
    b = read_table(spark, tables, "borrowers").select("age", "past_due_30_59", "past_due_60_89", "serious_dlq_2yrs")
    age = F.col("age")
    cohorts = [("overall", "all", F.lit(True))]
    cohorts += [("age", f"{lo}-{hi}", (age >= lo) & (age <= hi)) for lo, hi in zip(AGE_EDGES[:-1], AGE_EDGES[1:])]
    p1, p2 = F.col("past_due_30_59") > 0, F.col("past_due_60_89") > 0
    cohorts += [("past_due", "30-59", p1), ("past_due", "60-89", p2), ("past_due", "both", p1 & p2)]
    return reports.cohort_label_counts(b, cohorts, "serious_dlq_2yrs", good=0, bad=1)


CREDIT_DEFAULT_REPORT_SQL = """
WITH c(section, cohort, lo, hi, kind) AS (VALUES
  ('overall', 'all', NULL, NULL, 'all'),
  ('age', '0-25', 0, 25, 'age'), ('age', '25-35', 25, 35, 'age'), ('age', '35-50', 35, 50, 'age'),
  ('age', '50-70', 50, 70, 'age'), ('age', '70-100', 70, 100, 'age'),
  ('past_due', '30-59', NULL, NULL, 'p1'), ('past_due', '60-89', NULL, NULL, 'p2'), ('past_due', 'both', NULL, NULL, 'p12')),
m AS (
  SELECT c.section, c.cohort,
         count(*) FILTER (WHERE b.serious_dlq_2yrs = 0) AS n_good,
         count(*) FILTER (WHERE b.serious_dlq_2yrs = 1) AS n_bad
  FROM c LEFT JOIN borrowers b ON
       (c.kind = 'all') OR (c.kind = 'age' AND b.age BETWEEN c.lo AND c.hi)
       OR (c.kind = 'p1' AND b.past_due_30_59 > 0) OR (c.kind = 'p2' AND b.past_due_60_89 > 0)
       OR (c.kind = 'p12' AND b.past_due_30_59 > 0 AND b.past_due_60_89 > 0)
  GROUP BY c.section, c.cohort)
SELECT section, cohort, n_good, n_bad,
       CASE WHEN n_good + n_bad = 0 THEN NULL ELSE n_bad::DOUBLE / (n_good + n_bad) END AS bad_share
FROM m
"""


def credit_age_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Grades each borrower's age by the inclusive low-high band table; ages in no band drop out."""
    b = read_table(spark, tables, "borrowers").select("borrower_id", "age")
    bands = spark.createDataFrame(AGE_GRADES, "grade string, low int, high int")
    return relational.band_join(b, "age", bands).select("borrower_id", "age", "grade")


CREDIT_AGE_GRADES_SQL = """
WITH g(grade, low, high) AS (VALUES ('young', 18, 29), ('adult', 30, 44), ('middle', 45, 59),
                                    ('senior', 60, 74), ('elder', 75, 120))
SELECT b.borrower_id, b.age, g.grade FROM borrowers b JOIN g ON b.age BETWEEN g.low AND g.high
"""


def income_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Ten equal-width bins of non-null monthly income, min to max, the last bin closed."""
    b = read_table(spark, tables, "borrowers").select("monthly_income")
    return reports.histogram(b, "monthly_income", bins=10)


INCOME_HISTOGRAM_SQL = """
WITH v AS (SELECT monthly_income::DOUBLE AS x FROM borrowers WHERE monthly_income IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(floor((x - r.lo) / ((r.hi - r.lo) / 10.0)), 0), 9) END::INT AS bin
      FROM v, r),
bins AS (SELECT range::INT AS bin FROM range(10))
SELECT bins.bin, r.lo + bins.bin * (r.hi - r.lo) / 10.0 AS lo, r.lo + (bins.bin + 1) * (r.hi - r.lo) / 10.0 AS hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS count
FROM bins, r
"""


def utilization_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC AUC of revolving utilisation as a raw delinquency score (ties count one half)."""
    b = read_table(spark, tables, "borrowers").select("revolving_utilization", "serious_dlq_2yrs")
    return reports.roc_auc(b, "serious_dlq_2yrs", "revolving_utilization")


UTILIZATION_AUC_SQL = """
WITH l AS (SELECT revolving_utilization AS s, serious_dlq_2yrs AS y FROM borrowers WHERE serious_dlq_2yrs IN (0, 1)),
r AS (SELECT s, y, rank() OVER (ORDER BY s) AS rk, count(*) OVER (PARTITION BY s) AS ties FROM l),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM l)
SELECT (sum(rk + (ties - 1) / 2.0) FILTER (WHERE y = 1) - c.n_pos * (c.n_pos + 1) / 2.0) / (c.n_pos * c.n_neg) AS auc,
       c.n_pos, c.n_neg
FROM r, c GROUP BY c.n_pos, c.n_neg
"""


def past_due_rule_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and hard-label AUC of 'any past-due count above zero'."""
    b = read_table(spark, tables, "borrowers")
    pred = ((F.col("past_due_30_59") > 0) | (F.col("past_due_60_89") > 0) | (F.col("late_90_days") > 0)).cast("int")
    scored = b.select(F.col("serious_dlq_2yrs").alias("y"), pred.alias("p"))
    return reports.binary_metrics(scored, "y", "p").select("accuracy", "precision", "recall", "f1", "auc")


PAST_DUE_RULE_METRICS_SQL = """
WITH s AS (SELECT serious_dlq_2yrs AS y,
                  CASE WHEN past_due_30_59 > 0 OR past_due_60_89 > 0 OR late_90_days > 0 THEN 1 ELSE 0 END AS p
           FROM borrowers WHERE serious_dlq_2yrs IN (0, 1)),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn FROM s),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rec,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr FROM c)
SELECT CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) END AS f1,
       (rec + tnr) / 2 AS auc
FROM m
"""


def _segment_input(spark: SparkSession, tables: str) -> DataFrame:
    b = read_table(spark, tables, "borrowers").select("borrower_id", "age", "monthly_income")
    return b.where(F.col("monthly_income").isNotNull() & (F.col("age") != 0) & F.col("age").isNotNull())


def borrower_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Five k-means segments on unscaled age and monthly income, attached to every included borrower."""
    data = _segment_input(spark, tables)
    fitted = models.kmeans_fit(data, ["age", "monthly_income"], k=5, seed=1)
    out = models.kmeans_assign(data, ["age", "monthly_income"], fitted.centers, name="segment")
    return out.select("borrower_id", "segment", "age", "monthly_income")


def segment_elbow_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..19, recomputed from each k's final centres."""
    data = _segment_input(spark, tables).select("age", "monthly_income").cache()
    try:
        rows = models.kmeans_elbow(data, ["age", "monthly_income"], range(2, 20), seed=1)
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k int, wssse double")
