"""Evaluation jobs over logged predictions (one row per student, scored week and model).

A model is the pair (model, feature_set). Exact repeated log rows are collapsed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strainscope.operators import comparison
from strainscope.operators import metrics as M
from strainscope.plans.io import write_table
from strainscope.sources.tables import PREDICTIONS, read_table


def _pred(spark, base):
    return read_table(spark, base, PREDICTIONS)


def evaluate_models(spark: SparkSession, base: str) -> DataFrame:
    """Whole evaluation job: the metrics table, written and read back."""
    return write_table(M.evaluate(_pred(spark, base)), "evaluation_metrics")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC (ties at half credit) per model and split."""
    rows = M.scored(_pred(spark, base))
    cm = rows.groupBy(*M.GROUP).agg(F.count(F.lit(1)).alias("rows"))
    return cm.join(M.ranking_metrics(rows), M.GROUP).select(*M.GROUP, "rows", "auc")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Step-wise average precision per model and split."""
    rows = M.scored(_pred(spark, base))
    cm = rows.groupBy(*M.GROUP).agg(F.count(F.lit(1)).alias("rows"))
    return cm.join(M.ranking_metrics(rows), M.GROUP).select(*M.GROUP, "rows", "ap")


def f1_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Positive-class F1 and accuracy of the logged hard predictions per model and split."""
    return M.classification_metrics(M.scored(_pred(spark, base))).select(
        *M.GROUP, "rows", "f1", "accuracy")


def brier_score(spark: SparkSession, base: str) -> DataFrame:
    """Brier score of the logged probabilities per model and split."""
    return M.classification_metrics(M.scored(_pred(spark, base))).select(*M.GROUP, "rows", "brier")


def overfit_gap(spark: SparkSession, base: str) -> DataFrame:
    """Training AUC minus test AUC per model."""
    rows = M.scored(_pred(spark, base)).filter(F.col("split").isin("train", "test"))
    auc = M.ranking_metrics(rows)
    wide = auc.groupBy(*M.MODEL).agg(
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("train_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"))
    return wide.withColumn("gap", F.col("train_auc") - F.col("test_auc"))


def probability_range(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest test-split probability per model."""
    p = _pred(spark, base).filter((F.col("split") == "test") & F.col("probability").isNotNull())
    return p.groupBy(*M.MODEL).agg(F.min("probability").alias("min_probability"),
                                   F.max("probability").alias("max_probability"))


def _leaderboard(pred: DataFrame) -> DataFrame:
    rows = M.scored(pred).filter(F.col("split").isin("validation", "test"))
    rm = M.ranking_metrics(rows)
    cm = M.classification_metrics(rows)
    both = rm.join(cm, M.GROUP)
    wide = both.groupBy(*M.MODEL).agg(
        F.max(F.when(F.col("split") == "validation", F.col("auc"))).alias("validation_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"),
        F.max(F.when(F.col("split") == "test", F.col("ap"))).alias("test_ap"),
        F.max(F.when(F.col("split") == "test", F.col("f1"))).alias("test_f1"))
    models = M.deduplicated(pred).select(*M.MODEL).distinct()
    wide = models.join(wide, M.MODEL, "left")
    # a handful of models per feature set: this window is over the leaderboard only
    w = Window.partitionBy("feature_set").orderBy(F.col("validation_auc").desc_nulls_last(),
                                                  M.family_rank(), "model")
    return wide.withColumn("rank", F.row_number().over(w))


def select_model(spark: SparkSession, base: str) -> DataFrame:
    """Leaderboard per feature set: ranked on validation AUC, reported on test."""
    return _leaderboard(_pred(spark, base)).select(
        "feature_set", "model", "validation_auc", "test_auc", "test_ap", "test_f1", "rank")


def model_summary(spark: SparkSession, base: str, models_dir: str | None = None) -> DataFrame:
    """Winner per feature set (validation AUC), written as a small JSON summary: to ``summary``
    beside the models in ``models_dir``, or to a new folder if none is given."""
    lb = _leaderboard(_pred(spark, base))
    win = (lb.filter(F.col("validation_auc").isNotNull())
           .withColumn("r", F.row_number().over(Window.partitionBy("feature_set").orderBy("rank")))
           .filter(F.col("r") == 1)
           .select("feature_set", "model", "validation_auc", "test_auc"))
    schema = T.StructType([T.StructField("feature_set", T.StringType()),
                           T.StructField("model", T.StringType()),
                           T.StructField("validation_auc", T.DoubleType()),
                           T.StructField("test_auc", T.DoubleType())])
    return write_table(win.coalesce(1), "model_summary", fmt="json", schema=schema,
                       path=f"{models_dir}/summary" if models_dir else None)


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows, positives, negatives and positive ratio per model and split."""
    rows = M.deduplicated(_pred(spark, base)).filter(F.col("y_true").isNotNull())
    g = rows.groupBy(*M.GROUP).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_if(F.col("y_true") == 1).alias("positives"),
                                   F.count_if(F.col("y_true") == 0).alias("negatives"))
    return g.withColumn("positive_ratio", F.col("positives") / F.col("rows"))


def risk_onsets(spark: SparkSession, base: str) -> DataFrame:
    """Weeks where a student's observed label turns from 0 to 1, per model."""
    return M.onsets(_pred(spark, base)).select(
        *M.MODEL, "student_id", "week_start", "y_true", "prev_y", "onset")


def early_detection_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of onsets flagged in one of the student's three preceding scored weeks."""
    return M.early_detection(_pred(spark, base))


def risk_band(spark: SparkSession, base: str) -> DataFrame:
    """App band, colour and diagnostic band of every distinct logged probability."""
    p = _pred(spark, base).select("probability").filter(F.col("probability").isNotNull()).distinct()
    return p.withColumns(M.risk_band("probability"))


PLATT_SCHEMA = T.StructType([T.StructField("model", T.StringType()),
                             T.StructField("feature_set", T.StringType()),
                             T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()),
                             T.StructField("n_rows", T.LongType())])


def alert_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """What every possible alert threshold would cost and catch, per model and split."""
    return M.threshold_table(_pred(spark, base))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Whether one logged model beats another on the same test weeks, beyond chance."""
    return comparison.compare(_pred(spark, base))


def _platt_fits(pred: DataFrame) -> dict:
    rows = M.scored(pred).filter(F.col("split") == "validation")
    return M.fit_platt(rows)


def platt_calibration(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Sigmoid parameters per model from validation students, saved as a small table."""
    fits = _platt_fits(_pred(spark, base))
    params = spark.createDataFrame([(k[0], k[1], float(a), float(b), int(n))
                                    for k, (a, b, n) in sorted(fits.items())], PLATT_SCHEMA)
    return write_table(params.coalesce(1), "calibration", fmt="json", path=path, schema=PLATT_SCHEMA)


def apply_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Test-split scores mapped through each model's fitted sigmoid."""
    pred = _pred(spark, base)
    fits = _platt_fits(pred)
    test = (M.deduplicated(pred)
            .filter((F.col("split") == "test") & F.col("probability").isNotNull()))
    return M.apply_platt(test, fits).select(*M.MODEL, "student_id", "week_start", "probability",
                                            "calibrated")


# ---------------------------------------------------------------- DuckDB checks

_SCORED = ("(SELECT * FROM (SELECT DISTINCT * FROM predictions) d "
           "WHERE y_true IS NOT NULL AND probability IS NOT NULL)")

_RANKING_SQL = f"""
SELECT model, feature_set, split,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
            sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CASE WHEN sum(pos) > 0 THEN
            sum(CASE WHEN pos > 0 THEN pos * (tot_pos - pos_below) / (tot_pos + tot_neg - pos_below - neg_below) END)
            / sum(pos) END AS ap
FROM (
  SELECT *, coalesce(sum(neg) OVER w, 0) AS neg_below, coalesce(sum(pos) OVER w, 0) AS pos_below,
         sum(pos) OVER g AS tot_pos, sum(neg) OVER g AS tot_neg
  FROM (SELECT model, feature_set, split, probability, count_if(y_true = 1) AS pos,
               count_if(y_true = 0) AS neg
        FROM {_SCORED} s GROUP BY ALL) c
  WINDOW w AS (PARTITION BY model, feature_set, split ORDER BY probability
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         g AS (PARTITION BY model, feature_set, split)) r
GROUP BY ALL
"""

_CLASSIFICATION_SQL = f"""
SELECT model, feature_set, split, count(*) AS rows, count_if(y_true = 1) AS positives,
       CASE WHEN 2 * count_if(y_true = 1 AND y_pred = 1) + count_if(y_true = 0 AND y_pred = 1)
                 + count_if(y_true = 1 AND y_pred = 0) > 0
            THEN 2.0 * count_if(y_true = 1 AND y_pred = 1)
                 / (2 * count_if(y_true = 1 AND y_pred = 1) + count_if(y_true = 0 AND y_pred = 1)
                    + count_if(y_true = 1 AND y_pred = 0))
            ELSE 0.0 END AS f1,
       count_if(y_pred = y_true) / count(*) AS accuracy,
       avg((probability - y_true) * (probability - y_true)) AS brier
FROM {_SCORED} s GROUP BY ALL
"""

EVALUATE_MODELS_SQL = f"""
SELECT c.model, c.feature_set, c.split, rows, positives, auc, ap, f1, accuracy, brier
FROM ({_CLASSIFICATION_SQL}) c JOIN ({_RANKING_SQL}) r USING (model, feature_set, split)
"""

ROC_AUC_SQL = f"SELECT model, feature_set, split, rows, auc FROM ({EVALUATE_MODELS_SQL}) e"
AVERAGE_PRECISION_SQL = f"SELECT model, feature_set, split, rows, ap FROM ({EVALUATE_MODELS_SQL}) e"
F1_ACCURACY_SQL = f"SELECT model, feature_set, split, rows, f1, accuracy FROM ({_CLASSIFICATION_SQL}) c"
BRIER_SCORE_SQL = f"SELECT model, feature_set, split, rows, brier FROM ({_CLASSIFICATION_SQL}) c"

OVERFIT_GAP_SQL = f"""
SELECT model, feature_set, train_auc, test_auc, train_auc - test_auc AS gap FROM (
  SELECT model, feature_set, max(auc) FILTER (WHERE split = 'train') AS train_auc,
         max(auc) FILTER (WHERE split = 'test') AS test_auc
  FROM ({_RANKING_SQL}) r WHERE split IN ('train', 'test') GROUP BY ALL) x
"""

PROBABILITY_RANGE_SQL = """
SELECT model, feature_set, min(probability) AS min_probability, max(probability) AS max_probability
FROM predictions WHERE split = 'test' AND probability IS NOT NULL GROUP BY ALL
"""

_LEADERBOARD_SQL = f"""
SELECT m.feature_set, m.model, validation_auc, test_auc, test_ap, test_f1,
       row_number() OVER (PARTITION BY m.feature_set ORDER BY validation_auc DESC NULLS LAST,
         CASE m.model WHEN 'LogReg' THEN 1 WHEN 'RandomForest' THEN 2
                      WHEN 'GradientBoosting' THEN 3 WHEN 'SVM' THEN 4 ELSE 5 END, m.model)::INT AS rank
FROM (SELECT DISTINCT model, feature_set FROM predictions) m
LEFT JOIN (
  SELECT model, feature_set,
         max(auc) FILTER (WHERE split = 'validation') AS validation_auc,
         max(auc) FILTER (WHERE split = 'test') AS test_auc,
         max(ap) FILTER (WHERE split = 'test') AS test_ap,
         max(f1) FILTER (WHERE split = 'test') AS test_f1
  FROM ({EVALUATE_MODELS_SQL}) e GROUP BY ALL) x USING (model, feature_set)
"""

SELECT_MODEL_SQL = _LEADERBOARD_SQL

MODEL_SUMMARY_SQL = f"""
SELECT feature_set, model, validation_auc, test_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY feature_set ORDER BY rank) AS r
  FROM ({_LEADERBOARD_SQL}) l WHERE validation_auc IS NOT NULL) x
WHERE r = 1
"""

CLASS_BALANCE_SQL = """
SELECT model, feature_set, split, count(*) AS rows, count_if(y_true = 1) AS positives,
       count_if(y_true = 0) AS negatives, count_if(y_true = 1) / count(*) AS positive_ratio
FROM (SELECT DISTINCT * FROM predictions) d WHERE y_true IS NOT NULL GROUP BY ALL
"""

_ONSETS_SQL = f"""
SELECT *, (y_true = 1 AND prev_y = 0)::INT AS onset FROM (
  SELECT *, lag(y_true, 1, 0) OVER w AS prev_y,
         max(y_pred) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS flagged_before
  FROM {_SCORED} s
  WINDOW w AS (PARTITION BY model, feature_set, student_id ORDER BY week_start)) o
"""

RISK_ONSETS_SQL = f"""
SELECT model, feature_set, student_id, week_start, y_true, prev_y, onset FROM ({_ONSETS_SQL}) o
"""

EARLY_DETECTION_RATE_SQL = f"""
SELECT model, feature_set, split, count_if(onset = 1) AS onsets,
       count_if(onset = 1 AND coalesce(flagged_before, 0) = 1) AS caught,
       CASE WHEN count_if(onset = 1) > 0 THEN
            count_if(onset = 1 AND coalesce(flagged_before, 0) = 1) / count_if(onset = 1) END AS rate
FROM ({_ONSETS_SQL}) o GROUP BY ALL
"""

ALERT_THRESHOLDS_SQL = f"""
WITH o AS (
  SELECT *, max(probability) OVER (PARTITION BY model, feature_set, student_id ORDER BY week_start
                                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS warned
  FROM ({_ONSETS_SQL}) x),
t AS (SELECT DISTINCT model, feature_set, split, probability AS threshold FROM o)
SELECT model, feature_set, split, threshold, count_if(probability >= threshold) AS alerts,
       count_if(probability >= threshold AND y_true = 1) / count_if(probability >= threshold) AS precision,
       count_if(probability >= threshold AND y_true = 1) / nullif(count_if(y_true = 1), 0) AS recall,
       count_if(onset = 1) AS onsets, count_if(onset = 1 AND warned >= threshold) AS caught,
       count_if(onset = 1 AND warned >= threshold) / nullif(count_if(onset = 1), 0) AS detection_rate
FROM t JOIN o USING (model, feature_set, split) GROUP BY ALL
"""

RISK_BAND_SQL = """
SELECT probability,
       CASE WHEN probability < 0.40 THEN 'Low' WHEN probability < 0.70 THEN 'Moderate' ELSE 'High' END AS risk_band,
       CASE WHEN probability < 0.40 THEN '#2ecc71' WHEN probability < 0.70 THEN '#f39c12' ELSE '#e74c3c' END AS risk_color,
       CASE WHEN probability < 0.33 THEN 'LOW' WHEN probability > 0.66 THEN 'HIGH' ELSE 'MEDIUM' END AS diagnostic_band
FROM (SELECT DISTINCT probability FROM predictions WHERE probability IS NOT NULL) p
"""

# Newton's method on the Platt objective, iterated in a recursive CTE from the same start.
_PLATT_ROWS = f"""
SELECT model, feature_set, probability AS f, y_true,
       CASE WHEN y_true = 1 THEN (n1 + 1.0) / (n1 + 2.0) ELSE 1.0 / (n0 + 2.0) END AS t
FROM (SELECT *, count_if(y_true = 1) OVER g AS n1, count_if(y_true = 0) OVER g AS n0
      FROM {_SCORED} s WHERE split = 'validation' WINDOW g AS (PARTITION BY model, feature_set)) x
WHERE n1 > 0 AND n0 > 0
"""

PLATT_CALIBRATION_SQL = f"""
WITH RECURSIVE d AS ({_PLATT_ROWS}),
start AS (SELECT model, feature_set, 0.0::DOUBLE AS a,
                 ln((count_if(y_true = 0) + 1.0) / (count_if(y_true = 1) + 1.0)) AS b, count(*) AS n_rows
          FROM d GROUP BY ALL),
it(k, model, feature_set, a, b) AS (
  SELECT 0, model, feature_set, a, b FROM start
  UNION ALL
  SELECT k + 1, model, feature_set,
         a - (hbb * ga - hab * gb) / (haa * hbb - hab * hab),
         b - (-hab * ga + haa * gb) / (haa * hbb - hab * hab)
  FROM (SELECT it.k, it.model, it.feature_set, it.a, it.b,
               sum((d.t - q) * d.f) AS ga, sum(d.t - q) AS gb,
               sum(q * (1 - q) * d.f * d.f) + 1e-12 AS haa, sum(q * (1 - q) * d.f) AS hab,
               sum(q * (1 - q)) + 1e-12 AS hbb
        FROM it JOIN (SELECT *, 0 AS z FROM d) d USING (model, feature_set),
             LATERAL (SELECT 1 / (1 + exp(it.a * d.f + it.b)) AS q) qq
        WHERE it.k < 40
        GROUP BY it.k, it.model, it.feature_set, it.a, it.b) s)
SELECT it.model, it.feature_set, it.a, it.b, start.n_rows
FROM it JOIN start USING (model, feature_set) WHERE k = 40
"""

APPLY_CALIBRATION_SQL = f"""
SELECT p.model, p.feature_set, p.student_id, p.week_start, p.probability,
       1 / (1 + exp(c.a * p.probability + c.b)) AS calibrated
FROM (SELECT DISTINCT * FROM predictions) p
JOIN ({PLATT_CALIBRATION_SQL}) c USING (model, feature_set)
WHERE p.split = 'test' AND p.probability IS NOT NULL
"""
