"""Jobs around a model in use: whom to look at now, whether its inputs still look as they did in
training, how it would have done month by month, what became of its predictions, how each week
went for everyone, and what a student could change."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainscope.operators import linear as L
from strainscope.operators import profiles as P
from strainscope.operators import target, temporal
from strainscope.operators.metrics import deduplicated, ranking_metrics, risk_band
from strainscope.operators.search import fit_models, state_of
from strainscope.plans import app, features
from strainscope.plans import training as TR
from strainscope.plans.io import write_table
from strainscope.session import reliable_checkpoint
from strainscope.sources.tables import MODEL_FEATURES, PREDICTIONS, PROFILES, read_table
from strainscope.sources.trained import TrainedModel

BACKTEST_PARAMS = {"C": 1.0}


def _multimodal(spark: SparkSession, base: str) -> L.LinearModel:
    return L.load_model(read_table(spark, base, MODEL_FEATURES), *app.MULTIMODAL_MODEL)


def early_warning_list(spark: SparkSession, base: str) -> DataFrame:
    """Each student's latest observed week: risk now and the week before, for how long the student has
    been silent, and the main factors and tips behind the score."""
    m = _multimodal(spark, base)
    panel = temporal.with_temporal_features(features.weekly_panel(spark, base))
    values = {f: F.col(f) for f in m.features}
    weighted = F.filter(L.contribution_array(values, m, drop_unfilled=True), lambda c: c["impact"].isNotNull())
    latest = Window.partitionBy("student_id").orderBy(F.desc("week_start"))
    # the factors of one week only are worked out, so the window carries the scores alone
    scored = reliable_checkpoint(
        panel.withColumn("probability", L.probability(values, m, drop_unfilled=True))
        .withColumn("place", F.row_number().over(latest)).withColumn("previous_probability", F.lead("probability").over(latest))
        .where("place = 1")
        .select("student_id", "week_start", "probability", "previous_probability", weighted.alias("impacts")), "latest")
    last = scored.agg(F.max("week_start")).first()[0]
    factors = F.transform(F.slice(L.sort_by_abs_impact(F.col("impacts")), 1, app.TOP_FACTORS), lambda c: c["feature"])
    return scored.select(
        "student_id", "week_start", "probability", risk_band("probability")["risk_band"].alias("risk_band"), "previous_probability",
        (F.datediff(F.lit(last), "week_start") / 7).cast("int").alias("weeks_silent"), factors.alias("top_factors"),
        app.tips_for(F.col("impacts")).alias("tips"))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per week and model feature, how far its values have moved from those of the training rows:
    share of gaps, shift of the mean and ratio of the spreads."""
    terms = _multimodal(spark, base).scoring_terms(drop_unfilled=True)
    panel = temporal.with_temporal_features(features.weekly_panel(spark, base))
    inputs = F.array(*[F.struct(F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"), F.lit(t.center).alias("center"),
                                F.lit(t.spread).alias("spread"), F.col(t.feature).cast("double").alias("x")) for t in terms])
    return (panel.select("week_start", F.inline(inputs)).groupBy("week_start", "position", "feature", "center", "spread")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("x").alias("known"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
            .select("week_start", "position", "feature", "rows", (1 - F.col("known") / F.col("rows")).alias("null_share"),
                    ((F.col("mean") - F.col("center")) / F.col("spread")).alias("shift"),
                    (F.col("sd") / F.col("spread")).alias("spread_ratio")))


def backtest_by_month(spark: SparkSession, base: str) -> DataFrame:
    """For each month, a logistic regression that learned only from outcomes known before it, and how
    well it ranks that month's student-weeks."""
    names = TR.feature_set_names(spark, base, "multimodal")
    panel = temporal.with_temporal_features(features.weekly_panel(spark, base)).withColumn(
        "outcome_week", F.lead("week_start", 2).over(Window.partitionBy("student_id").orderBy("week_start")))
    future = reliable_checkpoint(temporal.with_future_values(panel), "future")
    fit, _ = target.fit_label(future.select("future_stress_2w", "future_sleep_2w"))
    rows = reliable_checkpoint(
        target.apply_label(future, fit).withColumn("month", F.trunc("week_start", "month"))
        .select(*TR.KEYS, "month", "burnout_risk", F.date_add("outcome_week", 6).alias("known_on"), *names), "labelled")
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("test_rows"), F.sum("burnout_risk").alias("test_positives"))
    # days on which outcomes became known are few, whatever the number of students
    known = rows.groupBy("known_on").agg(F.count(F.lit(1)).alias("n"), F.sum("burnout_risk").alias("ones")).collect()
    found = []
    for month, n, positives in sorted(tuple(r) for r in months.collect()):
        before = [(r["n"], r["ones"]) for r in known if r["known_on"] < month]
        found.append((month, sum(n for n, _ in before), n, positives, sum(ones for _, ones in before)))
    usable = [month for month, train, _, _, ones in found if min(ones, train - ones) >= 2]

    def prepare(month):
        earlier = rows.where(F.col("known_on") < F.lit(month)).withColumn("held", F.lit(None).cast("string"))
        return TR.learning_matrix(earlier, names, str(month))

    prepared = dict(zip(usable, TR.in_parallel(prepare, usable)))
    figures = {}
    if usable:
        fitted = reliable_checkpoint(fit_models(reduce(DataFrame.unionByName, [m for m, _ in prepared.values()]),
                                                [(str(month), "LogReg", BACKTEST_PARAMS) for month in usable]), "fitted")
        scores = []
        for month, (_, preparation) in prepared.items():
            model = TrainedModel("LogReg", BACKTEST_PARAMS, preparation, None, state_of(fitted.where(F.col("matrix") == str(month))),
                                 np.zeros((0, 0)))
            scores.append(model.score(rows.where(F.col("month") == F.lit(month)).withColumn("y_true", F.col("burnout_risk")),
                                      ["month", "y_true"]))
        scored = reliable_checkpoint(reduce(DataFrame.unionByName, scores).withColumnRenamed("raw_probability", "score"), "scores")
        figures = {r["month"]: (r["auc"], r["ap"]) for r in ranking_metrics(scored, ["month"], "score").collect()}
    return spark.createDataFrame([(month, train, n, positives, *figures.get(month, (None, None))) for month, train, n, positives, _ in found],
                                 "month date, train_rows long, test_rows long, test_positives long, auc double, ap double")


def resolve_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log with outcomes that weren't known when it was written but follow from answers
    received since. Logged outcomes stay as they are."""
    known = features.burnout_label(spark, base).select("student_id", "week_start", "burnout_risk")
    log = deduplicated(read_table(spark, base, PREDICTIONS)).join(known, ["student_id", "week_start"], "left")
    source = F.when(F.col("y_true").isNotNull(), "logged").when(F.col("burnout_risk").isNotNull(), "answers").otherwise("open")
    return write_table(log.select("model", "feature_set", "student_id", "week_start", "split", "probability", "y_pred",
                                  F.coalesce("y_true", "burnout_risk").cast("int").alias("outcome"), source.alias("source")), "resolved")


SIGNALS = ("stress", "sleep", "workload", "recovery", "social")


def campus_week_report(spark: SparkSession, base: str) -> DataFrame:
    """Per week, over all students who answered: how their risk is spread, how many newly turned high,
    and the signals in the order in which they drive the risk."""
    m = _multimodal(spark, base)
    panel = temporal.with_temporal_features(features.weekly_panel(spark, base))
    terms = [t for t in m.scoring_terms(drop_unfilled=True) if t.weight is not None]
    impacts = {s: sum((L.impact(F.col(t.feature), t) for t in terms if t.feature.split("_")[0] == s), F.lit(0.0)) for s in SIGNALS}
    scored = panel.select("student_id", "week_start", "week", L.probability({f: F.col(f) for f in m.features}, m, drop_unfilled=True)
                          .alias("probability"), *[x.alias(s) for s, x in impacts.items()])
    band = risk_band("probability")["risk_band"]
    before = F.lag("band", 1, "").over(Window.partitionBy("student_id").orderBy("week_start"))
    weeks = (scored.withColumn("band", band).withColumn("before", before).groupBy("week_start", "week")
             .agg(F.count(F.lit(1)).alias("students"), *[F.count_if(F.col("band") == b).alias(b.lower()) for b in ("Low", "Moderate", "High")],
                  F.count_if((F.col("band") == "High") & (F.col("before") != "High")).alias("newly_high"),
                  F.avg("probability").alias("mean_probability"), *[F.avg(s).alias(s) for s in SIGNALS]))
    order = F.array_sort(F.array(*[F.struct((-F.col(s)).alias("order"), F.lit(s).alias("signal")) for s in SIGNALS]))
    return write_table(weeks.select("week_start", "week", "students", "low", "moderate", "high", "newly_high", "mean_probability",
                                    F.transform(order, lambda d: d["signal"]).alias("drivers")), "week_report")


LEVELS = ("Low", "Medium", "High")
HABITS = {"sleep_hours": [h / 2 for h in range(6, 21)], "stress_level": LEVELS, "physical_activity_min": [float(m) for m in range(121)],
          "academic_workload": LEVELS, "social_interaction": LEVELS}


def _mildest_change(habit: str, m: L.LinearModel) -> F.Column:
    """Of the offered answers to one habit that lower the band, that with the highest risk."""
    number = habit in ("sleep_hours", "physical_activity_min")
    rank = lambda p: F.when(p < 0.40, 0).when(p < 0.70, 1).otherwise(2)

    def changed(value, place):
        answers = [value if name == habit else F.col(name) for name in HABITS]
        return F.struct((-L.probability(P.profile_feature_map(*answers), m)).alias("order"), place.alias("place"),
                        F.lit(habit).alias("habit"), (value if number else F.lit(None).cast("double")).alias("new_number"),
                        (F.lit(None).cast("string") if number else value).alias("new_level"))

    tried = F.transform(F.array(*map(F.lit, HABITS[habit])), changed)
    return F.array_min(F.filter(tried, lambda c: rank(-c["order"]) < rank(F.col("own"))))


def habit_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per profile and habit, the mildest change of that habit alone that lowers the risk band."""
    m = L.load_model(read_table(spark, base, MODEL_FEATURES), *app.DEMO_MODEL)
    best = F.array_compact(F.array(*[_mildest_change(habit, m) for habit in HABITS]))
    return (read_table(spark, base, PROFILES).withColumn("own", L.probability(P.profile_features_of(), m))
            .select("profile_id", F.explode(best).alias("c"))
            .select("profile_id", "c.habit", "c.new_number", "c.new_level", (-F.col("c.order")).alias("new_probability"))
            .withColumn("new_band", risk_band("new_probability")["risk_band"]))


# ---------------------------------------------------------------- DuckDB checks

_INPUTS_SQL = f"""
WITH long AS (
  UNPIVOT ({app._TEMPORAL_PANEL_SQL}) ON COLUMNS(* EXCLUDE (student_id, week, week_start)) INTO NAME feature VALUE x),
m AS (SELECT DISTINCT * FROM model_features WHERE model = 'LogReg' AND feature_set = 'multimodal' AND fill_value IS NOT NULL)
SELECT k.student_id, k.week_start, m.position, m.feature, m.weight, m.fill_value, m.center, m.spread, long.x
FROM (SELECT student_id, week_start FROM ({features.WEEKLY_PANEL_SQL}) p) k CROSS JOIN m
LEFT JOIN long ON long.student_id = k.student_id AND long.week_start = k.week_start AND long.feature = m.feature
"""

FEATURE_DRIFT_SQL = f"""
SELECT week_start, position, feature, count(*) AS rows, 1 - count(x) / count(*) AS null_share,
       (avg(x) - center) / spread AS shift, stddev_pop(x) / spread AS spread_ratio
FROM ({_INPUTS_SQL}) i GROUP BY week_start, position, feature, center, spread
"""

EARLY_WARNING_LIST_SQL = f"""
WITH scores AS (
  SELECT *, lag(probability) OVER w AS previous_probability, row_number() OVER (PARTITION BY student_id ORDER BY week_start DESC) AS place,
         max(week_start) OVER () AS last
  FROM ({app.SCORE_WEEKLY_MULTIMODAL_SQL}) s WINDOW w AS (PARTITION BY student_id ORDER BY week_start)),
impacts AS (SELECT *, weight * (coalesce(x, fill_value) - center) / spread AS impact FROM ({_INPUTS_SQL}) i WHERE weight IS NOT NULL),
tips AS (
  SELECT student_id, week_start, tip, min(place) AS first
  FROM (SELECT i.*, t.tip, row_number() OVER (PARTITION BY student_id, week_start ORDER BY impact DESC, position) AS place
        FROM impacts i LEFT JOIN ({app.FEATURE_TIP_SQL}) t USING (feature) WHERE impact > 0) r
  WHERE tip IS NOT NULL GROUP BY student_id, week_start, tip)
SELECT s.student_id, s.week_start, s.probability, s.risk_band, s.previous_probability,
       CAST((s.last - s.week_start) / 7 AS INT) AS weeks_silent,
       (SELECT list(feature ORDER BY abs(impact) DESC, position)[:{app.TOP_FACTORS}] FROM impacts i
        WHERE i.student_id = s.student_id AND i.week_start = s.week_start) AS top_factors,
       coalesce((SELECT list(tip ORDER BY first)[:{app.MAX_TIPS}] FROM tips t
                 WHERE t.student_id = s.student_id AND t.week_start = s.week_start), []) AS tips
FROM scores s WHERE place = 1
"""

RESOLVE_OUTCOMES_SQL = f"""
SELECT model, feature_set, student_id, week_start, split, probability, y_pred, coalesce(y_true, burnout_risk) AS outcome,
       CASE WHEN y_true IS NOT NULL THEN 'logged' WHEN burnout_risk IS NOT NULL THEN 'answers' ELSE 'open' END AS source
FROM (SELECT DISTINCT * FROM predictions) p
LEFT JOIN (SELECT student_id, week_start, burnout_risk FROM ({features.BURNOUT_LABEL_SQL}) b) l USING (student_id, week_start)
"""

CAMPUS_WEEK_REPORT_SQL = f"""
WITH scores AS (
  SELECT *, lag(risk_band, 1, '') OVER (PARTITION BY student_id ORDER BY week_start) AS before
  FROM ({app.SCORE_WEEKLY_MULTIMODAL_SQL}) s),
drivers AS (
  SELECT week_start, list(signal ORDER BY impact DESC, signal) AS drivers
  FROM (SELECT week_start, split_part(feature, '_', 1) AS signal,
               sum(weight * (coalesce(x, fill_value) - center) / spread) / count(DISTINCT student_id) AS impact
        FROM ({_INPUTS_SQL}) i GROUP BY ALL) g
  WHERE signal IN {SIGNALS} GROUP BY week_start)
SELECT week_start, week, count(*) AS students, count_if(risk_band = 'Low') AS low, count_if(risk_band = 'Moderate') AS moderate,
       count_if(risk_band = 'High') AS high, count_if(risk_band = 'High' AND before <> 'High') AS newly_high,
       avg(probability) AS mean_probability, any_value(drivers) AS drivers
FROM scores JOIN drivers USING (week_start) GROUP BY week_start, week
"""
