"""App and explanation jobs: score, band, drivers, advisory, attributions and tips for
whole tables of lifestyle profiles, and scoring/explaining every student-week.

Saved models are read from the ``model_features`` table and compiled into column
expressions; per-profile rankings (top factors, signed ends, tips) sort a small in-row
array, so none of these jobs shuffles the profile table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainscope.functions.labels import (
    SQL_FEATURE_TIP, feature_aspect, feature_base, feature_tip,
)
from strainscope.operators import linear as L
from strainscope.operators import metrics as M
from strainscope.operators import profiles as P
from strainscope.operators import temporal
from strainscope.operators.weekly import DEMO_FEATURES
from strainscope.plans import features
from strainscope.plans.io import write_table
from strainscope.sources.tables import MODEL_FEATURES, PROFILES, read_table

DEMO_MODEL = ("demo_monotone", "monotone")
MULTIMODAL_MODEL = ("LogReg", "multimodal")
TOP_FACTORS = 6
MAX_TIPS = 5
SIGNED_END = 10
# Sensitivity grid: stress categories x sleep hours, other inputs kept.
GRID_STRESS = ("Low", "Medium", "High")
GRID_SLEEP = (4.0, 5.0, 6.0, 7.0, 8.0, 9.0)
SMOOTH_MIN_DISTINCT = 10


def _profiles(spark, base) -> DataFrame:
    return read_table(spark, base, PROFILES)


def _model(spark, base, which) -> L.LinearModel:
    return L.load_model(read_table(spark, base, MODEL_FEATURES), *which)


def _demo_values() -> dict:
    return P.profile_features_of()


def _demo_probability(m: L.LinearModel, values: dict | None = None):
    return L.probability(values or _demo_values(), m)


# ---------------------------------------------------------------- profile features and scores

def profile_features(spark: SparkSession, base: str) -> DataFrame:
    """Each submitted profile mapped to the thirteen strain features the demo model and its explanations use."""
    ex = _demo_values()
    return _profiles(spark, base).select("profile_id", *[ex[c].alias(c) for c in P.PROFILE_FEATURES])


def _steady_values(m: L.LinearModel):
    """array<struct<position, feature, value>> of the 77 steady-state inputs of a profile."""
    lv = P.signal_levels(F.col("sleep_hours"), F.col("stress_level"),
                         F.col("physical_activity_min"), F.col("academic_workload"),
                         F.col("social_interaction"))
    level = {"stress": lv["stress_mean"], "sleep": lv["sleep_mean"],
             "workload": lv["workload_mean"], "recovery": lv["recovery_mean"],
             "social": lv["social_mean"]}
    items = []
    for t in m.terms:
        sig = t.feature.split("_", 1)[0]
        rest = t.feature[len(sig):]
        if sig in level and rest in ("_mean", "_max", "_mean_roll4_mean"):
            v = level[sig]
        elif sig in level and rest == "_count":
            v = F.lit(1.0)
        else:
            v = F.lit(0.0)
        items.append((t, v))
    return items


def steady_state_features(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's five signal levels expanded into the 77 multimodal inputs, as a steady state with no history."""
    m = _model(spark, base, MULTIMODAL_MODEL)
    arr = F.array(*[F.struct(F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"),
                             v.cast("double").alias("value")) for t, v in _steady_values(m)])
    return _profiles(spark, base).select("profile_id", F.inline(arr))


def score_risk(spark: SparkSession, base: str) -> DataFrame:
    """Burnout-risk probability of every profile under the saved monotone demo model."""
    m = _model(spark, base, DEMO_MODEL)
    return _profiles(spark, base).select("profile_id", _demo_probability(m).alias("probability"))


def risk_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Per profile, the ordered lifestyle rules that flag a risk driver."""
    return _profiles(spark, base).select("profile_id", P.risk_drivers().alias("drivers"))


def risk_advisory(spark: SparkSession, base: str) -> DataFrame:
    """Per profile, the advisory class chosen from its probability and fired drivers."""
    m = _model(spark, base, DEMO_MODEL)
    return _profiles(spark, base).select(
        "profile_id", P.advisory(_demo_probability(m), P.risk_drivers()).alias("advisory"))


def _scored_profiles(spark, base) -> DataFrame:
    m = _model(spark, base, DEMO_MODEL)
    prof = _profiles(spark, base).withColumn("probability", _demo_probability(m))
    bands = M.risk_band("probability")
    return (prof.withColumn("risk_band", bands["risk_band"])
            .withColumn("risk_color", bands["risk_color"])
            .withColumn("drivers", P.risk_drivers())
            .withColumn("advisory", P.advisory(F.col("probability"), F.col("drivers"))))


def score_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the app: probability, band, colour, drivers and advisory per profile."""
    return _scored_profiles(spark, base).select(
        "profile_id", "profile_name", "probability", "risk_band", "risk_color", "drivers", "advisory")


def sensitivity_grid(spark: SparkSession, base: str) -> DataFrame:
    """18 stress x sleep variants per profile, scored in-row (no explode, no shuffle)."""
    m = _model(spark, base, DEMO_MODEL)
    grid = F.array(*[F.struct(F.lit(s).alias("stress"), F.lit(h).alias("sleep"))
                     for s in GRID_STRESS for h in GRID_SLEEP])

    def variant(e):
        vals = P.profile_feature_map(e["sleep"], e["stress"], F.col("physical_activity_min"),
                                     F.col("academic_workload"), F.col("social_interaction"))
        return L.probability(vals, m)

    probs = F.transform(grid, variant)
    distinct = F.size(F.array_distinct(F.transform("p", lambda p: F.bround(p, 4)))).cast("long")
    return (_profiles(spark, base)
            .select("profile_id", probs.alias("p"))
            .select("profile_id", distinct.alias("distinct_probabilities"),
                    (distinct > SMOOTH_MIN_DISTINCT).cast("int").alias("smooth"),
                    F.array_min("p").alias("min_probability"),
                    F.array_max("p").alias("max_probability")))


# ---------------------------------------------------------------- attributions and tips

def _contributions(m: L.LinearModel, values: dict | None = None, offsets=None):
    return L.contribution_array(values or _demo_values(), m, offsets=offsets)


def linear_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Per profile and demo feature: log-odds contribution against the standardised mean, ranked by size."""
    m = _model(spark, base, DEMO_MODEL)
    ranked = L.sort_by_abs_impact(_contributions(m))
    return (_profiles(spark, base)
            .select("profile_id", F.posexplode(ranked).alias("r", "c"))
            .select("profile_id", F.col("c.position").alias("position"),
                    F.col("c.feature").alias("feature"), F.col("c.impact").alias("impact"),
                    F.lit(0.0).alias("base_value"), (F.col("r") + 1).alias("abs_rank")))


def _panel_background(spark, base) -> DataFrame:
    return features.weekly_panel(spark, base).select(*DEMO_FEATURES)


def linear_shap(spark: SparkSession, base: str) -> DataFrame:
    """Exact linear Shapley values against the student-week panel as background."""
    m = _model(spark, base, DEMO_MODEL)
    offs = L.background_offsets(_panel_background(spark, base), m)
    base_value = float(m.intercept or 0.0) + sum(float(t.weight or 0.0) * offs[t.feature] for t in m.terms)
    return (_profiles(spark, base)
            .select("profile_id", F.inline(_contributions(m, offsets=offs)))
            .withColumn("base_value", F.lit(base_value)))


def top_attributions(spark: SparkSession, base: str, k: int = TOP_FACTORS) -> DataFrame:
    """The strongest contributing factors per profile, with direction and a 0-100 strength."""
    lc = linear_contributions(spark, base).filter(F.col("abs_rank") <= k)
    return lc.select("profile_id", F.col("abs_rank").alias("rank"), "feature", "impact",
                     F.when(F.col("impact") > 0, "increases").otherwise("decreases").alias("direction"),
                     F.least(F.lit(100.0), 60.0 * F.abs("impact")).alias("strength"))


def _tips(m: L.LinearModel) -> F.Column:
    return tips_for(_contributions(m))


def tips_for(contributions: F.Column) -> F.Column:
    """Up to five distinct tips, from the features that raise a risk most."""
    raising = F.filter(contributions, lambda c: c["impact"] > 0)
    ordered = L.sort_by_impact(raising, descending=True)
    tips = F.filter(F.transform(ordered, lambda c: feature_tip(c["feature"])), lambda t: t.isNotNull())
    return F.slice(F.array_distinct(tips), 1, MAX_TIPS)


def recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Up to five distinct lifestyle tips per profile, from the features that raise its risk most."""
    m = _model(spark, base, DEMO_MODEL)
    return _profiles(spark, base).select("profile_id", _tips(m).alias("tips"))


def signed_attributions(spark: SparkSession, base: str, k: int = SIGNED_END) -> DataFrame:
    """Per profile under the 77-feature model: the ten most risk-lowering and ten most risk-raising contributions."""
    m = _model(spark, base, MULTIMODAL_MODEL)
    vals = {t.feature: v for t, v in _steady_values(m)}
    arr = L.contribution_array(vals, m, drop_unfilled=True)
    low = F.slice(L.sort_by_impact(arr, descending=False), 1, k)
    high = F.slice(L.sort_by_impact(arr, descending=True), 1, k)
    prof = _profiles(spark, base)
    out = []
    for end, a in (("low", low), ("high", high)):
        out.append(prof.select("profile_id", F.posexplode(a).alias("r", "c"))
                   .select("profile_id", F.lit(end).alias("end"), (F.col("r") + 1).alias("rank"),
                           F.col("c.feature").alias("feature"), F.col("c.impact").alias("impact")))
    return out[0].unionByName(out[1])


def app_risk_cards(spark: SparkSession, base: str) -> DataFrame:
    """Whole app job: one card per profile, written and read back."""
    m = _model(spark, base, DEMO_MODEL)
    top = F.transform(F.slice(L.sort_by_abs_impact(_contributions(m)), 1, TOP_FACTORS),
                      lambda c: c["feature"])
    cards = (_scored_profiles(spark, base)
             .select("profile_id", "probability", "risk_band", "advisory", "drivers",
                     top.alias("top_factors"), _tips(m).alias("tips")))
    return write_table(cards, "app_risk_cards")


def score_steady_state(spark: SparkSession, base: str) -> DataFrame:
    """Probability and band of each profile's steady-state row under the 77-feature linear model."""
    m = _model(spark, base, MULTIMODAL_MODEL)
    vals = {t.feature: v for t, v in _steady_values(m)}
    p = L.probability(vals, m, drop_unfilled=True)
    return _profiles(spark, base).select("profile_id", p.alias("probability"),
                                         M.risk_band(p)["risk_band"].alias("risk_band"))


# ---------------------------------------------------------------- models, features, student-weeks

def feature_labels(spark: SparkSession, base: str) -> DataFrame:
    """Readable signal and statistical aspect of every model feature name."""
    lookup = F.array(*[F.lit(c) for c in P.PROFILE_FEATURES])
    f = read_table(spark, base, MODEL_FEATURES).select("feature").distinct()
    return f.select("feature", feature_base("feature").alias("base"),
                    feature_aspect("feature").alias("aspect"),
                    F.array_contains(lookup, F.col("feature")).cast("int").alias("in_lookup"))


def feature_tip_query(spark: SparkSession, base: str) -> DataFrame:
    """The lifestyle tip category each model feature name triggers."""
    f = read_table(spark, base, MODEL_FEATURES).select("feature").distinct()
    return f.select("feature", feature_tip("feature").alias("tip"))


def coefficient_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Each linear model's coefficients ranked by value, largest first."""
    mf = read_table(spark, base, MODEL_FEATURES).filter(F.col("weight").isNotNull()).dropDuplicates(
        ["model", "feature_set", "position"])
    w = Window.partitionBy("model", "feature_set").orderBy(F.col("weight").desc(), "position")
    return mf.select("model", "feature_set", F.row_number().over(w).alias("rank"), "feature", "weight")


def score_student_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Demo-model probability and band of every student-week of the weekly panel."""
    m = _model(spark, base, DEMO_MODEL)
    panel = features.weekly_panel(spark, base)
    p = L.probability({f: F.col(f) for f in DEMO_FEATURES}, m)
    return panel.select("student_id", "week_start", "week", p.alias("probability"),
                        M.risk_band(p)["risk_band"].alias("risk_band"))


def explain_student_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Per student-week and demo feature: additive log-odds contribution to the score."""
    m = _model(spark, base, DEMO_MODEL)
    panel = features.weekly_panel(spark, base)
    arr = L.contribution_array({f: F.col(f) for f in DEMO_FEATURES}, m)
    return (panel.select("student_id", "week_start", F.inline(arr))
            .withColumn("base_value", F.lit(0.0)))


def score_weekly_multimodal(spark: SparkSession, base: str) -> DataFrame:
    """Score the temporal panel with the 77-feature model; written partitioned by week."""
    m = _model(spark, base, MULTIMODAL_MODEL)
    panel = temporal.with_temporal_features(features.weekly_panel(spark, base))
    p = L.probability({f: F.col(f) for f in m.features}, m, drop_unfilled=True)
    scores = panel.select("student_id", "week_start", "week", p.alias("probability"),
                          M.risk_band(p)["risk_band"].alias("risk_band"))
    return write_table(scores, "weekly_multimodal_scores", partition_by=["week_start"])


# ---------------------------------------------------------------- DuckDB checks

_LEVELS_SQL = """
SELECT *,
  CASE WHEN sleep_hours IS NULL OR isnan(sleep_hours) THEN NULL
       ELSE least(10.0, greatest(3.0, sleep_hours)) END AS sleep_mean,
  CASE stress_level WHEN 'Low' THEN 1.5 WHEN 'Medium' THEN 3.0 WHEN 'High' THEN 4.5 ELSE 3.0 END AS stress_mean,
  CASE academic_workload WHEN 'Low' THEN 1.5 WHEN 'Medium' THEN 3.0 WHEN 'High' THEN 4.5 ELSE 3.0 END AS workload_mean,
  CASE WHEN physical_activity_min IS NULL OR isnan(physical_activity_min) THEN NULL
       ELSE least(6.0, greatest(0.0, physical_activity_min / 20.0)) END AS recovery_mean,
  CASE social_interaction WHEN 'Low' THEN 0.0 WHEN 'Medium' THEN 1.5 WHEN 'High' THEN 3.0 ELSE 2.5 END AS social_mean
FROM profiles
"""

_PROFILE_FEATURES_SQL = f"""
SELECT *,
  CASE WHEN sleep_mean IS NULL THEN NULL ELSE greatest(0.0, 8 - sleep_mean) END AS sleep_deficit,
  stress_mean AS stress_score, workload_mean AS workload_score,
  greatest(0.0, 3 - social_mean) AS social_deficit,
  stress_mean * workload_mean AS stress_workload_int,
  CASE WHEN recovery_mean IS NULL THEN NULL ELSE greatest(0.0, 3 - recovery_mean) END AS activity_deficit,
  CASE WHEN social_mean = 0 THEN 1 ELSE 0 END AS isolation_flag,
  (stress_mean + workload_mean) / (sleep_mean + social_mean + 1) AS strain_index
FROM ({_LEVELS_SQL}) l
"""

PROFILE_FEATURES_SQL = f"""
SELECT profile_id, {", ".join(P.PROFILE_FEATURES)} FROM ({_PROFILE_FEATURES_SQL}) f
"""

_DEMO_LONG_SQL = f"""
SELECT f.profile_id, m.position, m.feature, m.weight, m.intercept,
       (coalesce(CASE m.feature WHEN 'sleep_deficit' THEN f.sleep_deficit
                      WHEN 'stress_score' THEN f.stress_score WHEN 'workload_score' THEN f.workload_score
                      WHEN 'activity_deficit' THEN f.activity_deficit
                      WHEN 'social_deficit' THEN f.social_deficit END, m.fill_value) - m.center)
         / m.spread AS z
FROM ({_PROFILE_FEATURES_SQL}) f,
     (SELECT DISTINCT * FROM model_features WHERE model = 'demo_monotone' AND feature_set = 'monotone') m
"""

SCORE_RISK_SQL = f"""
SELECT profile_id, 1 / (1 + exp(-(max(intercept) + sum(weight * z)))) AS probability
FROM ({_DEMO_LONG_SQL}) d GROUP BY profile_id
"""

_DRIVERS_SQL = """
SELECT profile_id, list_filter([
   CASE WHEN sleep_hours < 6 AND NOT isnan(sleep_hours) THEN 'sleep' END,
   CASE WHEN stress_level = 'High' THEN 'stress' END,
   CASE WHEN academic_workload = 'High' THEN 'workload' END,
   CASE WHEN physical_activity_min < 20 AND NOT isnan(physical_activity_min) THEN 'activity' END,
   CASE WHEN social_interaction = 'Low' THEN 'social' END], lambda x: x IS NOT NULL) AS drivers
FROM profiles
"""

RISK_DRIVERS_SQL = _DRIVERS_SQL

RISK_ADVISORY_SQL = f"""
SELECT s.profile_id,
  CASE WHEN probability >= 0.70 THEN 'high_alert' WHEN probability >= 0.40 THEN 'warning'
       WHEN len(drivers) > 0 THEN 'mixed_signal' ELSE 'stable' END AS advisory
FROM ({SCORE_RISK_SQL}) s JOIN ({_DRIVERS_SQL}) d USING (profile_id)
"""

SCORE_PROFILES_SQL = f"""
SELECT p.profile_id, p.profile_name, s.probability,
  CASE WHEN probability < 0.40 THEN 'Low' WHEN probability < 0.70 THEN 'Moderate' ELSE 'High' END AS risk_band,
  CASE WHEN probability < 0.40 THEN '#2ecc71' WHEN probability < 0.70 THEN '#f39c12' ELSE '#e74c3c' END AS risk_color,
  d.drivers, a.advisory
FROM profiles p JOIN ({SCORE_RISK_SQL}) s USING (profile_id) JOIN ({_DRIVERS_SQL}) d USING (profile_id)
JOIN ({RISK_ADVISORY_SQL}) a USING (profile_id)
"""

LINEAR_CONTRIBUTIONS_SQL = f"""
SELECT profile_id, position, feature, weight * z AS impact, 0.0 AS base_value,
       row_number() OVER (PARTITION BY profile_id ORDER BY abs(weight * z) DESC, position)::INT AS abs_rank
FROM ({_DEMO_LONG_SQL}) d
"""

TOP_ATTRIBUTIONS_SQL = f"""
SELECT profile_id, abs_rank AS rank, feature, impact,
       CASE WHEN impact > 0 THEN 'increases' ELSE 'decreases' END AS direction,
       least(100.0, 60 * abs(impact)) AS strength
FROM ({LINEAR_CONTRIBUTIONS_SQL}) c WHERE abs_rank <= {TOP_FACTORS}
"""

RECOMMENDATIONS_SQL = f"""
SELECT p.profile_id, coalesce(t.tips, []::VARCHAR[]) AS tips
FROM profiles p LEFT JOIN (
  SELECT profile_id, list(tip ORDER BY first_rank)[1:{MAX_TIPS}] AS tips FROM (
    SELECT profile_id, tip, min(rk) AS first_rank FROM (
      SELECT profile_id, {SQL_FEATURE_TIP.format(c='feature')} AS tip,
             row_number() OVER (PARTITION BY profile_id ORDER BY impact DESC, position) AS rk
      FROM ({LINEAR_CONTRIBUTIONS_SQL}) c WHERE impact > 0) x
    WHERE tip IS NOT NULL GROUP BY ALL) y
  GROUP BY profile_id) t USING (profile_id)
"""

FEATURE_TIP_SQL = f"""
SELECT feature, {SQL_FEATURE_TIP.format(c='feature')} AS tip FROM (SELECT DISTINCT feature FROM model_features) f
"""

FEATURE_LABELS_SQL = f"""
SELECT feature,
  CASE WHEN split_part(feature, '_', 1) IN ('stress', 'sleep', 'workload', 'recovery', 'social')
       THEN split_part(feature, '_', 1)
       ELSE array_to_string(list_transform(string_split(replace(feature, '_', ' '), ' '),
                                           lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS base,
  CASE WHEN contains(feature, 'roll4_mean') THEN 'recent_avg'
       WHEN contains(feature, 'roll4_std') THEN 'recent_fluctuation'
       WHEN contains(feature, 'diff') THEN 'recent_change'
       WHEN contains(feature, 'z_mean') THEN 'relative'
       WHEN contains(feature, 'missing') THEN 'missing_data'
       WHEN contains(substr(feature, length(split_part(feature, '_', 1)) + 1), 'std')
            AND NOT contains(feature, 'roll') THEN 'daily_fluctuation'
       WHEN contains(feature, 'max') THEN 'maximum' END AS aspect,
  (feature IN ({", ".join(f"'{c}'" for c in P.PROFILE_FEATURES)}))::INT AS in_lookup
FROM (SELECT DISTINCT feature FROM model_features) f
"""

COEFFICIENT_RANKING_SQL = """
SELECT model, feature_set,
       row_number() OVER (PARTITION BY model, feature_set ORDER BY weight DESC, position)::INT AS rank,
       feature, weight
FROM (SELECT DISTINCT * FROM model_features) m WHERE weight IS NOT NULL
"""

_STEADY_SQL = f"""
SELECT l.profile_id, m.position, m.feature,
  CASE WHEN split_part(m.feature, '_', 1) IN ('stress', 'sleep', 'workload', 'recovery', 'social')
        AND substr(m.feature, length(split_part(m.feature, '_', 1)) + 1) IN ('_mean', '_max', '_mean_roll4_mean')
       THEN CASE split_part(m.feature, '_', 1) WHEN 'stress' THEN l.stress_mean WHEN 'sleep' THEN l.sleep_mean
              WHEN 'workload' THEN l.workload_mean WHEN 'recovery' THEN l.recovery_mean
              ELSE l.social_mean END
       WHEN split_part(m.feature, '_', 1) IN ('stress', 'sleep', 'workload', 'recovery', 'social')
        AND substr(m.feature, length(split_part(m.feature, '_', 1)) + 1) = '_count' THEN 1.0
       ELSE 0.0 END AS value,
  m.weight, m.intercept, m.fill_value, m.center, m.spread
FROM ({_LEVELS_SQL}) l,
     (SELECT DISTINCT * FROM model_features WHERE model = 'LogReg' AND feature_set = 'multimodal') m
"""

STEADY_STATE_FEATURES_SQL = f"SELECT profile_id, position, feature, value FROM ({_STEADY_SQL}) s"

SCORE_STEADY_STATE_SQL = f"""
SELECT profile_id, probability,
  CASE WHEN probability < 0.40 THEN 'Low' WHEN probability < 0.70 THEN 'Moderate' ELSE 'High' END AS risk_band
FROM (
  SELECT profile_id,
         1 / (1 + exp(-(max(intercept) + sum(weight * (coalesce(value, fill_value) - center) / spread)
                          FILTER (WHERE fill_value IS NOT NULL)))) AS probability
  FROM ({_STEADY_SQL}) s GROUP BY profile_id) x
"""

SIGNED_ATTRIBUTIONS_SQL = f"""
SELECT profile_id, 'low' AS "end", rank, feature, impact FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY impact, position)::INT AS rank FROM (
    SELECT profile_id, position, feature, weight * (coalesce(value, fill_value) - center) / spread AS impact
    FROM ({_STEADY_SQL}) s WHERE fill_value IS NOT NULL) a) b WHERE rank <= {SIGNED_END}
UNION ALL
SELECT profile_id, 'high', rank, feature, impact FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY impact DESC, position)::INT AS rank FROM (
    SELECT profile_id, position, feature, weight * (coalesce(value, fill_value) - center) / spread AS impact
    FROM ({_STEADY_SQL}) s WHERE fill_value IS NOT NULL) a) b WHERE rank <= {SIGNED_END}
"""

_GRID_SQL = """
SELECT p.profile_id, g.stress || ':' || g.sleep AS variant, g.stress AS stress_level,
       g.sleep AS sleep_hours, p.physical_activity_min, p.academic_workload, p.social_interaction
FROM profiles p,
     (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) s(stress),
                    (VALUES (4.0::DOUBLE), (5.0), (6.0), (7.0), (8.0), (9.0)) h(sleep)) g
"""

_GRID_SCORES_SQL = (
    "SELECT profile_id, variant, 1 / (1 + exp(-(max(intercept) + sum(weight * z)))) AS probability "
    "FROM (" + _DEMO_LONG_SQL.replace("SELECT f.profile_id,", "SELECT f.profile_id, f.variant,")
    .replace("FROM profiles\n", f"FROM ({_GRID_SQL}) profiles\n") + ") d GROUP BY profile_id, variant")

SENSITIVITY_GRID_SQL = f"""
SELECT profile_id, count(DISTINCT round_even(probability, 4)) AS distinct_probabilities,
       (count(DISTINCT round_even(probability, 4)) > {SMOOTH_MIN_DISTINCT})::INT AS smooth,
       min(probability) AS min_probability, max(probability) AS max_probability
FROM ({_GRID_SCORES_SQL}) s
GROUP BY profile_id
"""

_DEMO_MODEL_SQL = ("(SELECT DISTINCT * FROM model_features "
                   "WHERE model = 'demo_monotone' AND feature_set = 'monotone')")

_PANEL_DEMO_LONG_SQL = f"""
SELECT p.student_id, p.week_start, p.week, m.position, m.feature, m.weight, m.intercept,
       (coalesce(CASE m.feature WHEN 'sleep_deficit' THEN p.sleep_deficit
                      WHEN 'stress_score' THEN p.stress_score WHEN 'workload_score' THEN p.workload_score
                      WHEN 'activity_deficit' THEN p.activity_deficit
                      WHEN 'social_deficit' THEN p.social_deficit END, m.fill_value) - m.center)
         / m.spread AS z
FROM ({features.WEEKLY_PANEL_SQL}) p, {_DEMO_MODEL_SQL} m
"""

SCORE_STUDENT_WEEKS_SQL = f"""
SELECT student_id, week_start, week, probability,
  CASE WHEN probability < 0.40 THEN 'Low' WHEN probability < 0.70 THEN 'Moderate' ELSE 'High' END AS risk_band
FROM (SELECT student_id, week_start, week,
             1 / (1 + exp(-(max(intercept) + sum(weight * z)))) AS probability
      FROM ({_PANEL_DEMO_LONG_SQL}) d GROUP BY student_id, week_start, week) s
"""

EXPLAIN_STUDENT_WEEKS_SQL = f"""
SELECT student_id, week_start, position, feature, weight * z AS impact, 0.0 AS base_value
FROM ({_PANEL_DEMO_LONG_SQL}) d
"""

LINEAR_SHAP_SQL = f"""
WITH bg AS (SELECT position, avg(z) AS mz FROM ({_PANEL_DEMO_LONG_SQL}) d GROUP BY position),
     b AS (SELECT max(m.intercept) + sum(m.weight * bg.mz) AS base_value
           FROM {_DEMO_MODEL_SQL} m JOIN bg USING (position))
SELECT d.profile_id, d.position, d.feature, d.weight * (d.z - bg.mz) AS impact, b.base_value
FROM ({_DEMO_LONG_SQL}) d JOIN bg USING (position), b
"""

_TEMPORAL_PANEL_SQL = f"""
SELECT p.*, {", ".join(f"l.{c}" for c in temporal.lag_columns())},
       {", ".join(f"r.{c}" for c in temporal.rolling_columns())}
FROM ({features.WEEKLY_PANEL_SQL}) p
JOIN ({features.LAG_DIFFS_SQL}) l USING (student_id, week_start)
JOIN ({features.ROLLING_STATS_SQL}) r USING (student_id, week_start)
"""

SCORE_WEEKLY_MULTIMODAL_SQL = f"""
WITH long AS (
  UNPIVOT ({_TEMPORAL_PANEL_SQL}) ON COLUMNS(* EXCLUDE (student_id, week, week_start))
  INTO NAME feature VALUE x),
m AS (SELECT DISTINCT * FROM model_features WHERE model = 'LogReg' AND feature_set = 'multimodal'
      AND fill_value IS NOT NULL),
keys AS (SELECT student_id, week_start, week FROM ({features.WEEKLY_PANEL_SQL}) p),
s AS (SELECT k.student_id, k.week_start, k.week,
             1 / (1 + exp(-((SELECT max(intercept) FROM m)
                  + sum(m.weight * (coalesce(l.x, m.fill_value) - m.center) / m.spread)))) AS probability
      FROM keys k CROSS JOIN m
      LEFT JOIN long l ON l.student_id = k.student_id AND l.week_start = k.week_start
                      AND l.feature = m.feature
      GROUP BY k.student_id, k.week_start, k.week)
SELECT student_id, week_start, week, probability,
  CASE WHEN probability < 0.40 THEN 'Low' WHEN probability < 0.70 THEN 'Moderate' ELSE 'High' END AS risk_band
FROM s
"""

APP_RISK_CARDS_SQL = f"""
SELECT s.profile_id, s.probability, s.risk_band, s.advisory, s.drivers, t.top_factors, r.tips
FROM ({SCORE_PROFILES_SQL}) s
JOIN (SELECT profile_id, list(feature ORDER BY abs_rank) AS top_factors
      FROM ({LINEAR_CONTRIBUTIONS_SQL}) c WHERE abs_rank <= {TOP_FACTORS} GROUP BY profile_id) t
  USING (profile_id)
JOIN ({RECOMMENDATIONS_SQL}) r USING (profile_id)
"""
