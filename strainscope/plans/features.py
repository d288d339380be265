"""Feature jobs: raw answers -> clean tables -> weekly panel -> temporal features -> label.

Each public function takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the
tables in that folder. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.functions.parsing import (
    coerce_numeric, epoch_to_timestamp, iso_week, null_aware_sum, sql_epoch, sql_numeric,
    strip_file_name, week_start,
)
from strainscope.operators import clean, target, temporal, weekly
from strainscope.operators.clean import CLEAN_ACTIVITY_SQL, CLEAN_SLEEP_SQL, CLEAN_STRESS_SQL
from strainscope.session import ensure_utc, reliable_checkpoint
from strainscope.sources.tables import raw_answers

KEYS = ["student_id", "week_start"]


# ---------------------------------------------------------------- loading + cleaning

def load_clean(spark: SparkSession, base: str):
    """(stress, activity, sleep) clean tables of a folder of raw answer tables."""
    ensure_utc(spark)
    return (clean.clean_stress(raw_answers(spark, base, "Stress")),
            clean.clean_activity(raw_answers(spark, base, "Activity")),
            clean.clean_sleep(raw_answers(spark, base, "Sleep")))


def clean_stress(spark: SparkSession, base: str) -> DataFrame:
    """Typed stress answers: student id, timestamp (NULL when invalid) and numeric level."""
    return load_clean(spark, base)[0]


def clean_activity(spark: SparkSession, base: str) -> DataFrame:
    """Typed activity answers: workload, recovery and social scores per record."""
    return load_clean(spark, base)[1]


def clean_sleep(spark: SparkSession, base: str) -> DataFrame:
    """Typed sleep answers with a numeric hour and a valid time."""
    return load_clean(spark, base)[2]


def rejected_responses(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Every dropped raw record with its reason, written to a quarantine table."""
    from strainscope.plans.io import write_table
    ensure_utc(spark)
    rejected = clean.rejected_responses(raw_answers(spark, base, "Stress"),
                                        raw_answers(spark, base, "Activity"),
                                        raw_answers(spark, base, "Sleep"))
    return write_table(rejected, "quarantine", path=quarantine_path)


# ---------------------------------------------------------------- scalar rules, per distinct input

def _all_raw(spark, base):
    return {m: raw_answers(spark, base, m) for m in ("Stress", "Activity", "Sleep")}


def entity_id(spark: SparkSession, base: str) -> DataFrame:
    """Distinct answer files and the student id each one names."""
    parts = [df.select("source_file").distinct()
             .select("source_file", F.lit(m).alias("modality"),
                     strip_file_name("source_file", (f"{m}_",)).alias("student_id"))
             for m, df in _all_raw(spark, base).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _distinct_times(spark, base):
    raw = _all_raw(spark, base)
    u = raw["Stress"].select("resp_time")
    for m in ("Activity", "Sleep"):
        u = u.unionByName(raw[m].select("resp_time"))
    return u.filter(F.col("resp_time").isNotNull()).distinct()


def epoch_to_timestamp_query(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct answer-time string with the timestamp it parses to."""
    ensure_utc(spark)
    return _distinct_times(spark, base).select(
        "resp_time", epoch_to_timestamp("resp_time").alias("timestamp"))


ANSWER_COLUMNS = {"Stress": ("level",),
                  "Activity": ("Social2", "working", "other_working", "relaxing", "other_relaxing"),
                  "Sleep": ("hour", "rate")}


def coerce_numeric_query(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct answer string with the number it parses to."""
    raw = _all_raw(spark, base)
    u = None
    for m, cols in ANSWER_COLUMNS.items():
        for c in cols:
            part = raw[m].select(F.col(f"`{c}`").alias("raw"))
            u = part if u is None else u.unionByName(part)
    return (u.filter(F.col("raw").isNotNull()).distinct()
            .select("raw", coerce_numeric("raw").alias("value")))


def null_aware_sum_query(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct pair of activity sub-answers with their null-aware sum."""
    act = raw_answers(spark, base, "Activity")
    pairs = [("workload", "working", "other_working"), ("recovery", "relaxing", "other_relaxing")]
    u = None
    for name, a, b in pairs:
        part = act.select(F.lit(name).alias("score"), F.col(a).alias("first"),
                          F.col(b).alias("second")).distinct()
        u = part if u is None else u.unionByName(part)
    return u.withColumn("total", null_aware_sum(coerce_numeric("first"), coerce_numeric("second")))


def iso_week_query(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct valid answer time with its ISO week and the Monday that starts it."""
    ensure_utc(spark)
    ts = (_distinct_times(spark, base).select(epoch_to_timestamp("resp_time").alias("timestamp"))
          .filter(F.col("timestamp").isNotNull()).distinct())
    return ts.select("timestamp", iso_week("timestamp").alias("week"),
                     week_start("timestamp").alias("week_start"))


# ---------------------------------------------------------------- z-scores and weekly statistics

def expanding_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Every timed stress answer with its causal within-student z-score."""
    return weekly.stress_zscores(clean_stress(spark, base))


def weekly_stress(spark: SparkSession, base: str) -> DataFrame:
    """Weekly stress statistics per student, including those of the causal z-score."""
    return weekly.weekly_stress(clean_stress(spark, base))


def weekly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Weekly workload, recovery and social statistics per student."""
    return weekly.weekly_activity(clean_activity(spark, base))


def weekly_sleep(spark: SparkSession, base: str) -> DataFrame:
    """Weekly sleep statistics per student."""
    return weekly.weekly_sleep(clean_sleep(spark, base))


def join_modalities(spark: SparkSession, base: str) -> DataFrame:
    """Weekly statistics of all signals on weeks with a stress answer, unfilled."""
    return weekly.join_modalities(*load_clean(spark, base))


def missing_flags(spark: SparkSession, base: str) -> DataFrame:
    """Filled counts and per-signal missing flags per stress week."""
    j = weekly.with_missing_flags(join_modalities(spark, base))
    return j.select(*KEYS, *[f"{s}_count" for s in weekly.SIGNALS],
                    *[f"{s}_missing" for s in weekly.SIGNALS])


def zero_fill(spark: SparkSession, base: str) -> DataFrame:
    """Weekly statistics set to 0 for signals without an answer that week."""
    j = weekly.with_zero_fill(weekly.with_missing_flags(join_modalities(spark, base)))
    return j.select(*KEYS, *[f"{s}_{st}" for s, sts in weekly.ZERO_FILLED.items() for st in sts])


def low_count_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flags for signals resting on at most one answer that week."""
    j = weekly.with_low_count_flags(weekly.with_missing_flags(join_modalities(spark, base)))
    return j.select(*KEYS, *[f"{s}_count_is_low" for s in weekly.SIGNALS])


def strain_features(spark: SparkSession, base: str) -> DataFrame:
    """The eight engineered strain features per student-week."""
    return weekly_panel(spark, base).select(*KEYS, *weekly.STRAIN_COLUMNS)


def weekly_panel(spark: SparkSession, base: str) -> DataFrame:
    """The 48-column weekly panel: statistics, missing flags and strain features."""
    return weekly.weekly_panel(*load_clean(spark, base))


# ---------------------------------------------------------------- temporal features and label

def lag_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Differences of each signal's weekly mean and z-mean against the previous one and two rows."""
    return temporal.lag_diffs(weekly_panel(spark, base))


def rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    """Trailing four-row mean and standard deviation of each signal's weekly mean and z-mean."""
    return temporal.rolling_stats(weekly_panel(spark, base))


def future_values(spark: SparkSession, base: str) -> DataFrame:
    """Stress and sleep means two observed weeks later, for weeks that have them."""
    return temporal.future_values(weekly_panel(spark, base))


def _fitted_future_values(spark: SparkSession, base: str) -> DataFrame:
    """Future values materialised once in the shared checkpoint folder: the label fit
    reads them in several passes, and this keeps the answer-level plan from rerunning."""
    return reliable_checkpoint(future_values(spark, base))


def future_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quantiles of future stress and sleep that the label thresholds come from."""
    return target.future_quantiles(_fitted_future_values(spark, base))


def approx_future_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """The same quantiles from bounded-memory sketches, for very large panels."""
    return target.approx_quantiles(future_values(spark, base))


def threshold_search(spark: SparkSession, base: str) -> DataFrame:
    """The 16 candidate threshold pairs with their positive rates and the chosen one."""
    rows, _ = target.search_thresholds(_fitted_future_values(spark, base))
    return target.search_frame(spark, rows)


def label_info(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the fitted burnout label."""
    fit, _ = target.fit_label(_fitted_future_values(spark, base))
    return target.info_frame(spark, fit)


def labelled_panel(spark: SparkSession, base: str, with_temporal: bool = True, names: list[str] | None = None):
    """(labelled panel, label fit). The panel carries the temporal features when asked; with ``names``,
    only these features are worked out and written."""
    panel = weekly_panel(spark, base)
    if with_temporal:
        panel = temporal.with_temporal_features(panel)
    fv = temporal.with_future_values(panel)
    if names is not None:
        fv = fv.select(*dict.fromkeys(["student_id", "week_start", "week", *names, "future_stress_2w", "future_sleep_2w"]))
    fv = reliable_checkpoint(fv)
    fit, _ = target.fit_label(fv.select("future_stress_2w", "future_sleep_2w"))
    labelled = target.apply_label(fv, fit).drop("future_stress_2w", "future_sleep_2w")
    return labelled, fit


def burnout_label(spark: SparkSession, base: str, info_path: str | None = None) -> DataFrame:
    """Labels of every student-week with a future; the fitted one-row label info is
    written beside them (thresholds are fitted once, on all rows)."""
    from strainscope.session import new_scratch_path
    fv = _fitted_future_values(spark, base)
    fit, _ = target.fit_label(fv)
    (target.info_frame(spark, fit).coalesce(1).write.mode("overwrite")
     .json(info_path or new_scratch_path(spark, "label_info")))
    return target.apply_label(fv, fit).select(*KEYS, "week", "burnout_risk")


# ---------------------------------------------------------------- DuckDB checks

def _z_sql(src: str, x: str, z: str) -> str:
    w = (f"(PARTITION BY student_id ORDER BY timestamp, {x} "
         f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return (f"CASE WHEN {x} IS NOT NULL THEN ({x} - avg({x}) OVER {w}) / "
            f"coalesce(nullif(stddev_samp({x}) OVER {w}, 0), 1) END AS {z}")


def _weekly_stats_sql(sig: str, x: str, z: str, with_max: bool = True) -> str:
    parts = [f"avg({x}) AS {sig}_mean", f"stddev_samp({x}) AS {sig}_std"]
    if with_max:
        parts.append(f"max({x}) AS {sig}_max")
    parts += [f"count({x})::DOUBLE AS {sig}_count", f"avg({z}) AS {sig}_z_mean",
              f"stddev_samp({z}) AS {sig}_z_std"]
    if with_max:
        parts.append(f"max({z}) AS {sig}_z_max")
    return ", ".join(parts)


_WEEK = "CAST(date_trunc('week', timestamp) AS DATE)"

EXPANDING_ZSCORE_SQL = f"""
SELECT student_id, timestamp, stress_level, {_z_sql('s', 'stress_level', 'stress_z')}
FROM ({CLEAN_STRESS_SQL}) s WHERE timestamp IS NOT NULL
"""

WEEKLY_STRESS_SQL = f"""
SELECT student_id, {_WEEK} AS week_start, weekofyear(min(timestamp))::INT AS week,
       {_weekly_stats_sql('stress', 'stress_level', 'stress_z')}
FROM ({EXPANDING_ZSCORE_SQL}) z
GROUP BY student_id, week_start
"""

WEEKLY_ACTIVITY_SQL = f"""
SELECT student_id, {_WEEK} AS week_start, weekofyear(min(timestamp))::INT AS week,
       {_weekly_stats_sql('workload', 'workload_score', 'workload_z')},
       {_weekly_stats_sql('recovery', 'recovery_score', 'recovery_z')},
       {_weekly_stats_sql('social', 'social_score', 'social_z')}
FROM (SELECT *, {_z_sql('a', 'workload_score', 'workload_z')},
                {_z_sql('a', 'recovery_score', 'recovery_z')},
                {_z_sql('a', 'social_score', 'social_z')}
      FROM ({CLEAN_ACTIVITY_SQL}) a WHERE timestamp IS NOT NULL) z
GROUP BY student_id, week_start
"""

WEEKLY_SLEEP_SQL = f"""
SELECT student_id, {_WEEK} AS week_start, weekofyear(min(timestamp))::INT AS week,
       {_weekly_stats_sql('sleep', 'sleep_hours', 'sleep_z', with_max=False)}
FROM (SELECT *, {_z_sql('s', 'sleep_hours', 'sleep_z')}
      FROM ({CLEAN_SLEEP_SQL}) s WHERE timestamp IS NOT NULL) z
GROUP BY student_id, week_start
"""

_JOIN_COLUMNS = ", ".join(c for s in weekly.SIGNALS for c in weekly.stat_columns(s))

JOIN_MODALITIES_SQL = f"""
SELECT s.student_id, s.week_start, s.week, {_JOIN_COLUMNS}
FROM ({WEEKLY_STRESS_SQL}) s
LEFT JOIN ({WEEKLY_ACTIVITY_SQL}) a USING (student_id, week_start)
LEFT JOIN ({WEEKLY_SLEEP_SQL}) l USING (student_id, week_start)
"""

_FILLED_COUNTS = ", ".join(f"coalesce({s}_count, 0)::DOUBLE AS {s}_count_f" for s in weekly.SIGNALS)

_FILLED_SQL = f"""SELECT *, {_FILLED_COUNTS} FROM ({JOIN_MODALITIES_SQL}) j"""

MISSING_FLAGS_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"{s}_count_f AS {s}_count" for s in weekly.SIGNALS)},
       {", ".join(f"({s}_count_f = 0)::INT AS {s}_missing" for s in weekly.SIGNALS)}
FROM ({_FILLED_SQL}) f
"""

ZERO_FILL_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"CASE WHEN {s}_count_f = 0 THEN 0.0 ELSE {s}_{st} END AS {s}_{st}"
                  for s, sts in weekly.ZERO_FILLED.items() for st in sts)}
FROM ({_FILLED_SQL}) f
"""

LOW_COUNT_FLAGS_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"({s}_count_f <= 1)::INT AS {s}_count_is_low" for s in weekly.SIGNALS)}
FROM ({_FILLED_SQL}) f
"""

_PANEL_BASE_SQL = f"""
SELECT student_id, week, week_start,
       {", ".join(f"stress_{st}" for st in weekly.STATS['stress'] if st != 'count')},
       stress_count_f AS stress_count,
       {", ".join((f"CASE WHEN {s}_count_f = 0 THEN 0.0 ELSE {s}_{st} END AS {s}_{st}"
                   if st != 'count' else f"{s}_count_f AS {s}_count")
                  for s in ('workload', 'recovery', 'social', 'sleep') for st in weekly.STATS[s])},
       {", ".join(f"({s}_count_f = 0)::INT AS {s}_missing" for s in weekly.SIGNALS)}
FROM ({_FILLED_SQL}) f
"""

WEEKLY_PANEL_SQL = f"""
SELECT {", ".join(c for c in weekly.PANEL_COLUMNS if c not in weekly.STRAIN_COLUMNS)},
       coalesce(stress_mean, 2.5) AS stress_score,
       coalesce(workload_mean, 3.0) AS workload_score,
       greatest(0.0, 8 - sleep_mean) AS sleep_deficit,
       greatest(0.0, 3 - recovery_mean) AS activity_deficit,
       3 - least(3.0, greatest(0.0, social_mean - 1)) AS social_deficit,
       coalesce(stress_mean, 2.5) * coalesce(workload_mean, 3.0) AS stress_workload_int,
       CASE WHEN social_mean < 2 THEN 1 ELSE 0 END AS isolation_flag,
       CASE WHEN sleep_mean + social_mean + 1 <> 0 THEN
            (coalesce(stress_mean, 2.5) + coalesce(workload_mean, 3.0)) / (sleep_mean + social_mean + 1)
       END AS strain_index
FROM ({_PANEL_BASE_SQL}) p
"""

STRAIN_FEATURES_SQL = f"""
SELECT student_id, week_start, {", ".join(weekly.STRAIN_COLUMNS)} FROM ({WEEKLY_PANEL_SQL}) p
"""

_W = "(PARTITION BY student_id ORDER BY week_start)"
_R4 = "(PARTITION BY student_id ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"

LAG_DIFFS_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"{s}_{m} - lag({s}_{m}, {k}) OVER {_W} AS {s}_{m}_diff{k}"
                  for s in ('stress', 'workload', 'recovery', 'social', 'sleep')
                  for m in ('mean', 'z_mean') for k in (1, 2))}
FROM ({WEEKLY_PANEL_SQL}) p
"""

ROLLING_STATS_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"avg({s}_{m}) OVER {_R4} AS {s}_{m}_roll4_mean, "
                  f"stddev_samp({s}_{m}) OVER {_R4} AS {s}_{m}_roll4_std"
                  for s in ('stress', 'workload', 'recovery', 'social', 'sleep')
                  for m in ('mean', 'z_mean'))}
FROM ({WEEKLY_PANEL_SQL}) p
"""

FUTURE_VALUES_SQL = f"""
SELECT * FROM (
  SELECT student_id, week_start, week,
         lead(stress_mean, 2) OVER {_W} AS future_stress_2w,
         lead(sleep_mean, 2) OVER {_W} AS future_sleep_2w
  FROM ({WEEKLY_PANEL_SQL}) p) f
WHERE future_stress_2w IS NOT NULL AND future_sleep_2w IS NOT NULL
"""

FUTURE_QUANTILES_SQL = f"""
SELECT {", ".join(f"quantile_cont(future_stress_2w, {q}) AS stress_q{int(round(q * 100))}"
                  for q in target.STRESS_QUANTILES)},
       {", ".join(f"quantile_cont(future_sleep_2w, {q}) AS sleep_q{int(round(q * 100))}"
                  for q in target.SLEEP_QUANTILES)}
FROM ({FUTURE_VALUES_SQL}) f
"""

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT {i * 4 + j} AS ord, {sq} AS stress_quantile, {lq} AS sleep_quantile, "
    f"q.stress_q{int(round(sq * 100))} AS stress_threshold, q.sleep_q{int(round(lq * 100))} AS sleep_threshold "
    f"FROM ({FUTURE_QUANTILES_SQL}) q"
    for i, sq in enumerate(target.STRESS_QUANTILES) for j, lq in enumerate(target.SLEEP_QUANTILES))

_SCORED_PAIRS_SQL = f"""
SELECT p.ord, p.stress_quantile::DOUBLE AS stress_quantile, p.sleep_quantile::DOUBLE AS sleep_quantile,
       p.stress_threshold, p.sleep_threshold,
       count_if(round(f.future_stress_2w, 9) >= round(p.stress_threshold, 9)
                AND round(f.future_sleep_2w, 9) <= round(p.sleep_threshold, 9)) AS positive_count,
       count(f.future_stress_2w) AS n
FROM ({_PAIRS_SQL}) p, ({FUTURE_VALUES_SQL}) f
GROUP BY ALL
"""

_RANKED_PAIRS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY score, ord) AS pick FROM (
  SELECT *, positive_count / n AS positive_rate,
         abs(positive_count / n - 0.25)
           + CASE WHEN positive_count / n < 0.18 OR positive_count / n > 0.40 THEN 0.5 ELSE 0 END AS score
  FROM ({_SCORED_PAIRS_SQL}) s) r
"""

THRESHOLD_SEARCH_SQL = f"""
SELECT stress_quantile, sleep_quantile, stress_threshold, sleep_threshold, positive_count,
       positive_rate, score, (pick = 1)::INT AS chosen
FROM ({_RANKED_PAIRS_SQL}) r
"""

LABEL_INFO_SQL = f"""
SELECT stress_quantile, sleep_quantile, stress_threshold, sleep_threshold, positive_rate,
       positive_count, n AS n_samples
FROM ({_RANKED_PAIRS_SQL}) r WHERE pick = 1
"""

BURNOUT_LABEL_SQL = f"""
SELECT f.student_id, f.week_start, f.week,
       (round(f.future_stress_2w, 9) >= round(c.stress_threshold, 9)
        AND round(f.future_sleep_2w, 9) <= round(c.sleep_threshold, 9))::INT AS burnout_risk
FROM ({FUTURE_VALUES_SQL}) f, ({LABEL_INFO_SQL}) c
"""

ENTITY_ID_SQL = """
SELECT DISTINCT source_file, 'Stress' AS modality,
       replace(replace(source_file, 'Stress_', ''), '.json', '') AS student_id FROM stress_responses
UNION ALL
SELECT DISTINCT source_file, 'Activity', replace(replace(source_file, 'Activity_', ''), '.json', '')
FROM activity_responses
UNION ALL
SELECT DISTINCT source_file, 'Sleep', replace(replace(source_file, 'Sleep_', ''), '.json', '')
FROM sleep_responses
"""

_TIMES_SQL = """
SELECT resp_time FROM stress_responses UNION SELECT resp_time FROM activity_responses
UNION SELECT resp_time FROM sleep_responses
"""

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT resp_time, {sql_epoch('resp_time')} AS timestamp
FROM ({_TIMES_SQL}) t WHERE resp_time IS NOT NULL
"""

ISO_WEEK_SQL = f"""
SELECT DISTINCT timestamp, weekofyear(timestamp)::INT AS week, {_WEEK} AS week_start
FROM ({EPOCH_TO_TIMESTAMP_SQL}) t WHERE timestamp IS NOT NULL
"""

COERCE_NUMERIC_SQL = f"""
SELECT raw, {sql_numeric('raw')} AS value FROM (
  SELECT level AS raw FROM stress_responses
  UNION SELECT Social2 FROM activity_responses UNION SELECT working FROM activity_responses
  UNION SELECT other_working FROM activity_responses UNION SELECT relaxing FROM activity_responses
  UNION SELECT other_relaxing FROM activity_responses
  UNION SELECT hour FROM sleep_responses UNION SELECT rate FROM sleep_responses) r
WHERE raw IS NOT NULL
"""

NULL_AWARE_SUM_SQL = f"""
SELECT score, first, second,
       coalesce({sql_numeric('first')} + {sql_numeric('second')}, {sql_numeric('first')},
                {sql_numeric('second')}) AS total
FROM (SELECT DISTINCT 'workload' AS score, working AS first, other_working AS second
      FROM activity_responses
      UNION SELECT DISTINCT 'recovery', relaxing, other_relaxing FROM activity_responses) p
"""


def build_training_panel(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Whole feature job: raw answers -> labelled 93-column weekly panel, written for training.

    The table is written partitioned by nothing (student-week grain is small) and read
    back; the label thresholds are fitted once on all rows.
    """
    from strainscope.plans.io import write_table
    labelled, _ = labelled_panel(spark, base, with_temporal=True)
    return write_table(labelled, "training_panel", path=out_path)

BUILD_TRAINING_PANEL_SQL = f"""
SELECT p.*, {", ".join(f"l.{c}" for c in temporal.lag_columns())},
       {", ".join(f"r.{c}" for c in temporal.rolling_columns())},
       {", ".join(f"f.{s}_count_is_low" for s in weekly.SIGNALS)}, b.burnout_risk
FROM ({WEEKLY_PANEL_SQL}) p
JOIN ({LAG_DIFFS_SQL}) l USING (student_id, week_start)
JOIN ({ROLLING_STATS_SQL}) r USING (student_id, week_start)
JOIN ({LOW_COUNT_FLAGS_SQL}) f USING (student_id, week_start)
JOIN ({BURNOUT_LABEL_SQL}) b USING (student_id, week_start)
"""
