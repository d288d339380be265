"""Cleaning raw answers into typed per-record tables, plus the quarantine of dropped records.

Cleaning is a narrow projection fused with the scan: no shuffle, no dedupe. Repeated
records stay because every answer counts; records with a bad time but a usable
stress or activity answer stay with a NULL timestamp (weekly jobs skip them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainscope.functions.parsing import (
    coerce_numeric, epoch_to_timestamp, null_aware_sum, sql_epoch, sql_numeric, sql_student_id,
    student_id_from_file,
)

ACTIVITY_INPUTS = ("Social2", "working", "other_working", "relaxing", "other_relaxing")


def _ensure(df: DataFrame, cols) -> DataFrame:
    missing = [c for c in cols if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df


def clean_stress(raw: DataFrame) -> DataFrame:
    """student_id, timestamp, stress_level (numeric answers only), location, resp_time."""
    return (raw
            .select(student_id_from_file("source_file").alias("student_id"),
                    epoch_to_timestamp("resp_time").alias("timestamp"),
                    coerce_numeric("level").alias("stress_level"),
                    F.col("location"), F.col("resp_time"))
            .filter(F.col("stress_level").isNotNull()))


def clean_activity(raw: DataFrame) -> DataFrame:
    """workload = working (+) other_working, recovery = relaxing (+) other_relaxing, social = Social2.

    (+) ignores a missing addend. Absent keys count as missing. A record is kept when
    at least one of the three scores is present.
    """
    raw = _ensure(raw, ACTIVITY_INPUTS)
    # numbers are parsed in a step of their own, since the sums name each of them several times
    return (raw
            .select(student_id_from_file("source_file").alias("student_id"),
                    epoch_to_timestamp("resp_time").alias("timestamp"),
                    *[coerce_numeric(c).alias(c) for c in ACTIVITY_INPUTS])
            .filter(F.coalesce(*ACTIVITY_INPUTS).isNotNull())
            .select("student_id", "timestamp",
                    null_aware_sum("working", "other_working").alias("workload_score"),
                    null_aware_sum("relaxing", "other_relaxing").alias("recovery_score"),
                    F.col("Social2").alias("social_score")))


def clean_sleep(raw: DataFrame) -> DataFrame:
    """student_id, timestamp, sleep_hours; needs a numeric hour and a valid time."""
    return (raw
            .select(student_id_from_file("source_file").alias("student_id"),
                    epoch_to_timestamp("resp_time").alias("timestamp"),
                    coerce_numeric("hour").alias("sleep_hours"))
            .na.drop(how="any", subset=["student_id", "timestamp", "sleep_hours"]))


def rejected_responses(stress_raw: DataFrame, activity_raw: DataFrame,
                       sleep_raw: DataFrame) -> DataFrame:
    """Every raw record cleaning drops, with its reason, for audit.

    Stress: no_level. Activity: no_score. Sleep: no_hours, else no_time.
    """
    activity_raw = _ensure(activity_raw, ACTIVITY_INPUTS)
    stress = (stress_raw.filter(coerce_numeric("level").isNull())
              .select(F.lit("Stress").alias("modality"), "source_file", "resp_time",
                      F.lit("no_level").alias("reason")))
    any_score = F.lit(False)
    for c in ACTIVITY_INPUTS:
        any_score = any_score | coerce_numeric(c).isNotNull()
    activity = (activity_raw.filter(~any_score)
                .select(F.lit("Activity").alias("modality"), "source_file", "resp_time",
                        F.lit("no_score").alias("reason")))
    hours = coerce_numeric("hour")
    sleep = (sleep_raw
             .withColumn("reason", F.when(hours.isNull(), F.lit("no_hours"))
                         .when(epoch_to_timestamp("resp_time").isNull(), F.lit("no_time")))
             .filter(F.col("reason").isNotNull())
             .select(F.lit("Sleep").alias("modality"), "source_file", "resp_time", "reason"))
    return stress.unionByName(activity).unionByName(sleep)


# ---- DuckDB checks over the raw tables (views named as the tables) ----------------

CLEAN_STRESS_SQL = f"""
SELECT {sql_student_id('source_file')} AS student_id,
       {sql_epoch('resp_time')} AS timestamp,
       {sql_numeric('level')} AS stress_level,
       location, resp_time
FROM stress_responses
WHERE {sql_numeric('level')} IS NOT NULL
"""

_ACTIVITY_SCORES_SQL = f"""
SELECT {sql_student_id('source_file')} AS student_id,
       {sql_epoch('resp_time')} AS timestamp,
       coalesce({sql_numeric('working')} + {sql_numeric('other_working')},
                {sql_numeric('working')}, {sql_numeric('other_working')}) AS workload_score,
       coalesce({sql_numeric('relaxing')} + {sql_numeric('other_relaxing')},
                {sql_numeric('relaxing')}, {sql_numeric('other_relaxing')}) AS recovery_score,
       {sql_numeric('Social2')} AS social_score
FROM activity_responses
"""

CLEAN_ACTIVITY_SQL = f"""
SELECT * FROM ({_ACTIVITY_SCORES_SQL}) a
WHERE workload_score IS NOT NULL OR recovery_score IS NOT NULL OR social_score IS NOT NULL
"""

CLEAN_SLEEP_SQL = f"""
SELECT * FROM (
  SELECT {sql_student_id('source_file')} AS student_id,
         {sql_epoch('resp_time')} AS timestamp,
         {sql_numeric('hour')} AS sleep_hours
  FROM sleep_responses) s
WHERE student_id IS NOT NULL AND timestamp IS NOT NULL AND sleep_hours IS NOT NULL
"""

REJECTED_RESPONSES_SQL = f"""
SELECT 'Stress' AS modality, source_file, resp_time, 'no_level' AS reason
FROM stress_responses WHERE {sql_numeric('level')} IS NULL
UNION ALL
SELECT 'Activity', source_file, resp_time, 'no_score'
FROM activity_responses
WHERE {sql_numeric('working')} IS NULL AND {sql_numeric('other_working')} IS NULL
  AND {sql_numeric('relaxing')} IS NULL AND {sql_numeric('other_relaxing')} IS NULL
  AND {sql_numeric('Social2')} IS NULL
UNION ALL
SELECT 'Sleep', source_file, resp_time,
       CASE WHEN {sql_numeric('hour')} IS NULL THEN 'no_hours' ELSE 'no_time' END
FROM sleep_responses
WHERE {sql_numeric('hour')} IS NULL OR {sql_epoch('resp_time')} IS NULL
"""
