"""Lifestyle profiles (five app inputs) -> engineered strain features, risk drivers and
advisory class.

All rules are row-local column expressions, so a table of millions of submitted
profiles is scored in one shuffle-free projection. The functions take the five input
columns as arguments, which lets the same rules run inside higher-order functions
(e.g. the sensitivity grid's variants).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category levels of the app inputs.
LEVEL_STRESS = {"Low": 1.5, "Medium": 3.0, "High": 4.5}
LEVEL_STRESS_DEFAULT = 3.0
LEVEL_SOCIAL = {"Low": 0.0, "Medium": 1.5, "High": 3.0}
LEVEL_SOCIAL_DEFAULT = 2.5
SLEEP_RANGE = (3.0, 10.0)
MINUTES_PER_RECOVERY_POINT = 20.0
RECOVERY_RANGE = (0.0, 6.0)

PROFILE_FEATURES = ("sleep_mean", "stress_mean", "workload_mean", "recovery_mean", "social_mean",
                    "sleep_deficit", "stress_score", "workload_score", "social_deficit",
                    "stress_workload_int", "activity_deficit", "isolation_flag", "strain_index")

# Risk-driver codes in the app's fixed order.
DRIVER_CODES = ("sleep", "stress", "workload", "activity", "social")


def _level(c: Column, mapping: dict, default: float) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def _number(c: Column) -> Column:
    """NULL for missing or NaN inputs."""
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(hi), F.greatest(F.lit(lo), c)))


def _floor0(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), c))


def signal_levels(sleep_hours: Column, stress_level: Column, activity_min: Column,
                  workload: Column, social: Column) -> dict[str, Column]:
    """The five weekly-mean equivalents of a profile."""
    return {
        "sleep_mean": _clip(_number(sleep_hours), *SLEEP_RANGE),
        "stress_mean": _level(stress_level, LEVEL_STRESS, LEVEL_STRESS_DEFAULT),
        "workload_mean": _level(workload, LEVEL_STRESS, LEVEL_STRESS_DEFAULT),
        "recovery_mean": _clip(_number(activity_min) / F.lit(MINUTES_PER_RECOVERY_POINT),
                               *RECOVERY_RANGE),
        "social_mean": _level(social, LEVEL_SOCIAL, LEVEL_SOCIAL_DEFAULT),
    }


def profile_feature_map(sleep_hours: Column, stress_level: Column, activity_min: Column,
                        workload: Column, social: Column) -> dict[str, Column]:
    """Levels plus the eight strain features of a profile (profile variant of the rules)."""
    lv = signal_levels(sleep_hours, stress_level, activity_min, workload, social)
    stress, workload_s = lv["stress_mean"], lv["workload_mean"]
    return {
        **lv,
        "sleep_deficit": _floor0(F.lit(8.0) - lv["sleep_mean"]),
        "stress_score": stress,
        "workload_score": workload_s,
        "social_deficit": _floor0(F.lit(3.0) - lv["social_mean"]),
        "stress_workload_int": stress * workload_s,
        "activity_deficit": _floor0(F.lit(3.0) - lv["recovery_mean"]),
        "isolation_flag": F.when(lv["social_mean"] == 0, F.lit(1)).otherwise(F.lit(0)),
        "strain_index": F.try_divide(stress + workload_s,
                                     lv["sleep_mean"] + lv["social_mean"] + F.lit(1.0)),
    }


def profile_features_of(df_cols: dict[str, Column] | None = None) -> dict[str, Column]:
    """Profile feature expressions over the app's input columns (overridable)."""
    c = df_cols or {}
    return profile_feature_map(c.get("sleep_hours", F.col("sleep_hours")),
                               c.get("stress_level", F.col("stress_level")),
                               c.get("physical_activity_min", F.col("physical_activity_min")),
                               c.get("academic_workload", F.col("academic_workload")),
                               c.get("social_interaction", F.col("social_interaction")))


def risk_drivers(sleep_hours: Column = None, stress_level: Column = None, activity_min: Column = None,
                 workload: Column = None, social: Column = None) -> Column:
    """Ordered array of fired driver codes; empty when none holds."""
    sleep_hours = sleep_hours if sleep_hours is not None else F.col("sleep_hours")
    stress_level = stress_level if stress_level is not None else F.col("stress_level")
    activity_min = activity_min if activity_min is not None else F.col("physical_activity_min")
    workload = workload if workload is not None else F.col("academic_workload")
    social = social if social is not None else F.col("social_interaction")
    rules = [
        F.when(_number(sleep_hours) < 6, F.lit("sleep")),
        F.when(stress_level == "High", F.lit("stress")),
        F.when(workload == "High", F.lit("workload")),
        F.when(_number(activity_min) < 20, F.lit("activity")),
        F.when(social == "Low", F.lit("social")),
    ]
    return F.array_compact(F.array(*rules))


def advisory(probability: Column, drivers: Column) -> Column:
    """Advisory class from the probability and the fired drivers."""
    return (F.when(probability >= 0.70, "high_alert")
            .when(probability >= 0.40, "warning")
            .when(F.size(drivers) > 0, "mixed_signal")
            .otherwise("stable"))
