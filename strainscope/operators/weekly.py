"""Weekly panel: per-modality weekly statistics, the stress-anchored join, missing flags,
zero-fill and engineered strain features.

All five signals go through one long-format z-score/statistics pass (one plan, shared
shuffles) and are pivoted back to one wide row per student-week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainscope.operators.zscore import (
    STAT_ORDER, expanding_zscore_long, pivot_weekly, to_long, weekly_stats_long,
)

KEYS = ["student_id", "week_start"]
ACTIVITY_SIGNALS = ("workload", "recovery", "social")
SIGNALS = ("stress", "workload", "recovery", "social", "sleep")
SLEEP_STATS = ("mean", "std", "count", "z_mean", "z_std")
STATS = {"stress": STAT_ORDER, "workload": STAT_ORDER, "recovery": STAT_ORDER,
         "social": STAT_ORDER, "sleep": SLEEP_STATS}
# Statistics set to 0 for a signal with no answer that week (count is filled separately).
ZERO_FILLED = {
    "workload": ("mean", "std", "max", "z_mean", "z_std", "z_max"),
    "recovery": ("mean", "std", "max", "z_mean", "z_std", "z_max"),
    "social": ("mean", "std", "max", "z_mean", "z_std", "z_max"),
    "sleep": ("mean", "std", "z_mean", "z_std"),
}
STRAIN_COLUMNS = ("stress_score", "workload_score", "sleep_deficit", "activity_deficit",
                  "social_deficit", "stress_workload_int", "isolation_flag", "strain_index")
# Monotone demo-model inputs, in model order.
DEMO_FEATURES = ("sleep_deficit", "stress_score", "workload_score", "activity_deficit",
                 "social_deficit")


def stat_columns(signal: str) -> list[str]:
    """Column names of a signal's weekly statistics, in panel order."""
    return [f"{signal}_{s}" for s in STATS[signal]]


def _long_signals(stress: DataFrame | None = None, activity: DataFrame | None = None,
                  sleep: DataFrame | None = None) -> DataFrame:
    parts = []
    if stress is not None:
        parts.append(to_long(stress, {"stress": "stress_level"}))
    if activity is not None:
        parts.append(to_long(activity, {"workload": "workload_score",
                                        "recovery": "recovery_score",
                                        "social": "social_score"}))
    if sleep is not None:
        parts.append(to_long(sleep, {"sleep": "sleep_hours"}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stress_zscores(stress_clean: DataFrame) -> DataFrame:
    """Every timed stress answer with its causal within-student z-score (repeats kept)."""
    z = expanding_zscore_long(_long_signals(stress=stress_clean))
    return z.select("student_id", "timestamp", F.col("x").alias("stress_level"),
                    F.col("z").alias("stress_z"))


def _weekly_wide(stress=None, activity=None, sleep=None) -> DataFrame:
    stats = weekly_stats_long(_long_signals(stress, activity, sleep))
    sigs = {}
    if stress is not None:
        sigs["stress"] = STATS["stress"]
    if activity is not None:
        sigs.update({s: STATS[s] for s in ACTIVITY_SIGNALS})
    if sleep is not None:
        sigs["sleep"] = STATS["sleep"]
    return pivot_weekly(stats, sigs)


def _activity_counts_present(df: DataFrame) -> DataFrame:
    """Within weeks that have activity rows, a signal without values has count 0.

    Every clean activity row carries at least one score, so a week has activity rows
    exactly when one of the three signals has a count.
    """
    present = F.lit(False)
    for s in ACTIVITY_SIGNALS:
        present = present | F.col(f"{s}_count").isNotNull()
    return df.withColumns({
        f"{s}_count": F.when(present, F.coalesce(F.col(f"{s}_count"), F.lit(0.0)))
        for s in ACTIVITY_SIGNALS})


def weekly_stress(stress_clean: DataFrame) -> DataFrame:
    """Weekly stress statistics (with causal z statistics) per student-week."""
    w = _weekly_wide(stress=stress_clean)
    return w.select(*KEYS, "week", *stat_columns("stress"))


def weekly_activity(activity_clean: DataFrame) -> DataFrame:
    """Weekly workload, recovery and social statistics per student-week."""
    w = _activity_counts_present(_weekly_wide(activity=activity_clean))
    return w.select(*KEYS, "week", *[c for s in ACTIVITY_SIGNALS for c in stat_columns(s)])


def weekly_sleep(sleep_clean: DataFrame) -> DataFrame:
    """Weekly sleep statistics per student-week."""
    w = _weekly_wide(sleep=sleep_clean)
    return w.select(*KEYS, "week", *stat_columns("sleep"))


def join_modalities(stress_clean: DataFrame, activity_clean: DataFrame,
                    sleep_clean: DataFrame) -> DataFrame:
    """Weekly statistics of all signals on weeks that have a stress answer (no filling).

    Computed as one pass over the union of all signals and a single pivot, which is the
    same as a left join of the three weekly tables on (student_id, week_start).
    """
    w = _activity_counts_present(_weekly_wide(stress_clean, activity_clean, sleep_clean))
    w = w.filter(F.col("stress_count").isNotNull())
    return w.select(*KEYS, "week", *[c for s in SIGNALS for c in stat_columns(s)])


def with_missing_flags(df: DataFrame) -> DataFrame:
    """Fill absent counts with 0 and add ``<signal>_missing`` (1 when the count is 0)."""
    df = df.withColumns({f"{s}_count": F.expr(f"coalesce({s}_count, 0D)") for s in SIGNALS})
    return df.withColumns({f"{s}_missing": F.expr(f"int({s}_count = 0)") for s in SIGNALS})


def with_zero_fill(df: DataFrame) -> DataFrame:
    """Statistics of a signal with no answer that week become 0; genuine gaps stay NULL."""
    out = {}
    for s, stats in ZERO_FILLED.items():
        for st in stats:
            c = f"{s}_{st}"
            out[c] = F.expr(f"if({s}_count = 0, 0D, {c})")
    return df.withColumns(out)


def _clip_low(c: Column, low: float) -> Column:
    """max(low, c) that keeps NULL as NULL (greatest() would return ``low``)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(low), c))


def _clip(c: Column, low: float, high: float) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(high), F.greatest(F.lit(low), c)))


def strain_expressions(stress_mean: Column, workload_mean: Column, sleep_mean: Column,
                       recovery_mean: Column, social_mean: Column) -> dict[str, Column]:
    """The eight engineered strain features from zero-filled weekly means."""
    stress_score = F.coalesce(stress_mean, F.lit(2.5))
    workload_score = F.coalesce(workload_mean, F.lit(3.0))
    return {
        "stress_score": stress_score,
        "workload_score": workload_score,
        "sleep_deficit": _clip_low(F.lit(8.0) - sleep_mean, 0.0),
        "activity_deficit": _clip_low(F.lit(3.0) - recovery_mean, 0.0),
        "social_deficit": F.lit(3.0) - _clip(social_mean - F.lit(1.0), 0.0, 3.0),
        "stress_workload_int": stress_score * workload_score,
        "isolation_flag": F.when(social_mean < 2, F.lit(1)).otherwise(F.lit(0)),
        "strain_index": F.try_divide(stress_score + workload_score,
                                     sleep_mean + social_mean + F.lit(1.0)),
    }


def with_strain_features(df: DataFrame) -> DataFrame:
    """Adds the eight strain features computed from zero-filled means."""
    ex = strain_expressions(F.col("stress_mean"), F.col("workload_mean"), F.col("sleep_mean"),
                            F.col("recovery_mean"), F.col("social_mean"))
    return df.withColumns(ex)


def with_low_count_flags(df: DataFrame) -> DataFrame:
    """Adds <signal>_count_is_low (filled count at most 1)."""
    return df.withColumns({f"{s}_count_is_low": F.expr(f"int({s}_count <= 1)")
                           for s in SIGNALS})


PANEL_COLUMNS = (["student_id", "week", "week_start"]
                 + [c for s in SIGNALS for c in stat_columns(s)]
                 + [f"{s}_missing" for s in SIGNALS] + list(STRAIN_COLUMNS))


def weekly_panel(stress_clean: DataFrame, activity_clean: DataFrame,
                 sleep_clean: DataFrame) -> DataFrame:
    """48-column panel: one row per student-week with a timed numeric stress answer."""
    j = join_modalities(stress_clean, activity_clean, sleep_clean)
    p = with_strain_features(with_zero_fill(with_missing_flags(j)))
    return p.select(*PANEL_COLUMNS)
