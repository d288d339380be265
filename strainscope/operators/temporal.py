"""Row-based temporal features of the weekly panel: lag differences, trailing rolling
statistics and the two-rows-ahead future values the burnout label looks at.

Frames count observed rows, not calendar weeks. All windows share one partitioning
(student) and one ordering (week_start), so one exchange and one sort serve them all;
a student's panel is at most one row per week, so no window partition is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainscope.operators.weekly import SIGNALS, with_low_count_flags

KEYS = ["student_id", "week_start"]
TEMPORAL_BASES = [f"{s}_{m}" for s in SIGNALS for m in ("mean", "z_mean")]
# Column order of the lag and rolling outputs: signal, then mean / z_mean.
_ORDERED_SIGNALS = ("stress", "workload", "recovery", "social", "sleep")


# one SQL text for each expression: building them call by call takes longer than planning the query
_STUDENT = "partition by student_id order by week_start"


def _by_student():
    return Window.partitionBy("student_id").orderBy("week_start")


def lag_columns(window: int = 4) -> list[str]:
    """Names of the lag-difference columns, in output order."""
    return [f"{s}_{m}_diff{k}" for s in _ORDERED_SIGNALS for m in ("mean", "z_mean") for k in (1, 2)]


def rolling_columns(window: int = 4) -> list[str]:
    """Names of the rolling-statistic columns, in output order."""
    return [f"{s}_{m}_roll{window}_{st}" for s in _ORDERED_SIGNALS for m in ("mean", "z_mean")
            for st in ("mean", "std")]


def lag_expressions() -> dict:
    """diff1 and diff2 of each signal's weekly mean and z-mean (rows, not weeks)."""
    return {f"{b}_diff{k}": F.expr(f"{b} - lag({b}, {k}) over ({_STUDENT})")
            for b in TEMPORAL_BASES for k in (1, 2)}


def rolling_expressions(window: int = 4) -> dict:
    """Trailing mean and sample std over this and the previous rows."""
    frame = f"{_STUDENT} rows between {window - 1} preceding and current row"
    return {f"{b}_roll{window}_{name}": F.expr(f"{statistic}({b}) over ({frame})")
            for b in TEMPORAL_BASES for name, statistic in (("mean", "avg"), ("std", "stddev_samp"))}


def with_temporal_features(panel: DataFrame, window: int = 4) -> DataFrame:
    """Panel + 20 lag differences + 20 rolling statistics + 5 low-count flags (93 columns)."""
    ex = {**lag_expressions(), **rolling_expressions(window)}
    out = panel.withColumns(ex)
    return with_low_count_flags(out)


def lag_diffs(panel: DataFrame) -> DataFrame:
    """Panel keys with the lag differences."""
    return panel.withColumns(lag_expressions()).select(*KEYS, *lag_columns())


def rolling_stats(panel: DataFrame, window: int = 4) -> DataFrame:
    """Panel keys with the rolling statistics."""
    return panel.withColumns(rolling_expressions(window)).select(*KEYS, *rolling_columns(window))


def with_future_values(panel: DataFrame, horizon: int = 2) -> DataFrame:
    """Attach stress and (zero-filled) sleep means ``horizon`` observed rows later and
    drop rows lacking either."""
    w = _by_student()
    return (panel.withColumns({
                f"future_stress_{horizon}w": F.lead("stress_mean", horizon).over(w),
                f"future_sleep_{horizon}w": F.lead("sleep_mean", horizon).over(w)})
            .na.drop(subset=[f"future_stress_{horizon}w", f"future_sleep_{horizon}w"]))


def future_values(panel: DataFrame) -> DataFrame:
    """Panel keys with stress and sleep means two observed weeks later."""
    return with_future_values(panel).select(*KEYS, "week", "future_stress_2w", "future_sleep_2w")
