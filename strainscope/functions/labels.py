"""Human-facing descriptions of model features: tip category and readable label parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNAL_PREFIXES = ("stress", "sleep", "workload", "recovery", "social")

# Tip category triggered by a feature name: first substring rule that matches wins.
TIP_RULES = (
    (("stress",), "stress"),
    (("sleep",), "sleep"),
    (("recovery", "relax"), "recovery"),
    (("social",), "social"),
    (("workload",), "workload"),
)

# Lifestyle advice shown for each tip category.
TIP_TEXT = {
    "stress": "Plan short breaks and set limits on study hours to bring stress down.",
    "sleep": "Protect a regular bedtime and aim for at least seven hours of sleep.",
    "recovery": "Schedule time to unwind and move; recovery time lowers strain.",
    "social": "Reach out to friends or a study group; support buffers strain.",
    "workload": "Spread coursework over the week and flag overload early.",
}

# Statistical aspect of a feature name: first rule that holds wins.
ASPECTS = ("recent_avg", "recent_fluctuation", "recent_change", "relative", "missing_data",
           "daily_fluctuation", "maximum")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feature_tip(name) -> Column:
    """Tip category of a feature name: first matching word wins; NULL when none."""
    name = _col(name)
    expr = None
    for needles, tip in TIP_RULES:
        cond = F.lit(False)
        for n in needles:
            cond = cond | name.contains(n)
        expr = F.when(cond, F.lit(tip)) if expr is None else expr.when(cond, F.lit(tip))
    return expr


def feature_prefix(name) -> Column:
    """Text before the first underscore of a feature name."""
    return F.substring_index(_col(name), "_", 1)


def feature_base(name) -> Column:
    """Signal name, or the whole name title-cased for engineered features."""
    name = _col(name)
    prefix = feature_prefix(name)
    return F.when(prefix.isin(*SIGNAL_PREFIXES), prefix).otherwise(
        F.initcap(F.replace(name, F.lit("_"), F.lit(" "))))


def feature_aspect(name) -> Column:
    """Statistical aspect of a feature name (first matching rule)."""
    name = _col(name)
    rest = F.substring(name, F.length(feature_prefix(name)) + 1, 1 << 20)
    return (F.when(name.contains("roll4_mean"), "recent_avg")
            .when(name.contains("roll4_std"), "recent_fluctuation")
            .when(name.contains("diff"), "recent_change")
            .when(name.contains("z_mean"), "relative")
            .when(name.contains("missing"), "missing_data")
            .when(rest.contains("std") & ~name.contains("roll"), "daily_fluctuation")
            .when(name.contains("max"), "maximum"))


SQL_FEATURE_TIP = """CASE WHEN contains({c}, 'stress') THEN 'stress'
 WHEN contains({c}, 'sleep') THEN 'sleep'
 WHEN contains({c}, 'recovery') OR contains({c}, 'relax') THEN 'recovery'
 WHEN contains({c}, 'social') THEN 'social'
 WHEN contains({c}, 'workload') THEN 'workload' END"""
