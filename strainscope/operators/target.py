"""Forward-looking burnout label: future-value quantiles, the 16-pair threshold search
and the label itself.

Thresholds are a fitted parameter: two global aggregations (quantiles, then the 16
positive counts in a single pass with conditional counts) bring a handful of scalars
to the driver; applying the label is then a pure projection with literal thresholds.
Exact quantiles are selected, not sorted for: a sketch brackets each wanted rank, one pass
counts what lies below each bracket, and only the values inside are put in order.
``approx_quantiles`` saves that pass.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRESS_QUANTILES = (0.55, 0.60, 0.65, 0.70)
SLEEP_QUANTILES = (0.45, 0.40, 0.35, 0.30)
TARGET_RATE, MIN_RATE, MAX_RATE = 0.25, 0.18, 0.40
OUT_OF_RANGE_PENALTY = 0.5
DECIMALS = 9
SKETCH_ACCURACY = 10_000

QUANTILE_COLUMNS = ([f"stress_q{int(round(q * 100))}" for q in STRESS_QUANTILES]
                    + [f"sleep_q{int(round(q * 100))}" for q in SLEEP_QUANTILES])


def exact_quantiles(rows: DataFrame, wanted: list[tuple[str, float]]) -> list[float | None]:
    """Linearly interpolated quantiles ``(column, q)`` of a table that is cheap to read again.

    A bracket holds about 4 of ``SKETCH_ACCURACY`` parts of a column's rows, and every row equal to
    its ends, which count as one value. Null for a column without values.
    """
    columns = list(dict.fromkeys(c for c, _ in wanted))
    n = rows.agg(*[F.count(c).alias(c) for c in columns]).first()
    spots = [(c, (n[c] - 1) * q) for c, q in wanted if n[c]]
    if not spots:
        return [None] * len(wanted)
    margin = 2 / SKETCH_ACCURACY
    ends = rows.agg(*[F.percentile_approx(c, [max(0.0, (math.floor(at) + 1) / n[c] - margin),
                                              min(1.0, (math.floor(at) + 2) / n[c] + margin)], SKETCH_ACCURACY) for c, at in spots]).first()
    inside = F.array(*[F.when(F.col(c) <= high, F.struct(F.lit(i).alias("i"), F.when(F.col(c) >= low, F.col(c)).alias("v")))
                       for i, ((c, _), (low, high)) in enumerate(zip(spots, ends))])
    # rows below a bracket are counted together, under null, which sorts first
    counts = rows.select(F.inline(F.array_compact(inside))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    rank = F.element_at(F.array(*[F.lit(math.floor(at)) for _, at in spots]), F.col("i") + 1)
    found = {r["i"]: (r["low"], r["high"]) for r in counts.withColumn("so_far", so_far).groupBy("i").agg(
        F.min(F.when(F.col("so_far") > rank, F.col("v"))).alias("low"),
        F.min(F.when(F.col("so_far") > rank + 1, F.col("v"))).alias("high")).collect()}
    values = iter([low if high is None or low == high else (1 - at % 1) * low + at % 1 * high
                   for (_, at), (low, high) in zip(spots, (found[i] for i in range(len(spots))))])
    return [next(values) if n[c] else None for c, _ in wanted]


def future_quantiles(fv: DataFrame, stress_qs=STRESS_QUANTILES, sleep_qs=SLEEP_QUANTILES) -> DataFrame:
    """One row of exact, linearly interpolated quantiles of future stress and sleep."""
    wanted = [("future_stress_2w", q) for q in stress_qs] + [("future_sleep_2w", q) for q in sleep_qs]
    names = [f"{'stress' if 'stress' in c else 'sleep'}_q{int(round(q * 100))}" for c, q in wanted]
    return fv.sparkSession.createDataFrame([tuple(exact_quantiles(fv, wanted))], ", ".join(f"{name} double" for name in names))


def approx_quantiles(fv: DataFrame, stress_qs=STRESS_QUANTILES, sleep_qs=SLEEP_QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Same row via Greenwald-Khanna sketches (rank error 1/accuracy), one bounded pass."""
    agg = fv.agg(
        F.percentile_approx("future_stress_2w", list(stress_qs), accuracy).alias("s"),
        F.percentile_approx("future_sleep_2w", list(sleep_qs), accuracy).alias("l"))
    cols = ([F.col("s")[i].alias(f"stress_q{int(round(q * 100))}") for i, q in enumerate(stress_qs)]
            + [F.col("l")[i].alias(f"sleep_q{int(round(q * 100))}") for i, q in enumerate(sleep_qs)])
    return agg.select(*cols)


@dataclass
class LabelFit:
    stress_quantile: float
    sleep_quantile: float
    stress_threshold: float | None
    sleep_threshold: float | None
    positive_rate: float | None
    positive_count: int
    n_samples: int


SEARCH_SCHEMA = T.StructType([
    T.StructField("stress_quantile", T.DoubleType()),
    T.StructField("sleep_quantile", T.DoubleType()),
    T.StructField("stress_threshold", T.DoubleType()),
    T.StructField("sleep_threshold", T.DoubleType()),
    T.StructField("positive_count", T.LongType()),
    T.StructField("positive_rate", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("chosen", T.IntegerType()),
])
INFO_SCHEMA = T.StructType([
    T.StructField("stress_quantile", T.DoubleType()),
    T.StructField("sleep_quantile", T.DoubleType()),
    T.StructField("stress_threshold", T.DoubleType()),
    T.StructField("sleep_threshold", T.DoubleType()),
    T.StructField("positive_rate", T.DoubleType()),
    T.StructField("positive_count", T.LongType()),
    T.StructField("n_samples", T.LongType()),
])


def _positive(stress_t, sleep_t, fs="future_stress_2w", fl="future_sleep_2w"):
    return ((F.round(F.col(fs), DECIMALS) >= F.round(F.lit(stress_t).cast("double"), DECIMALS))
            & (F.round(F.col(fl), DECIMALS) <= F.round(F.lit(sleep_t).cast("double"), DECIMALS)))


def search_thresholds(fv: DataFrame, stress_qs=STRESS_QUANTILES, sleep_qs=SLEEP_QUANTILES,
                      target_rate=TARGET_RATE, min_rate=MIN_RATE, max_rate=MAX_RATE,
                      quantiles: DataFrame | None = None) -> tuple[list[dict], int]:
    """Score every candidate pair; returns the rows of the search in list order.

    Two jobs over ``fv``: the quantile aggregation and one pass with a conditional
    count per pair. Only scalars reach the driver.
    """
    stress_qs = tuple(stress_qs) or STRESS_QUANTILES
    sleep_qs = tuple(sleep_qs) or SLEEP_QUANTILES
    qrow = (quantiles if quantiles is not None else future_quantiles(fv, stress_qs, sleep_qs)).first()
    q = list(qrow) if qrow is not None else [None] * (len(stress_qs) + len(sleep_qs))
    s_thr, l_thr = q[:len(stress_qs)], q[len(stress_qs):]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, st in enumerate(s_thr):
        for j, lt in enumerate(l_thr):
            aggs.append(F.count_if(_positive(st, lt)).alias(f"c_{i}_{j}"))
    counts = fv.agg(*aggs).first().asDict()
    n = counts["n"]
    rows = []
    for i, sq in enumerate(stress_qs):
        for j, lq in enumerate(sleep_qs):
            pos = counts[f"c_{i}_{j}"]
            rate = pos / n if n else None
            if rate is None:
                score = float("inf")
            else:
                score = abs(rate - target_rate) + (OUT_OF_RANGE_PENALTY
                                                   if rate < min_rate or rate > max_rate else 0.0)
            rows.append(dict(stress_quantile=float(sq), sleep_quantile=float(lq),
                             stress_threshold=s_thr[i], sleep_threshold=l_thr[j],
                             positive_count=int(pos), positive_rate=rate, score=score, chosen=0))
    best = min(range(len(rows)), key=lambda k: (rows[k]["score"], k))
    rows[best]["chosen"] = 1
    for r in rows:
        if r["score"] == float("inf"):
            r["score"] = None
    return rows, int(n)


def fit_label(fv: DataFrame, **kw) -> tuple[LabelFit, list[dict]]:
    """Fit the label thresholds once on all rows; returns the fit and the search rows."""
    rows, n = search_thresholds(fv, **kw)
    best = next(r for r in rows if r["chosen"] == 1)
    fit = LabelFit(best["stress_quantile"], best["sleep_quantile"], best["stress_threshold"],
                   best["sleep_threshold"], best["positive_rate"], best["positive_count"], int(n))
    return fit, rows


def apply_label(fv: DataFrame, fit: LabelFit, label_col: str = "burnout_risk") -> DataFrame:
    """burnout_risk = 1 when future stress is high and future sleep is poor."""
    cond = _positive(fit.stress_threshold, fit.sleep_threshold)
    return fv.withColumn(label_col, F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def search_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The threshold-search rows as a DataFrame."""
    return spark.createDataFrame([tuple(r[f.name] for f in SEARCH_SCHEMA.fields) for r in rows],
                                 SEARCH_SCHEMA)


def info_frame(spark: SparkSession, fit: LabelFit) -> DataFrame:
    """The fitted label as a one-row DataFrame."""
    d = asdict(fit)
    return spark.createDataFrame([tuple(d[f.name] for f in INFO_SCHEMA.fields)], INFO_SCHEMA)
