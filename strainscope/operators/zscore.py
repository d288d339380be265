"""Causal within-student z-scores and weekly statistics, computed as a two-level prefix scan.

The z-score of an answer uses the mean and sample standard deviation of all of the
student's answers up to and including it (ordered by time, then value). A plain
window partitioned by student would put a heavy student into a single task, so the
scan is split:

1. Exact repeats ``(signal, student, week, time, value)`` are collapsed into one row
   with a multiplicity ``c`` by an aggregation with map-side combine, so groups of
   copies never travel whole through a shuffle. The collapsed table is written once to
   the shared folder; both later steps read it.
2. Each student-week is a chunk. A window over the chunk's distinct answers gives the
   running state (count, mean, M2) *within* the week.
3. Weekly chunk states are merged across weeks with a window over the much smaller
   weekly table, giving the state of everything *before* the week.
4. Combining both (Chan et al. parallel variance) gives the state before each distinct
   answer; the ``c`` repeats of that answer are then evaluated in bounded blocks, so
   a huge group of copies is a loop over blocks, never one giant array.

All sums are kept relative to a per-chunk shift (the chunk minimum), which keeps the
variance of constant runs exactly zero; a zero or undefined deviation counts as 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainscope.functions.parsing import iso_week, week_start
from strainscope.session import reliable_checkpoint

# Repeats of one answer evaluated per generated array; bounds per-row memory.
REPEAT_BLOCK = 4096

CHUNK = ["signal", "student_id", "week_start"]
SERIES = ["signal", "student_id"]


def to_long(df: DataFrame, signals: dict[str, str], student_col: str = "student_id",
            time_col: str = "timestamp") -> DataFrame:
    """Unpivot wide signal columns into ``(student_id, signal, timestamp, x)`` rows.

    Rows with a NULL time are ignored; NULL values are dropped (they get no z-score
    and do not enter any statistic).
    """
    pairs = ", ".join(f"'{name}', cast(`{col}` as double)" for name, col in signals.items())
    return (df.select(F.col(student_col).alias("student_id"), F.col(time_col).alias("timestamp"),
                      *[F.col(f"`{c}`") for c in signals.values()])
            .filter(F.col("timestamp").isNotNull())
            .select("student_id", "timestamp",
                    F.expr(f"stack({len(signals)}, {pairs}) as (signal, x)"))
            .filter(F.col("x").isNotNull()))


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def _state_rows(long_df: DataFrame) -> DataFrame:
    """Distinct answers with multiplicity and the running state before each of them."""
    comp = (long_df.withColumn("week_start", week_start("timestamp"))
            .filter(F.col("signal").isNotNull() & F.col("student_id").isNotNull()
                    & F.col("week_start").isNotNull())
            .groupBy(*CHUNK, "timestamp", "x")
            .agg(F.count(F.lit(1)).cast("double").alias("c")))
    # two consumers read the collapsed answers (running sums per chunk and the weekly
    # prefix); writing them once keeps the raw scan, parsing and collapse to a single pass
    comp = reliable_checkpoint(comp, "collapsed-answers")

    w_chunk = Window.partitionBy(*CHUNK)
    before = (Window.partitionBy(*CHUNK).orderBy("timestamp", "x")
              .rowsBetween(Window.unboundedPreceding, -1))
    comp = comp.withColumn("k", F.min("x").over(w_chunk)).withColumn("d", F.col("x") - F.col("k"))
    # all running sums in one projection -> a single Window operator over the chunk
    cd = F.col("c") * F.col("d")
    rows = comp.select(
        "*",
        F.coalesce(F.sum("c").over(before), F.lit(0.0)).alias("n_b"),
        F.coalesce(F.sum(F.col("c") * F.col("x")).over(before), F.lit(0.0)).alias("s_b"),
        F.coalesce(F.sum(cd).over(before), F.lit(0.0)).alias("a_b"),
        F.coalesce(F.sum(cd * F.col("d")).over(before), F.lit(0.0)).alias("q_b"))

    weekly = (rows.groupBy(*CHUNK)
              .agg(F.sum("c").alias("n_w"),
                   F.sum(F.col("c") * F.col("x")).alias("s_w"),
                   F.min("k").alias("k_w"),
                   F.sum(F.col("c") * F.col("d")).alias("a_w"),
                   F.sum(F.col("c") * F.col("d") * F.col("d")).alias("q_w")))
    w_series = Window.partitionBy(*SERIES)
    prior = (Window.partitionBy(*SERIES).orderBy("week_start")
             .rowsBetween(Window.unboundedPreceding, -1))
    m2_w = F.greatest(F.col("q_w") - F.col("a_w") * F.col("a_w") / F.col("n_w"), F.lit(0.0))
    e_w = (F.col("k_w") - F.col("ks")) + F.col("a_w") / F.col("n_w")
    weekly = (weekly.withColumn("ks", F.min("k_w").over(w_series))
              .withColumn("e_w", e_w).withColumn("m2_w", m2_w))
    prefix = weekly.select(
        *CHUNK, "ks",
        F.coalesce(F.sum("n_w").over(prior), F.lit(0.0)).alias("n_p"),
        F.coalesce(F.sum("s_w").over(prior), F.lit(0.0)).alias("s_p"),
        F.coalesce(F.sum(F.col("n_w") * F.col("e_w")).over(prior), F.lit(0.0)).alias("e_p"),
        F.coalesce(F.sum(F.col("m2_w") + F.col("n_w") * F.col("e_w") * F.col("e_w")).over(prior),
                   F.lit(0.0)).alias("q_p"))

    j = rows.join(prefix, CHUNK)
    n_p, n_l = F.col("n_p"), F.col("n_b")
    # prefix state, mean expressed relative to this chunk's shift k
    mp_k = _div(F.col("e_p"), n_p) - (F.col("k") - F.col("ks"))
    m2_p = F.greatest(F.col("q_p") - _div(F.col("e_p") * F.col("e_p"), n_p), F.lit(0.0))
    ml_k = _div(F.col("a_b"), n_l)
    m2_l = F.greatest(F.col("q_b") - _div(F.col("a_b") * F.col("a_b"), n_l), F.lit(0.0))
    n0 = n_p + n_l
    delta = ml_k - mp_k
    m0_k = (F.when(n_l == 0, mp_k).when(n_p == 0, ml_k)
            .otherwise(mp_k + delta * n_l / n0))
    m20 = (F.when(n_l == 0, F.coalesce(m2_p, F.lit(0.0)))
           .when(n_p == 0, m2_l)
           .otherwise(m2_p + m2_l + delta * delta * n_p * n_l / n0))
    return (j.withColumn("n0", n0)
            .withColumn("m20", F.coalesce(m20, F.lit(0.0)))
            .withColumn("dd", F.when(n0 == 0, F.lit(0.0)).otherwise(F.col("d") - m0_k))
            .drop("n_b", "s_b", "a_b", "q_b", "ks", "n_p", "s_p", "e_p", "q_p"))


def _z_of(jj: Column) -> Column:
    """z of the jj-th copy (1-based) of an answer, given the state before its first copy."""
    nj = F.col("n0") + jj
    m2 = F.col("m20") + F.col("dd") * F.col("dd") * F.col("n0") * jj / nj
    s = F.sqrt(F.when(nj >= 2, m2 / (nj - 1)))
    s_eff = F.when(s.isNull() | (s == 0) | F.isnan(s), F.lit(1.0)).otherwise(s)
    return F.col("dd") * F.col("n0") / nj / s_eff


def _blocks(df: DataFrame) -> DataFrame:
    """One row per block of at most REPEAT_BLOCK copies: columns ``b``, ``lo``, ``hi``."""
    nb = F.floor((F.col("c") - 1) / REPEAT_BLOCK).cast("long")
    return (df.withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), nb)))
            .withColumn("lo", F.col("b") * REPEAT_BLOCK + 1)
            .withColumn("hi", F.least(F.col("c").cast("long"), (F.col("b") + 1) * REPEAT_BLOCK)))


def expanding_zscore_long(long_df: DataFrame) -> DataFrame:
    """One row per input answer: ``student_id, signal, timestamp, x, z``."""
    rows = _blocks(_state_rows(long_df))
    return (rows.withColumn("jj", F.explode(F.sequence("lo", "hi")))
            .select("student_id", "signal", "timestamp", "x", _z_of(F.col("jj")).alias("z")))


def weekly_stats_long(long_df: DataFrame, with_z: bool = True) -> DataFrame:
    """Per (signal, student, week): count, mean, sample std, max of x, and of its causal z."""
    if not with_z:
        g = (long_df.withColumn("week_start", week_start("timestamp"))
             .groupBy(*CHUNK)
             .agg(F.count("x").cast("double").alias("count"), F.avg("x").alias("mean"),
                  F.stddev_samp("x").alias("std"), F.max("x").alias("max")))
        return g.withColumn("week", iso_week("week_start"))
    rows = _blocks(_state_rows(long_df))
    zs = F.transform(F.sequence("lo", "hi"), _z_of)
    z1 = _z_of(F.lit(1.0))
    acc0 = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q"),
                    F.lit(float("-inf")).alias("m"))
    zagg = F.aggregate(zs, acc0, lambda acc, z: F.struct(
        (acc["s"] + z).alias("s"), (acc["q"] + z * z).alias("q"),
        F.greatest(acc["m"], z).alias("m")))
    first_block = F.col("b") == 0
    # an answer without copies (the common case) needs no generated array
    single = F.struct(z1.alias("s"), (z1 * z1).alias("q"), z1.alias("m"))
    zagg = F.when(F.col("c") == 1, single).otherwise(zagg)
    g = (rows.withColumn("zagg", zagg)
         .groupBy(*CHUNK)
         .agg(F.sum(F.when(first_block, F.col("c"))).alias("n"),
              F.sum(F.when(first_block, F.col("c") * F.col("x"))).alias("sx"),
              F.sum(F.when(first_block, F.col("c") * F.col("d"))).alias("a"),
              F.sum(F.when(first_block, F.col("c") * F.col("d") * F.col("d"))).alias("q"),
              F.max("x").alias("max"),
              F.sum("zagg.s").alias("zs"), F.sum("zagg.q").alias("zq"),
              F.max("zagg.m").alias("z_max")))
    n = F.col("n")
    var = F.when(n >= 2, F.greatest(F.col("q") - F.col("a") * F.col("a") / n, F.lit(0.0)) / (n - 1))
    zvar = F.when(n >= 2, F.greatest(F.col("zq") - F.col("zs") * F.col("zs") / n, F.lit(0.0)) / (n - 1))
    return g.select(*CHUNK, iso_week("week_start").alias("week"),
                    n.alias("count"), (F.col("sx") / n).alias("mean"), F.sqrt(var).alias("std"),
                    "max", (F.col("zs") / n).alias("z_mean"), F.sqrt(zvar).alias("z_std"),
                    "z_max")


STAT_ORDER = ("mean", "std", "max", "count", "z_mean", "z_std", "z_max")


def pivot_weekly(stats_long: DataFrame, signals: dict[str, tuple[str, ...]]) -> DataFrame:
    """Long weekly stats -> one wide row per (student_id, week_start).

    ``signals`` maps a signal name to the statistics wanted for it, in column order;
    columns are named ``<signal>_<stat>``.
    """
    aggs = []
    for sig, stats in signals.items():
        for st in stats:
            aggs.append(F.expr(f"max(if(signal = '{sig}', {st}, null)) as {sig}_{st}"))
    # hash by student only: this satisfies the grouping below and every later per-student
    # window (lags, rolling, lead), so the panel is shuffled once, not twice; a student's
    # weekly rows are bounded by weeks x signals
    return (stats_long.repartition("student_id")
            .groupBy("student_id", "week_start")
            .agg(F.max("week").alias("week"), *aggs))
