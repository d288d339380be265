"""Training-data preparation: seeded student splits and folds, mean imputation, standard
scaling, the background sample and SMOTE.

Exact "first k by seeded hash" selections never sort a whole table in one task: a
seeded 60-bit hash orders the keys, its top bits pick one of ``HASH_BUCKETS`` buckets,
per-bucket counts give offsets (a window over at most that many rows), and a window
inside each bucket gives the position within it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12
HASH_BUCKETS = 1 << HASH_BUCKET_BITS
_HASH_BITS = 60
DEFAULT_SEED = 42


def seeded_hash(seed: int, *cols) -> Column:
    """Portable 60-bit hash of ``'<seed>:<key>'`` (first 15 hex digits of md5)."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def seeded_uniform(seed: int, *cols) -> Column:
    """Uniform draw in [0, 1) from the seeded hash."""
    return seeded_hash(seed, *cols).cast("double") / F.lit(float(1 << _HASH_BITS))


def hash_rank(df: DataFrame, key_cols: list[str], seed: int = DEFAULT_SEED,
              group_cols: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within ``group_cols`` in seeded-hash order.

    Rows are expected to be distinct on ``group_cols + key_cols``; ties of the hash
    are broken by the key itself.
    """
    group_cols = group_cols or []
    h = df.withColumn("_h", seeded_hash(seed, *key_cols))
    h = h.withColumn("_b", F.shiftright(F.col("_h"), _HASH_BITS - HASH_BUCKET_BITS))
    counts = h.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols)
    h = h.withColumn("_pos", F.row_number().over(within))
    return (h.join(offsets, [*group_cols, "_b"])
            .withColumn(rank_col, F.col("_off") + F.col("_pos"))
            .drop("_h", "_b", "_off", "_pos"))


def split_counts(n: int, test_size: float = 0.2, validation_size: float = 0.25) -> tuple[int, int]:
    """Exact test and validation student counts for n students."""
    n_test = math.ceil(test_size * n)
    n_val = math.ceil(validation_size * (n - n_test))
    return n_test, n_val


def group_split(labelled: DataFrame, seed: int = DEFAULT_SEED, test_size: float = 0.2,
                validation_size: float = 0.25, group_col: str = "student_id") -> DataFrame:
    """One row per student: split 'test', 'validation' or 'train' with exact counts."""
    students = labelled.select(group_col).distinct()
    n = students.count()
    n_test, n_val = split_counts(n, test_size, validation_size)
    r = hash_rank(students, [group_col], seed)
    split = (F.when(F.col("rank") <= n_test, "test")
             .when(F.col("rank") <= n_test + n_val, "validation").otherwise("train"))
    return r.select(group_col, split.alias("split"))


def greedy_fold_quotas(size_counts: dict[int, int], n_folds: int = 3) -> dict[int, list[int]]:
    """How many students of each size go to each fold under the greedy rule.

    Students are taken by size descending and each goes to the fold with the fewest
    rows so far (ties to the lower fold). Students of one size are interchangeable,
    so only the per-(size, fold) counts matter. Runs of equal sizes are batched once
    the fold totals start cycling, so the cost does not grow with the student count.
    """
    totals = [0] * n_folds
    quotas: dict[int, list[int]] = {}
    for size in sorted(size_counts, reverse=True):
        m = size_counts[size]
        q = [0] * n_folds
        while m > 0:
            if m >= 2 * n_folds and max(totals) - min(totals) <= size:
                order = []
                t = list(totals)
                for _ in range(n_folds):
                    f = min(range(n_folds), key=lambda i: (t[i], i))
                    order.append(f)
                    t[f] += size
                if sorted(order) == list(range(n_folds)):
                    # one full cycle gives every fold one item and keeps the same order
                    t2 = list(t)
                    order2 = []
                    for _ in range(n_folds):
                        f = min(range(n_folds), key=lambda i: (t2[i], i))
                        order2.append(f)
                        t2[f] += size
                    if order2 == order:
                        rounds = m // n_folds - 1
                        if rounds > 0:
                            for f in range(n_folds):
                                q[f] += rounds
                                totals[f] += rounds * size
                            m -= rounds * n_folds
                            continue
            f = min(range(n_folds), key=lambda i: (totals[i], i))
            q[f] += 1
            totals[f] += size
            m -= 1
        quotas[size] = q
    return quotas


def group_kfold(labelled: DataFrame, split: DataFrame, n_folds: int = 3, seed: int = DEFAULT_SEED,
                group_col: str = "student_id") -> DataFrame:
    """Training students -> fold, balanced by labelled-row count (greedy rule totals)."""
    train = split.filter(F.col("split") == "train").select(group_col)
    rows = labelled.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    students = rows.join(train, group_col, "left_semi")
    size_counts = {r["rows"]: r["n"] for r in
                   students.groupBy("rows").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = greedy_fold_quotas(size_counts, n_folds)
    ranked = hash_rank(students, [group_col], seed, group_cols=["rows"])
    fold = None
    for f in range(n_folds):
        cut = F.create_map(*[x for s, q in quotas.items()
                             for x in (F.lit(s), F.lit(sum(q[:f + 1])))]) if quotas else None
        cond = F.col("rank") <= F.element_at(cut, F.col("rows")) if cut is not None else F.lit(False)
        fold = F.when(cond, F.lit(f)) if fold is None else fold.when(cond, F.lit(f))
    return ranked.select(group_col, "rows", fold.otherwise(F.lit(n_folds - 1)).alias("fold"))


# ---------------------------------------------------------------- impute and scale

def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Column means over the given (training) rows; NULL for an all-missing column."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def mean_impute(df: DataFrame, cols: list[str], means: dict | None = None,
                keep: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Replace NULLs with training means; columns with no value at all are left out."""
    means = means if means is not None else fit_means(df, cols)
    kept = [c for c in cols if means.get(c) is not None]
    out = df.select(*(keep or []), *[F.coalesce(F.col(c), F.lit(float(means[c]))).alias(c)
                                     for c in kept])
    return out, {c: means[c] for c in kept}


def fit_scaler(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Per column: mean and population spread (zero spread counts as one)."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"),
                                              F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], s if s not in (None, 0.0) else 1.0)
    return out


def fit_preparation(df: DataFrame, cols: list[str]) -> tuple[dict, dict]:
    """What ``fit_means`` gives, and what ``fit_scaler`` gives once the gaps are filled with these
    means, in one pass however many columns there are."""
    values = F.array(*[F.col(c).cast("double") for c in cols])
    found = (df.select(F.posexplode(values)).groupBy("pos")
             .agg(F.avg("col"), F.var_pop("col"), F.count("col"), F.count(F.lit(1))).collect())
    means, scaler = dict.fromkeys(cols), {}
    for pos, mean, variance, known, n in found:
        means[cols[pos]] = mean
        if mean is not None:
            scaler[cols[pos]] = (mean, math.sqrt(variance * known / n) or 1.0)
    return means, scaler


def standard_scale(df: DataFrame, cols: list[str], params: dict | None = None,
                   keep: list[str] | None = None) -> tuple[DataFrame, dict]:
    """(x - mean) / population std, a zero spread counting as one."""
    params = params if params is not None else fit_scaler(df, cols)
    out = df.select(*(keep or []), *[((F.col(c) - F.lit(float(params[c][0])))
                                      / F.lit(float(params[c][1]))).alias(c) for c in cols])
    return out, params


def background_sample(df: DataFrame, key_cols: list[str], n: int = 200,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows with the smallest seeded hashes (distributed top-k)."""
    return (df.withColumn("_h", seeded_hash(seed, *key_cols))
            .orderBy("_h", *key_cols).limit(n).drop("_h"))
