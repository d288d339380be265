"""Whether one model ranks the same rows better than another, and whether that is more than chance.

Weeks of one student resemble one another, so chance is measured by drawing students, not rows.
All draws are made in one pass: rows are dealt out by ranges of scores, every task keeps running
sums for all draws at once, and only these sums travel on. How often a student comes up in a draw
follows from the student's id alone, so no table of draws is needed and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainscope.operators.metrics import scored
from strainscope.session import reliable_checkpoint, ship_library

PAIR = ["feature_set_a", "model_a", "feature_set_b", "model_b"]
# a multiple of 4; the bounds then lie within half a percent of the exact quantiles
DRAWS = 4000
BOUNDS = (0.025, 0.975)
CHUNK = 1024
# times that a student comes up, by 16 random bits: a Poisson number with mean 1
TIMES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def shared_rows(pred: DataFrame) -> DataFrame:
    """A row for each two models and each test row that both have scored, with the same outcome."""
    name = lambda m: F.struct(m["feature_set"], m["model"])
    later = lambda a: F.filter("scores", lambda b: (name(a) < name(b)) & (a["y_true"] == b["y_true"]))
    both = lambda a: F.transform(later(a), lambda b: F.struct(
        a["feature_set"].alias("feature_set_a"), a["model"].alias("model_a"), b["feature_set"].alias("feature_set_b"),
        b["model"].alias("model_b"), a["y_true"].alias("y_true"), a["probability"].alias("a"), b["probability"].alias("b")))
    return (scored(pred).where("split = 'test'").groupBy("student_id", "week_start")
            .agg(F.collect_list(F.struct("feature_set", "model", "y_true", "probability")).alias("scores"))
            .select("student_id", F.inline(F.flatten(F.transform("scores", both)))))


def times_drawn(students: np.ndarray) -> np.ndarray:
    """How often each student (a 64-bit hash) comes up: once in the first column, which stands for
    the rows as they are, then in each draw."""
    with np.errstate(over="ignore"):
        x = students.astype(np.uint64)[:, None] + np.arange(1, DRAWS // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    return np.concatenate([np.ones((len(x), 1), np.float32), TIMES[x.view(np.uint16)]], axis=1)


class RankSums:
    """Sums over rows that arrive by rising score, for all draws: positives, negatives, and pairs in
    which the positive has the higher score, ties counting half."""

    def __init__(self):
        self.pos, self.neg, self.won, self.tied_pos, self.tied_neg = np.zeros((5, DRAWS + 1))
        self.score = None

    def add(self, scores: np.ndarray, positive: np.ndarray, times: np.ndarray) -> None:
        starts = np.flatnonzero(np.append(True, np.diff(scores) != 0))
        pos = np.add.reduceat(times * positive[:, None], starts, axis=0, dtype=np.float64)
        neg = np.add.reduceat(times * ~positive[:, None], starts, axis=0, dtype=np.float64)
        if scores[0] == self.score:
            pos[0] += self.tied_pos
            neg[0] += self.tied_neg
        else:
            self.close()
        # the last score may go on in the next rows
        self.score, self.tied_pos, self.tied_neg = scores[-1], pos[-1].copy(), neg[-1].copy()
        below = self.neg + np.cumsum(neg, axis=0) - neg
        self.won += (pos * (below + neg / 2))[:-1].sum(axis=0)
        self.pos += pos[:-1].sum(axis=0)
        self.neg += neg[:-1].sum(axis=0)

    def close(self) -> None:
        self.won += self.tied_pos * (self.neg + self.tied_neg / 2)
        self.pos += self.tied_pos
        self.neg += self.tied_neg
        self.tied_pos, self.tied_neg = np.zeros((2, DRAWS + 1))


def range_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of sums for each pair and side in a range of sorted scores."""
    part, key, sums = TaskContext.get().partitionId(), None, RankSums()

    def closed():
        sums.close()
        return pa.RecordBatch.from_pylist([{"pair": key[0], "side": key[1], "part": part, "pos": sums.pos, "neg": sums.neg,
                                            "won": sums.won}], schema=pa.schema([
                                                ("pair", pa.string()), ("side", pa.int32()), ("part", pa.int32()),
                                                *[(n, pa.list_(pa.float64())) for n in ("pos", "neg", "won")]]))

    for whole in batches:
        for start in range(0, whole.num_rows, CHUNK):
            batch = whole.slice(start, CHUNK)
            pairs, sides = batch.column("pair").to_pylist(), batch.column("side").to_pylist()
            score, student = (batch.column(c).to_numpy() for c in ("score", "student"))
            positive, times = batch.column("y_true").to_numpy() == 1, times_drawn(student)
            ends = [i for i in range(1, len(pairs)) if (pairs[i], sides[i]) != (pairs[i - 1], sides[i - 1])]
            for a, b in zip([0, *ends], [*ends, len(pairs)]):
                if key != (pairs[a], sides[a]):
                    if key is not None:
                        yield closed()
                    key, sums = (pairs[a], sides[a]), RankSums()
                sums.add(score[a:b], positive[a:b], times[a:b])
    if key is not None:
        yield closed()


def gains(parts: pd.DataFrame) -> pd.DataFrame:
    """AUC of both models, the gain and its bounds, from the sums of all ranges of a pair."""
    auc = []
    for side in (0, 1):
        pos, neg, won = np.zeros((3, DRAWS + 1))
        for row in parts[parts["side"] == side].sort_values("part").itertuples():
            won += row.won + row.pos * neg
            pos += row.pos
            neg += row.neg
        both = (pos > 0) & (neg > 0)
        auc.append(np.where(both, won / np.where(both, pos * neg, 1), np.nan))
    found = auc[1] - auc[0]
    drawn = found[1:][~np.isnan(found[1:])]
    bounds = np.quantile(drawn, BOUNDS) if len(drawn) and not np.isnan(found[0]) else (None, None)
    exact = [None if np.isnan(x) else x for x in (auc[0][0], auc[1][0], found[0])]
    return pd.DataFrame([[parts["pair"].iloc[0], *exact, *bounds]], columns=["pair", "auc_a", "auc_b", "gain", "gain_low", "gain_high"])


def compare(pred: DataFrame) -> DataFrame:
    """Per two models with common test rows: rows, students, the AUC of both over these rows, the gain
    of the second, and the range that holds the gain in 95 % of draws of students.

    Figures are null if the common rows lack a class; draws that lack one are left out.
    """
    ship_library(pred.sparkSession)
    rows = reliable_checkpoint(shared_rows(pred), "shared")
    sizes = (rows.groupBy(*PAIR, "student_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*PAIR).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("students")))
    pair = F.to_json(F.struct(*PAIR)).alias("pair")
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("score")) for i, c in enumerate("ab")])
    sums = (rows.select(pair, F.xxhash64("student_id").alias("student"), "y_true", F.inline(sides))
            .repartitionByRange("pair", "side", "score").sortWithinPartitions("pair", "side", "score")
            .mapInArrow(range_sums, "pair string, side int, part int, pos array<double>, neg array<double>, won array<double>"))
    figures = sums.groupBy("pair").applyInPandas(
        gains, "pair string, auc_a double, auc_b double, gain double, gain_low double, gain_high double")
    return (sizes.withColumn("pair", pair).join(figures, "pair")
            .select(*PAIR, "rows", "students", "auc_a", "auc_b", "gain", "gain_low", "gain_high"))
