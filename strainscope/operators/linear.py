"""Saved linear models as column expressions: scoring, log-odds contributions and exact
linear Shapley values.

A linear model is a short parameter list (one row per feature: weight, fill value,
centre, spread, plus one intercept). It is loaded once to the driver (its size is the
number of features, checked below) and compiled into native column arithmetic, so
scoring any table is a shuffle-free projection inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_MODEL_FEATURES = 100_000


@dataclass(frozen=True)
class LinearTerm:
    position: int
    feature: str
    weight: float | None
    fill_value: float | None
    center: float
    spread: float


@dataclass(frozen=True)
class LinearModel:
    model: str
    feature_set: str
    intercept: float | None
    terms: tuple[LinearTerm, ...]

    @property
    def features(self) -> list[str]:
        return [t.feature for t in self.terms]

    def scoring_terms(self, drop_unfilled: bool = False) -> tuple[LinearTerm, ...]:
        """Terms used for scoring; optionally leave out features without a fill value."""
        return tuple(t for t in self.terms if not (drop_unfilled and t.fill_value is None))


def load_model(model_features: DataFrame, model: str, feature_set: str) -> LinearModel:
    """Collect one saved model's parameter rows (bounded by its feature count)."""
    rows = (model_features.filter((F.col("model") == model) & (F.col("feature_set") == feature_set))
            .dropDuplicates(["position"]).limit(MAX_MODEL_FEATURES + 1).collect())
    if len(rows) > MAX_MODEL_FEATURES:
        raise ValueError(f"model {model}/{feature_set} has more than {MAX_MODEL_FEATURES} features")
    rows = sorted(rows, key=lambda r: r["position"])
    intercept = next((r["intercept"] for r in rows if r["intercept"] is not None), None)
    terms = tuple(LinearTerm(r["position"], r["feature"], r["weight"], r["fill_value"],
                             r["center"], r["spread"]) for r in rows)
    return LinearModel(model, feature_set, intercept, terms)


def standardized(x: Column, t: LinearTerm) -> Column:
    """(coalesce(x, fill) - center) / spread."""
    filled = x if t.fill_value is None else F.coalesce(x, F.lit(float(t.fill_value)))
    return (filled - F.lit(float(t.center))) / F.lit(float(t.spread))


def _weight(t: LinearTerm) -> Column:
    return F.lit(None).cast("double") if t.weight is None else F.lit(float(t.weight))


def impact(x: Column, t: LinearTerm) -> Column:
    """weight * z; NULL for a term without a weight."""
    return _weight(t) * standardized(x, t)


def log_odds(values: dict[str, Column], m: LinearModel, drop_unfilled: bool = False) -> Column:
    """intercept + sum of weight * z over the weighted terms; ``values`` maps name -> column."""
    out = F.lit(float(m.intercept or 0.0))
    for t in m.scoring_terms(drop_unfilled):
        if t.weight is not None:
            out = out + impact(values[t.feature], t)
    return out


def sigmoid(c: Column) -> Column:
    """1 / (1 + exp(-c))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def probability(values: dict[str, Column], m: LinearModel, drop_unfilled: bool = False) -> Column:
    """Class-1 probability of a linear model: sigmoid of its log-odds."""
    return sigmoid(log_odds(values, m, drop_unfilled))


def contribution_array(values: dict[str, Column], m: LinearModel, drop_unfilled: bool = False,
                       offsets: dict[str, float] | None = None) -> Column:
    """array<struct<position, feature, impact>> in model order.

    With ``offsets`` (background mean of each standardised feature) the impact is the
    exact linear Shapley value ``weight * (z - mean z)``.
    """
    items = []
    for t in m.scoring_terms(drop_unfilled):
        z = standardized(values[t.feature], t)
        if offsets is not None:
            z = z - F.lit(float(offsets[t.feature]))
        items.append(F.struct(F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"),
                              (_weight(t) * z).alias("impact")))
    return F.array(*items)


def _cmp(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))


def _by_key(key, descending: bool):
    """Comparator on key (NULL last either way), then on position."""
    sign = -1 if descending else 1

    def cmp(l, r):
        a, b = key(l), key(r)
        return (F.when(a.isNull() & b.isNotNull(), F.lit(1))
                .when(a.isNotNull() & b.isNull(), F.lit(-1))
                .when(a < b, F.lit(-sign)).when(a > b, F.lit(sign))
                .otherwise(_cmp(l["position"], r["position"])))
    return cmp


def sort_by_abs_impact(arr: Column) -> Column:
    """Largest |impact| first; ties to the lower position; NULL impacts last."""
    return F.array_sort(arr, _by_key(lambda e: F.abs(e["impact"]), descending=True))


def sort_by_impact(arr: Column, descending: bool) -> Column:
    """By signed impact (ascending or descending); ties to the lower position; NULLs last."""
    return F.array_sort(arr, _by_key(lambda e: e["impact"], descending))


def background_offsets(background: DataFrame, m: LinearModel, drop_unfilled: bool = False,
                       values: dict[str, Column] | None = None) -> dict[str, float]:
    """Mean of each standardised feature over a background table (one aggregation)."""
    values = values or {t.feature: F.col(t.feature) for t in m.terms}
    terms = m.scoring_terms(drop_unfilled)
    row = background.agg(*[F.avg(standardized(values[t.feature], t)).alias(f"m{i}")
                           for i, t in enumerate(terms)]).first()
    return {t.feature: (row[f"m{i}"] if row[f"m{i}"] is not None else 0.0)
            for i, t in enumerate(terms)}
