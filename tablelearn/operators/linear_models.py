"""Linear models trained by gradient descent: regression, logistic, SVC, SVR.

Every model standardizes features with the training mean and population
deviation (plus 1e-8); regression models also standardize the target and map
predictions back with ``z * std + mean``. Parameters are ``[w..., b]``.
Scoring is a projection with literal weights, unrolled so that it stays in
generated code; it needs no shuffle and applies unchanged to a stream.

Binary classifiers tune a cut on their training scores that maximizes
accuracy (the highest such cut on a tie) and predict 1 where ``p >= cut``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.arrays import EPS_STD, clip, dot_weights, pair_probability, sigmoid, standardize_literal
from tablelearn.operators.evaluation import best_cut
from tablelearn.operators.gradient import GradientFit, Objective, fit_gradient
from tablelearn.session import cut_lineage

# ---------------------------------------------------------------- statistics


@dataclass
class Scaling:
    """Training statistics: feature means and deviations, optional target mean and deviation."""

    mean: list[float]
    std: list[float]
    y_mean: float | None = None
    y_std: float | None = None
    rows: int | None = None

    def features(self, features: Column | str = "features") -> Column:
        return standardize_literal(features, self.mean, self.std)

    def target(self, target: Column | str = "target") -> Column:
        t = F.col(target) if isinstance(target, str) else target
        return (t - F.lit(self.y_mean)) / F.lit(self.y_std + EPS_STD)

    def restore(self, z: Column) -> Column:
        return z * F.lit(self.y_std) + F.lit(self.y_mean)


def fit_scaling(rows: DataFrame, features: str = "features", target: str | None = None) -> Scaling:
    """One aggregation: per-position mean and population deviation (and the target's)."""
    cells = rows.select(F.posexplode(features).alias("pos", "x")).groupBy("pos").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s"), F.count("x").alias("n"))
    stats = sorted((r["pos"], r["m"], r["s"], r["n"]) for r in cells.collect())
    scaling = Scaling([m for _, m, _, _ in stats], [s for _, _, s, _ in stats],
                      rows=int(stats[0][3]) if stats else 0)
    if target is not None:
        t = rows.agg(F.avg(target).alias("m"), F.stddev_pop(target).alias("s")).first()
        scaling.y_mean, scaling.y_std = float(t["m"]), float(t["s"])
    return scaling


# ---------------------------------------------------------------- objectives


class _Linear(Objective):
    def __init__(self, fit_intercept: bool = True):
        self.fit_intercept = fit_intercept

    def init(self, rng):
        theta = rng.random(self.width + 1)
        if not self.fit_intercept:
            theta[-1] = 0.0
        return theta

    def affine(self, theta, x):
        return np.matvec(x, theta[..., :-1]) + theta[..., -1:]

    def _pack(self, gw, gb):
        gb = np.asarray(gb)[..., None]
        return np.concatenate([gw, gb if self.fit_intercept else np.zeros_like(gb)], axis=-1)


def _over_rows(x: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``x``, each times its value."""
    return np.matvec(x.swapaxes(-1, -2), values)


def _ridge(lb, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lb/2 |w|^2`` and its gradient; the intercept is not penalized."""
    w = theta[..., :-1]
    return 0.5 * np.vecdot(lb * w, w), np.concatenate([lb * w, np.zeros_like(theta[..., -1:])], axis=-1)


class AbsoluteErrorRegression(_Linear):
    """Mean absolute error (``loss='l1'``) or mean squared error (``'l2'``).

    ``intercept_step='sign'`` moves the intercept by the mean sign of the
    residuals, the subgradient of the absolute error; ``'mean_residual'`` moves
    it by the mean residual instead."""

    reduce = "mean"
    joint = True

    def __init__(self, loss: str = "l1", fit_intercept: bool = True, intercept_step: str = "sign"):
        super().__init__(fit_intercept)
        self.loss = loss
        self.intercept_step = intercept_step

    def data_terms(self, theta, x, y, scale_rows):
        r = self.affine(theta, x) - y[..., 0]
        if self.loss == "l1":
            s = np.sign(r)
            gb = s.sum(-1) if self.intercept_step == "sign" else r.sum(-1)
            return np.abs(r).sum(-1), self._pack(_over_rows(x, s), gb), r.shape[-1]
        return (r * r).sum(-1), self._pack(_over_rows(x, r), r.sum(-1)), r.shape[-1]


class LogisticObjective(_Linear):
    """Mean log loss plus ``lb/2 |w|^2``; the intercept is not penalized."""

    reduce = "mean"
    joint = True

    def __init__(self, lb: float = 0.0, fit_intercept: bool = True):
        super().__init__(fit_intercept)
        self.lb = lb

    def data_terms(self, theta, x, y, scale_rows):
        z = self.affine(theta, x)
        t = y[..., 0]
        p = 1.0 / (1.0 + np.exp(-z))
        loss = (np.logaddexp(0.0, z) - t * z).sum(-1) if self.with_loss else 0.0
        d = p - t
        return loss, self._pack(_over_rows(x, d), d.sum(-1)), t.shape[-1]

    def penalty(self, theta):
        return _ridge(self.lb, theta) if np.any(self.lb) else (0.0, 0.0)


class HingeObjective(_Linear):
    """``1/2 |w|^2 + lb * sum(max(0, 1 - y f))`` with labels -1/+1, summed over a batch."""

    reduce = "sum"
    joint = True

    def __init__(self, lb: float = 1.0, fit_intercept: bool = True):
        super().__init__(fit_intercept)
        self.lb = lb

    def data_terms(self, theta, x, y, scale_rows):
        t = y[..., 0]
        margin = 1.0 - t * self.affine(theta, x)
        hit = margin > 0
        ty = np.where(hit, t, 0.0)
        gradient = -self.lb * self._pack(_over_rows(x, ty), ty.sum(-1))
        return (self.lb * np.where(hit, margin, 0.0)).sum(-1), gradient, t.shape[-1]

    def penalty(self, theta):
        return _ridge(1.0, theta)


class EpsilonInsensitiveObjective(_Linear):
    """``1/2 |w|^2 + lb * sum(max(0, |y - f| - eps))``, summed over a batch."""

    reduce = "sum"
    joint = True

    def __init__(self, lb: float = 1.0, eps: float = 0.0, fit_intercept: bool = True):
        super().__init__(fit_intercept)
        self.lb = lb
        self.eps = eps

    def data_terms(self, theta, x, y, scale_rows):
        r = self.affine(theta, x) - y[..., 0]
        out = np.abs(r) - self.eps
        hit = out > 0
        s = np.where(hit, np.sign(r), 0.0)
        gradient = self.lb * self._pack(_over_rows(x, s), s.sum(-1))
        return (self.lb * np.where(hit, out, 0.0)).sum(-1), gradient, r.shape[-1]

    def penalty(self, theta):
        return _ridge(1.0, theta)


# ---------------------------------------------------------------- models

PROBABILITY_RULES = ("logistic", "linear_svc", "kernel_svc")


def probability_of(f: Column, rule: str) -> Column:
    """``p`` from a score: sigmoid(f), sigmoid(5 f) or sigmoid(5 clip(f, -2, 2))."""
    if rule == "logistic":
        return sigmoid(f)
    if rule == "linear_svc":
        return sigmoid(F.lit(5.0) * f)
    if rule == "kernel_svc":
        return sigmoid(F.lit(5.0) * clip(f, -2.0, 2.0))
    raise ValueError(f"unknown probability rule {rule!r}; known: {PROBABILITY_RULES}")


@dataclass
class LinearModel:
    """A fitted linear model; ``rule`` is ``regression`` or a probability rule."""

    rule: str
    weights: list[float]
    bias: float
    scaling: Scaling
    threshold: float | None = None
    fit: GradientFit | None = field(default=None, repr=False)

    def score(self, features: Column | str = "features") -> Column:
        return dot_weights(self.scaling.features(features), self.weights, self.bias)

    def prediction(self, features: Column | str = "features") -> Column:
        if self.rule == "regression":
            return self.scaling.restore(self.score(features))
        p = probability_of(self.score(features), self.rule)
        return F.when(p >= F.lit(self.threshold), F.lit(1)).otherwise(F.lit(0))

    def probability(self, features: Column | str = "features") -> Column:
        return pair_probability(probability_of(self.score(features), self.rule))

    def parameters(self, spark) -> DataFrame:
        """One row per position with its weight and statistics, plus the intercept row."""
        rows = [(i, float(w), float(m), float(s)) for i, (w, m, s) in
                enumerate(zip(self.weights, self.scaling.mean, self.scaling.std))]
        rows.append((-1, float(self.bias), self.scaling.y_mean, self.scaling.y_std))
        return spark.createDataFrame(rows, "position int, weight double, mean double, std double").withColumn(
            "threshold", F.lit(self.threshold).cast("double"))


def training_table(rows: DataFrame, scaling: Scaling, y: Column) -> DataFrame:
    return rows.select("row_id", scaling.features().alias("features"), y.cast("double").alias("y"))


def materialize(rows: DataFrame, *columns: str) -> DataFrame:
    """The named columns of ``rows`` written once to the shared checkpoint folder,
    so that the several passes of a fit read them instead of recomputing the
    selection (deduplication, filters) each time."""
    return cut_lineage(rows.select(*columns))


def tune_threshold(scores: DataFrame) -> float:
    """The training cut maximizing accuracy over rows with ``score`` and 0/1 ``label``.
    Where all labels agree, the cut below or above all scores predicts that label.
    The model is applied once, in the count of rows per distinct score, which the
    running sums materialize before reading it again."""
    cut = float(best_cut(scores.withColumn("__g", F.lit(1)), "acc", ["__g"]).first()["threshold"])
    if math.isnan(cut):
        return -math.inf if scores.select("label").first()["label"] == 1 else math.inf
    return cut


def _fit_classifier(rows: DataFrame, objective: Objective, rule: str, signed: bool, **train) -> LinearModel:
    rows = materialize(rows, "row_id", "features", "label")
    scaling = fit_scaling(rows)
    label = F.col("label")
    y = F.when(label == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) if signed else label
    fit = fit_gradient(training_table(rows, scaling, y), objective, probe=(len(scaling.mean), 1, scaling.rows),
                       **train)
    model = LinearModel(rule, fit.theta[:-1].tolist(), float(fit.theta[-1]), scaling, None, fit)
    scores = rows.select(probability_of(model.score(), rule).alias("score"), "label")
    model.threshold = tune_threshold(scores)
    return model


def _fit_regressor(rows: DataFrame, objective: Objective, target: str = "target", **train) -> LinearModel:
    rows = materialize(rows, "row_id", "features", target)
    scaling = fit_scaling(rows, target=target)
    fit = fit_gradient(training_table(rows, scaling, scaling.target(target)), objective,
                       probe=(len(scaling.mean), 1, scaling.rows), **train)
    return LinearModel("regression", fit.theta[:-1].tolist(), float(fit.theta[-1]), scaling, None, fit)


def fit_linear_regression(rows: DataFrame, loss: str = "l1", lr: float = 0.1, fit_intercept: bool = True,
                          intercept_step: str = "sign", **train) -> LinearModel:
    """Linear regression on standardized features and target; absolute error by default."""
    return _fit_regressor(rows, AbsoluteErrorRegression(loss, fit_intercept, intercept_step), lr=lr, **train)


def fit_logistic_regression(rows: DataFrame, lb: float = 0.0, lr: float = 0.1, fit_intercept: bool = True,
                            **train) -> LinearModel:
    """Binary logistic regression (labels 0/1) with a tuned cut."""
    return _fit_classifier(rows, LogisticObjective(lb, fit_intercept), "logistic", False, lr=lr, **train)


def fit_linear_svc(rows: DataFrame, lb: float = 1.0, fit_intercept: bool = True, **train) -> LinearModel:
    """Hinge-loss classifier on labels recoded to -1/+1, with a tuned cut."""
    return _fit_classifier(rows, HingeObjective(lb, fit_intercept), "linear_svc", True, **train)


def fit_linear_svr(rows: DataFrame, lb: float = 1.0, eps: float = 0.0, optimizer: str = "rmsprop",
                   fit_intercept: bool = True, **train) -> LinearModel:
    """Epsilon-insensitive linear regression on standardized features and target."""
    return _fit_regressor(rows, EpsilonInsensitiveObjective(lb, eps, fit_intercept), optimizer=optimizer, **train)
