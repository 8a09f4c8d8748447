"""User extensions at work: a user's loss with a user's update rule.

The job fits a linear model with the Huber loss (squared near zero, linear
in the tails, so outlying targets pull less) on the housing rows, trained by
a user-registered update rule that clips each step's gradient norm. Both are
plain NumPy functions handed to the sharded training loop.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.arrays import dot_weights
from tablelearn.operators.gradient import UPDATE_RULES, CustomObjective, UpdateRule, fit_gradient, register_update_rule
from tablelearn.operators.linear_models import fit_scaling, materialize
from tablelearn.sources.tables import regression_rows


class ClippedSGD(UpdateRule):
    """SGD whose step direction is scaled down to a norm of at most ``max_norm``."""

    def direction(self, g, state):
        limit = float(self.config.get("max_norm", 1.0))
        norm = float(np.linalg.norm(g))
        return (g * (limit / norm) if norm > limit else g), state


if "clipped_sgd" not in UPDATE_RULES:
    register_update_rule("clipped_sgd")(ClippedSGD)


def huber_terms(delta: float = 1.0):
    """Loss and gradient sums of ``f = x.w + b`` under the Huber loss."""

    def terms(theta, x, y):
        r = x @ theta[:-1] + theta[-1] - y[:, 0]
        small = np.abs(r) <= delta
        loss = np.where(small, 0.5 * r * r, delta * (np.abs(r) - 0.5 * delta)).sum()
        d = np.where(small, r, delta * np.sign(r))
        return loss, np.concatenate([x.T @ d, [d.sum()]])

    return terms


def zero_init(rng, width):
    return np.zeros(width + 1)


def custom_objective(spark: SparkSession, root: str, lr: float = 0.05, epoch: int = 20) -> DataFrame:
    """Huber regression on the housing rows with the clipped update rule;
    training-row predictions on the target scale."""
    rows = materialize(regression_rows(spark, root, "housing"), "row_id", "features", "target")
    scaling = fit_scaling(rows, target="target")
    table = rows.select("row_id", scaling.features().alias("features"), scaling.target("target").alias("y"))
    fit = fit_gradient(table, CustomObjective(zero_init, huber_terms()), optimizer="clipped_sgd", lr=lr, epoch=epoch,
                       optimizer_config={"max_norm": 1.0})
    pred = scaling.restore(dot_weights(scaling.features(), fit.theta[:-1].tolist(), float(fit.theta[-1])))
    return rows.select("row_id", F.col("target").alias("label"), pred.alias("prediction"))
