"""Bayesian search: the next settings to try, from the scores of those tried before.

A Gaussian process with a Matern 5/2 kernel is fitted to the scores in the unit
cube of the space. An acquisition rule says how promising a point is:

``ucb``  predicted score plus ``kappa`` standard deviations
``ei``   expected improvement over the best score so far
``poi``  probability of such an improvement

Its maximum is searched over the whole space, ranges included. Recorded
searches are continued on Spark, each search and metric on its own, since the
scores of different metrics cannot be compared.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.compare import method_scores
from tablelearn.operators.spaces import Space, space_of_rows
from tablelearn.sources.tables import read_table

PROPOSAL_SCHEMA = "search_id string, metric string, proposal int, params string, mean double, std double, acquisition double"
# A surrogate is fitted to at most this many points; neighbours are merged beyond it.
SURROGATE_POINTS = 1000
_NORMAL_CDF = np.vectorize(lambda z: 0.5 * (1.0 + math.erf(z / math.sqrt(2.0))), otypes=[float])

# ---------------------------------------------------------------- the surrogate


def merged_points(x: np.ndarray, y: np.ndarray, most: int = SURROGATE_POINTS) -> tuple[np.ndarray, np.ndarray]:
    """One mean score per distinct point; neighbours share a point while there are more than ``most``."""
    for cells in (1 << 40, *(1 << bits for bits in range(7, -1, -1))):
        _, cell = np.unique(np.round(x * cells), axis=0, return_inverse=True)
        uses = np.bincount(cell.ravel())
        if len(uses) <= most:
            break
    mean = lambda values: np.bincount(cell.ravel(), weights=values) / uses
    return np.stack([mean(column) for column in x.T], axis=1), mean(y)


def without_gaps(scores: np.ndarray) -> np.ndarray:
    """Failed fits, whose score is not finite, count as the mean score so far: the search turns to better places."""
    known = np.isfinite(scores)
    return np.where(known, scores, scores[known].mean() if known.any() else 0.0)


class Surrogate:
    """Predicted scores and their deviations over the unit cube."""

    def __init__(self, x: np.ndarray, y: np.ndarray, noise: float = 1e-6) -> None:
        self.x, self.shift, self.stretch = x, float(np.mean(y)), float(np.std(y)) or 1.0
        z, best = (y - self.shift) / self.stretch, -math.inf
        # The length scale with the best marginal likelihood.
        for length in (0.05, 0.1, 0.2, 0.4, 0.8, 1.6):
            lower = np.linalg.cholesky(self._kernel(x, length) + noise * np.eye(len(x)))
            weights = np.linalg.solve(lower.T, np.linalg.solve(lower, z))
            likelihood = -0.5 * float(z @ weights) - float(np.log(np.diag(lower)).sum())
            if likelihood > best:
                best, self.length, self.lower, self.weights = likelihood, length, lower, weights
        self.inverse = np.linalg.inv(self.lower)

    def _kernel(self, points: np.ndarray, length: float) -> np.ndarray:
        squares = (points**2).sum(1)[:, None] + (self.x**2).sum(1)[None, :] - 2 * points @ self.x.T
        d = np.sqrt(5.0 * np.maximum(squares, 0.0)) / length
        return (1.0 + d + d * d / 3.0) * np.exp(-d)

    def predict(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # In small pieces, which NumPy computes without threads of its own: they would fight Spark's for the cores.
        parts = [self._kernel(some, self.length) for some in np.array_split(points, max(1, len(points) // 64))]
        mean = np.concatenate([near @ self.weights for near in parts])
        known = np.concatenate([((near @ self.inverse.T) ** 2).sum(1) for near in parts])
        return mean * self.stretch + self.shift, np.sqrt(np.maximum(1.0 - known, 1e-12)) * self.stretch


def acquisition(rule: str, mean: np.ndarray, std: np.ndarray, best: float, kappa: float = 2.0, margin: float = 0.0) -> np.ndarray:
    """How promising points are; ``ei`` and ``poi`` ask for an improvement by more than ``margin``."""
    if rule == "ucb":
        return mean + kappa * std
    gain = mean - best - margin
    if rule == "poi":
        return _NORMAL_CDF(gain / std)
    if rule == "ei":
        return gain * _NORMAL_CDF(gain / std) + std * np.exp(-0.5 * (gain / std) ** 2) / math.sqrt(2.0 * math.pi)
    raise ValueError(f"unknown acquisition rule {rule!r}; known: ucb, ei, poi")


def next_point(space: Space, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, rule: str = "ucb", kappa: float = 2.0,
               margin: float = 0.0) -> tuple[np.ndarray, float, float, float] | None:
    """The most promising new point with its predicted score, deviation and
    acquisition; None if no new point was found.

    Random points over the whole space come first, then ever closer neighbours
    of the best ones.
    """
    tried = {point.tobytes() for point in np.round(x, 9) + 0.0}
    if len(y):
        x, y = merged_points(x, y)
        surrogate, best = Surrogate(x, y), float(y.max())
    found: list[tuple[float, np.ndarray, float, float]] = []

    def consider(points: np.ndarray) -> None:
        points = np.unique(space.whole(points), axis=0)
        points = points[[point.tobytes() not in tried for point in np.round(points, 9) + 0.0]]
        if len(points):
            mean, std = surrogate.predict(points) if len(y) else (np.zeros(len(points)), np.ones(len(points)))
            value = acquisition(rule, mean, std, best, kappa, margin) if len(y) else rng.random(len(points))
            found.extend(zip(value.tolist(), points, mean.tolist(), std.tolist()))
            found.sort(key=lambda entry: -entry[0])
            del found[5:]

    consider(rng.random((2000, space.size)))
    for width in (0.2, 0.05, 0.01, 0.002):
        if found:
            centres = np.repeat([point for _, point, _, _ in found], 60, axis=0)
            moved = rng.random(centres.shape) < max(0.3, 1.5 / space.size)
            consider(np.clip(centres + moved * rng.normal(0.0, width, centres.shape), 0.0, 1.0))
    if not found:
        return None
    value, point, mean, std = found[0]
    return point, mean, std, value


# ---------------------------------------------------------------- one search at a time


class BayesianSearch:
    """Sequential search of ``space`` (see ``spaces``) for a user objective.

    ``objective(params) -> score`` (higher is better) is typically a Spark job:
    fit on a table, evaluate, return a number. Earlier results are added with
    ``register``, which makes a search resumable from a trial table; points to
    try first are queued with ``probe``; ``maximize`` runs ``init_points`` random
    points and then ``iterations`` proposals. A fit may fail: its score is then NaN."""

    def __init__(self, objective: Callable[[Any], float], space: Any, kappa: float = 2.0, seed: int = 0, rule: str = "ucb", margin: float = 0.0) -> None:
        self.objective, self.space = objective, Space(space)
        self.rule, self.kappa, self.margin = rule, kappa, margin
        self.rng = np.random.default_rng(seed)
        self.trials: list[tuple[Any, float]] = []
        self.queue: list[Any] = []

    def register(self, params: Any, score: float) -> None:
        self.space.vector(params)
        self.trials.append((params, float(score)))

    def register_history(self, history: DataFrame) -> None:
        """Add earlier results from a table of ``params`` (JSON text) and ``score``."""
        for r in history.select("params", "score").collect():
            self.register(json.loads(r["params"]), r["score"])

    def probe(self, params: Any) -> None:
        self.queue.append(params)

    def suggest(self) -> Any | None:
        if self.queue:
            return self.queue.pop(0)
        x = np.array([self.space.vector(params) for params, _ in self.trials]).reshape(len(self.trials), self.space.size)
        y = without_gaps(np.array([score for _, score in self.trials], dtype=float))
        found = next_point(self.space, x, y, self.rng, self.rule, self.kappa, self.margin)
        return None if found is None else self.space.params(found[0])

    def maximize(self, init_points: int = 5, iterations: int = 20) -> tuple[Any, float]:
        for i in range(init_points + iterations):
            random = i < init_points and not self.queue
            params = self.space.params(self.rng.random(self.space.size)) if random else self.suggest()
            if params is None:
                break
            self.register(params, self.objective(params))
        return self.best()

    def best(self) -> tuple[Any, float]:
        finite = [(p, s) for p, s in self.trials if math.isfinite(s)]
        return max(finite, key=lambda t: t[1]) if finite else (None, math.nan)

    def history(self, spark: SparkSession) -> DataFrame:
        """The trials so far as ``trial, params, score``; written out, it resumes a search."""
        rows = [(i, json.dumps(p, sort_keys=True), float(s)) for i, (p, s) in enumerate(self.trials)]
        return spark.createDataFrame(rows, "trial int, params string, score double")


# ---------------------------------------------------------------- all recorded searches


def propose(spaces: dict[str, Space], proposals: int, rule: str, kappa: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The next candidates of one search and metric. Each joins the history with its
    predicted score before the next one is chosen, so they differ."""

    def run(scores: pd.DataFrame) -> pd.DataFrame:
        search, metric, method = scores[["search_id", "metric", "method"]].iloc[0]
        space = spaces[method]
        x = np.array([space.vector(json.loads(p)) for p in scores["params"]]).reshape(len(scores), space.size)
        y, rng = without_gaps(scores["score"].to_numpy(float)), np.random.default_rng(0)

        def found() -> Iterator[tuple]:
            nonlocal x, y
            for number in range(1, proposals + 1):
                point = next_point(space, x, y, rng, rule, kappa)
                if point is None:
                    return
                yield search, metric, number, json.dumps(space.params(point[0]), sort_keys=True), *point[1:]
                x, y = np.vstack([x, point[0]]), np.append(y, point[1])

        return pd.DataFrame(found(), columns=["search_id", "metric", "proposal", "params", "mean", "std", "acquisition"])

    return run


def bayesian_proposals(trials: DataFrame, spaces: dict[str, Space], proposals: int = 3, rule: str = "ucb", kappa: float = 2.0) -> DataFrame:
    """The next ``proposals`` candidates of every search and metric, inside the space of the search's method.

    A candidate's repeats are reduced to one signed score on Spark first."""
    known = trials.filter(F.col("method").isin(*spaces))
    scores = method_scores(known, ("search_id", "metric", "method", "params")).withColumn("params", F.to_json("params"))
    return scores.groupBy("search_id", "metric").applyInPandas(propose(spaces, proposals, rule, kappa), PROPOSAL_SCHEMA)


def bayesian_search(spark: SparkSession, root: str, proposals: int = 3, rule: str = "ucb") -> DataFrame:
    """The next candidates of every recorded search, for each of its metrics."""
    parameters: dict[str, list] = {}
    for row in read_table(spark, root, "trial_space").collect():
        parameters.setdefault(row["method"], []).append(row)
    return bayesian_proposals(read_table(spark, root, "trials"), {method: space_of_rows(rows) for method, rows in parameters.items()}, proposals, rule)
