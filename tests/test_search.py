import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import bayes_search
from tablelearn.operators.evaluation import register_metric
from tablelearn.operators.spaces import Range
from tablelearn.sources.tables import read_table


def test_sequential_search_finds_a_good_point_and_resumes(spark):
    values = list(range(-10, 11))
    space = {"a": values, "b": values, "names": {"first": ["a", "b", "c"], "others": (["a", "b", "c"], [1, 2])}}

    def objective(p):
        # Optimum 20 at a=1, b=3, first='b' and others beginning with 'c'.
        names = 10 * (p["names"]["first"] == "b") + 10 * (p["names"]["others"][0] == "c")
        return names - (p["a"] + 2 * p["b"] - 7) ** 2 - (2 * p["a"] + p["b"] - 5) ** 2

    first = bayes_search.BayesianSearch(objective, space, seed=0)
    first.probe({"a": 0, "b": 0, "names": {"first": "a", "others": ["a", 2]}})
    first.maximize(init_points=5, iterations=10)
    start = max(s for _, s in first.trials[:5])
    resumed = bayes_search.BayesianSearch(objective, space, seed=1)
    resumed.register_history(first.history(spark))
    resumed.maximize(init_points=0, iterations=30)
    best_params, best_score = resumed.best()
    assert best_score > start and best_score >= 0
    assert len(resumed.trials) == 45 == len({json.dumps(p, sort_keys=True) for p, _ in resumed.trials})


@pytest.mark.parametrize("rule", ["ucb", "ei", "poi"])
def test_every_rule_finds_a_known_optimum_over_ranges(rule):
    """The optimum lies at lr = 0.01 and depth = 5; fits with a high rate diverge."""
    space = {"lr": Range(1e-5, 1.0, log=True), "depth": Range(1.5, 9.5, integer=True)}

    def objective(p):
        assert 1e-5 <= p["lr"] <= 1.0 and p["depth"] in range(2, 10)
        return float("nan") if p["lr"] > 0.05 else -(np.log10(p["lr"]) + 2) ** 2 - (p["depth"] - 5) ** 2 / 4

    best, score = bayes_search.BayesianSearch(objective, space, seed=2, rule=rule, margin=0.01).maximize(6, 30)
    assert score > -0.05 and best["depth"] == 5


def test_a_small_space_is_exhausted():
    search = bayes_search.BayesianSearch(lambda p: p["x"], {"x": [1, 2, 4]})
    assert search.maximize(0, 10) == ({"x": 4}, 4.0) and len(search.trials) == 3


def test_many_points_are_merged_not_dropped():
    x = np.random.default_rng(0).random((5000, 2))
    points, scores = bayes_search.merged_points(x, x[:, 0])
    assert 100 < len(points) <= 1000 and np.allclose(points[:, 0], scores)
    assert len(bayes_search.merged_points(x[:900], x[:900, 0])[0]) == 900


def test_proposals_of_recorded_searches(spark, sf01, odd):
    for root in (sf01, odd):
        rows = bayes_search.bayesian_search(spark, root).toPandas()
        trials = read_table(spark, root, "trials")
        groups = {(r.search_id, r.metric): r.method for r in trials.select("search_id", "metric", "method").distinct().collect()}
        assert len(rows) == 3 * len(groups) and {tuple(k) for k in rows[["search_id", "metric"]].to_numpy()} == set(groups)
        for search_id, metric, text in rows[["search_id", "metric", "params"]].to_numpy():
            params = json.loads(text)
            assert 1e-4 <= params["lr"] <= 1 and 0 <= params["lb"] <= 1 and params["epoch"] in (10, 20, 50, 100, 200)
            assert ("hidden_units" in params) == groups[search_id, metric].startswith("fcnn")


def _curve(spark, n=400):
    x = F.rand(3) * 6 - 3
    rows = spark.range(n).select(F.col("id").alias("row_id"), F.array(x).alias("features"))
    return rows.withColumn("target", F.pow(F.col("features")[0], 2) + F.randn(4) / 10)


class PowerCurve:
    """A user's regressor: least squares on powers of the first feature."""

    def __init__(self, rows, seed, degree):
        cells = rows.select(F.col("features")[0].alias("x"), "target").toPandas()
        self.curve = np.polyfit(cells["x"], cells["target"], degree)

    def prediction(self):
        return sum((F.pow(F.col("features")[0], F.lit(i)) * float(c) for i, c in enumerate(self.curve[::-1])), F.lit(0.0))
