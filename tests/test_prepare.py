import math

import numpy as np
import pytest

from tablelearn.operators import bayes_jobs, polynomial
from tablelearn.sources.tables import read_table
from tablelearn.sources.tables import classification_rows


def test_polynomial_matches_numpy(spark):
    rnd = np.random.default_rng(0)
    x = rnd.uniform(100, 200, 300)
    y = 0.002 * x**3 - 0.5 * x**2 + 3 * x + 7 + rnd.normal(0, 1, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = polynomial.polynomial_coefficients(df, degree=3)
    want = np.polyfit(x, y, 3)[::-1]
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_polynomial_needs_enough_distinct_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (2.0, 1.0)], "x double, y double")
    with pytest.raises(ValueError):
        polynomial.polynomial_coefficients(df, degree=3)


def test_polynomial_job_on_curve(spark, sf01):
    rows = polynomial.polynomial_fit(spark, sf01).collect()
    assert [r.power for r in rows] == [3, 2, 1, 0]


def test_nb_posterior_sums_to_one(spark, sf01):
    rows = bayes_jobs.nb_posterior(spark, sf01).collect()
    assert rows
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == int(np.argmax(r.probability))


def test_multinomial_posterior(spark, sf01):
    rows = bayes_jobs.multinomial_nb_posterior(spark, sf01).toPandas()
    probability = np.stack(rows["probability"].to_numpy())
    assert probability.shape[1] == 10 and np.allclose(probability.sum(1), 1) and (probability.argmax(1) == rows["prediction"]).all()
    examples = {r.row_id: r for r in classification_rows(spark, sf01, "glyphs").collect()}
    x = np.array([examples[i].features for i in rows["row_id"]])
    y = np.array([examples[i].label for i in rows["row_id"]])
    scores = []
    for c in range(10):
        sums = x[y == c].sum(0) + 1.0
        scores.append(np.log((y == c).mean()) + x @ np.log(sums / sums.sum()))
    scores = np.stack(scores, 1)
    expected = np.exp(scores - scores.max(1, keepdims=True))
    assert np.allclose(probability, expected / expected.sum(1, keepdims=True), atol=1e-9)


def test_filters_reach_the_scan_before_rows_are_shuffled(spark, sf01):
    plan = classification_rows(spark, sf01, "petals")._jdf.queryExecution().toString()
    assert "EqualTo(dataset,petals)" in plan and "received_at" not in plan.split("Physical Plan")[1]
