import pytest
from pyspark.sql import Row

from tablelearn.operators import ensembles as en
from tests.oracle import assert_same

CASES = [
    (en.ensemble_vote, en.ENSEMBLE_VOTE_SQL, ["dataset", "row_id"]),
    (en.ensemble_mean, en.ENSEMBLE_MEAN_SQL, ["dataset", "row_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_ensembles_match_sql(spark, sf01, job, sql, key):
    assert_same(job(spark, sf01), sql, sf01, key_cols=key, rel=1e-9)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_ensembles_match_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key_cols=key, rel=1e-9)


def _members(spark, rows):
    return spark.createDataFrame(
        [Row(dataset="d", row_id=r, prediction=p, probability=pr) for r, p, pr in rows],
        "dataset string, row_id long, prediction double, probability array<double>",
    )


def test_vote_tie_goes_to_lowest_class_and_nan_does_not_vote(spark):
    df = _members(spark, [(1, 2.0, None), (1, 1.0, None), (1, float("nan"), None), (2, 0.0, None)])
    got = {r.row_id: (r.vote, r.voters) for r in en.vote(df).collect()}
    assert got == {1: (1, 2), 2: (0, 1)}


def test_mean_skips_missing_vectors_and_nan_predictions(spark):
    df = _members(spark, [(1, 1.0, [0.2, 0.8]), (1, float("nan"), [0.4, 0.6]), (1, 0.0, None), (2, 3.0, None)])
    got = {r.row_id: r for r in en.mean_members(df).collect()}
    assert got[1].mean_prediction == pytest.approx(0.5) and got[1].members == 2
    assert got[1].mean_probability == pytest.approx([0.3, 0.7])
    assert got[2].mean_probability is None


def test_custom_rule_median(spark):
    df = _members(spark, [(1, 3.0, None), (1, 1.0, None), (1, 2.0, None), (1, 10.0, None)])
    assert en.combine(df, en.median_rule).first().value == 2.0
