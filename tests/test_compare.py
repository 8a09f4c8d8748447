import pytest
from pyspark.sql import Row

from tablelearn.operators import compare as cp
from tablelearn.operators.evaluation import register_metric, unregister_metric


def _values(spark, rows):
    return spark.createDataFrame(
        [Row(result_id=i, experiment="e", metric=m, method=me, repeat=r, value=float(v)) for i, (m, me, r, v) in enumerate(rows)]
    )


def test_leaderboard_small_case(spark):
    # Labels 0, 2, 1 against predictions 1, 2, 3 (a) and 0, 1, 2 (b): b wins on both errors.
    rows = [("mae", "a", 0, 1.0), ("mae", "b", 0, 2 / 3), ("mse", "a", 0, 5 / 3), ("mse", "b", 0, 2 / 3)]
    board = {(r.metric, r.method): (r.rank, r.best) for r in cp.leaderboard(_values(spark, rows)).collect()}
    assert board[("mae", "b")] == (1, True) and board[("mse", "b")] == (1, True)
    assert board[("mae", "a")] == (2, False)


def test_select_then_merge_round_trip(spark):
    rows = [("acc", "a", 0, 0.5), ("acc", "a", 1, 0.7), ("acc", "b", 0, 0.9), ("acc", "c", 0, 0.1)]
    values = _values(spark, rows)
    picked = cp.select_methods(values, ["a", "b"])
    assert picked.count() == 3
    with pytest.raises(ValueError):
        cp.select_methods(values, ["a", "nope"])
    merged = {r.method: r for r in cp.merge_results(picked.unionByName(values.filter("method = 'c'"))).collect()}
    assert merged["a"].mean == pytest.approx(0.6) and merged["a"].n == 2
    assert merged["a"].score == pytest.approx(0.6 - 0.1)


def test_results_of_the_first_two_methods_by_name(spark, sf001):
    log = spark.read.parquet(f"{sf001}/metric_log.parquet")
    names = sorted({row.method for row in log.select("method").collect()}, key=str.encode)[:2]
    picked = cp.select_results_job(spark, sf001)
    assert sorted(row.method for row in picked.collect()) == sorted(row.method for row in log.collect() if row.method in names)


def test_a_user_metric_ranks_by_its_own_sign(spark):
    values = _values(spark, [("yield", "a", 0, 1.0), ("yield", "b", 0, 2.0), ("acc", "a", 0, 1.0), ("acc", "b", 0, 2.0)])
    first = lambda: {r.metric: r.method for r in cp.leaderboard(values).filter("best").collect()}
    assert first() == {"yield": "a", "acc": "b"}
    register_metric("yield", sign=1.0)(lambda config: [])
    register_metric("acc", sign=-1.0)(lambda config: [])
    try:
        assert first() == {"yield": "b", "acc": "a"}
    finally:
        unregister_metric("yield")
        unregister_metric("acc")
