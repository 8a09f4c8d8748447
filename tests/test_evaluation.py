import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from tablelearn.operators import evaluation as ev
from tests.oracle import assert_same

CASES = [
    (ev.metric_accuracy, ev.ACCURACY_SQL, ["method", "repeat"]),
    (ev.metric_mae, ev.MAE_SQL, ["method", "repeat"]),
    (ev.metric_mse, ev.MSE_SQL, ["method", "repeat"]),
    (ev.metric_r2, ev.R2_SQL, ["method", "repeat"]),
    (ev.metric_f1, ev.F1_SQL, ["method", "repeat"]),
    (ev.metric_correlation, ev.CORRELATION_SQL, ["method", "repeat"]),
    (ev.metric_quantile, ev.QUANTILE_SQL, ["method", "repeat"]),
    (ev.metric_cdf_loss, ev.CDF_LOSS_SQL, ["method", "repeat"]),
    (ev.metric_ber, ev.BER_SQL, ["method", "repeat"]),
    (ev.metric_auc, ev.AUC_SQL, ["method", "repeat"]),
    (ev.roc_curve_job, ev.ROC_SQL, ["method", "repeat", "threshold"]),
    (ev.best_threshold_job, ev.BEST_THRESHOLD_SQL, ["method", "repeat"]),
    (ev.metric_cdf_loss_levels, ev.CDF_LOSS_LEVELS_SQL, ["method", "repeat"]),
    (ev.valid_predictions_job, ev.VALID_PREDICTIONS_SQL, ["method", "repeat"]),
    (ev.predict_label_job, ev.PREDICT_LABEL_SQL, ["score_id"]),
    (ev.custom_metric_job, ev.SCORE_SHARE_SQL, ["method", "repeat", "cut"]),
    (ev.metrics_by_method_job, ev.METRICS_BY_METHOD_SQL, ["method", "repeat", "metric"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql(spark, sf01, job, sql, key):
    assert_same(job(spark, sf01), sql, sf01, key_cols=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key_cols=key)


def _binary(spark, pairs):
    rows = [Row(score_id=i, method="m", repeat=0, dataset="screening", label=float(y), prediction=float(s >= 0.5),
                probability=[1 - s, s]) for i, (y, s) in enumerate(pairs)]
    return spark.createDataFrame(rows)


def test_small_binary_case(spark):
    df = _binary(spark, [(0, .1), (0, .2), (1, .35), (0, .4), (1, .4), (1, .8)])
    assert ev.auc(df).collect()[0].value == pytest.approx(5 / 6)
    best = ev.best_threshold(df).collect()[0]
    assert best.threshold == pytest.approx(0.35)
    assert best.objective == pytest.approx(5 / 6)


@pytest.mark.parametrize("metric", ["acc", "ber"])
def test_equally_good_cuts_go_to_the_highest(spark, metric):
    draw = random.Random(3)
    for size in (7, 30, 90):
        pairs = [(draw.randrange(2), draw.randrange(12) / 16) for _ in range(size)] + [(0, .5), (1, .5)]
        P, N = sum(y for y, _ in pairs), sum(1 - y for y, _ in pairs)

        def value(cut):
            hits, alarms = sum(y for y, s in pairs if s >= cut), sum(1 - y for y, s in pairs if s >= cut)
            return Fraction(hits + N - alarms, P + N) if metric == "acc" else -(1 - Fraction(hits, P) + Fraction(alarms, N)) / 2

        expected = max((value(cut), cut) for cut in {s for _, s in pairs} | {math.inf})
        best = ev.best_threshold(_binary(spark, pairs), metric).collect()[0]
        assert (best.threshold, best.objective) == (expected[1], pytest.approx(abs(float(expected[0]))))


def test_a_group_with_one_class_has_no_cut(spark):
    best = ev.best_threshold(_binary(spark, [(1, .1), (1, .7)])).collect()[0]
    assert math.isnan(best.threshold) and math.isnan(best.objective)


def test_a_user_metric_replaces_the_built_in_of_its_name(spark):
    df = _binary(spark, [(0, .1), (1, .8), (1, .2)])
    ev.register_metric("acc", sign=1.0)(lambda config: [("", F.lit(0.25) + F.count("*") * 0)])
    try:
        values = {r.metric: r.value for r in ev.metrics_by_method(df).collect()}
    finally:
        del ev._REGISTRY["acc"]
    assert values["acc"] == 0.25 and values["auc"] == 1.0


def test_score_share_example(spark):
    df = _binary(spark, [(1, s) for s in (0.1, 0.3, 0.5, 0.7, 0.9)])
    got = {r.cut: r.value for r in ev.score_share_metric(df).collect()}
    assert got == pytest.approx({0.5: 0.6, 0.7: 0.4, 0.9: 0.2})


def test_mae_mse_small_case(spark):
    rows = [Row(method=m, repeat=0, dataset="curve", label=float(y), prediction=float(p), probability=None)
            for m, preds in (("a", [1, 2, 3]), ("b", [0, 1, 2])) for y, p in zip([0, 2, 1], preds)]
    df = spark.createDataFrame(rows, "method string, repeat int, dataset string, label double, prediction double, probability array<double>")
    mae = {r.method: r.value for r in ev.mae(df).collect()}
    mse = {r.method: r.value for r in ev.mse(df).collect()}
    assert mae == pytest.approx({"a": 1.0, "b": 2 / 3})
    assert mse == pytest.approx({"a": 5 / 3, "b": 2 / 3})


@pytest.mark.parametrize("batch_rows", [10_000, 16])
def test_ranks_split_across_many_partitions(spark, batch_rows):
    """Running sums agree with a brute-force count when groups span many
    partitions, and when partitions arrive in many small batches."""
    import random

    from tablelearn.operators.ranks import sums_below

    rnd = random.Random(3)
    vals = [(g, float(rnd.randint(0, 500)), rnd.randint(1, 4)) for g in range(3) for _ in range(400)]
    df = spark.createDataFrame(vals, "g int, v double, c int").groupBy("g", "v").sum("c").withColumnRenamed("sum(c)", "c")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {(r.g, r.v): (r.c_below, r.c_total) for r in sums_below(df, ["g"], "v", ["c"], rows_per_partition=37).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    totals = {}
    for g, v, c in vals:
        totals[(g, v)] = totals.get((g, v), 0) + c
    for (g, v), (below, total) in got.items():
        assert below == sum(c for (g2, v2), c in totals.items() if g2 == g and v2 < v)
        assert total == sum(c for (g2, _), c in totals.items() if g2 == g)


def test_running_sums_do_not_depend_on_reused_shuffles(spark):
    from tablelearn.operators.ranks import sums_below

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(60_000).selectExpr("'a' as g", "cast(hash(id) as double) + id / 1e9 as v", "1L as c")
        wrong = sums_below(rows, ["g"], "v", ["c"], rows_per_partition=1000).withColumn("place", F.rank().over(Window.partitionBy("g").orderBy("v")))
        assert wrong.filter("c_below != place - 1 or c_total != 60000").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
