import pytest

from tablelearn.operators import profile as pr
from tests.oracle import assert_same

CASES = [
    (pr.profile_summary, pr.PROFILE_SUMMARY_SQL, ["dataset", "position"]),
    (pr.profile_moments, pr.PROFILE_MOMENTS_SQL, ["dataset", "position"]),
    (pr.profile_quantiles, pr.PROFILE_QUANTILES_SQL, ["dataset", "position"]),
    (pr.profile_fences, pr.PROFILE_FENCES_SQL, ["dataset", "position"]),
    (pr.histogram_job, pr.HISTOGRAM_SQL, ["dataset", "position", "bin"]),
    (pr.box_summary_job, pr.BOX_SUMMARY_SQL, ["dataset", "position"]),
    (pr.category_shares_job, pr.CATEGORY_SHARES_SQL, ["dataset", "site", "label"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf01, job, sql, key):
    assert_same(job(spark, sf01), sql, sf01, key_cols=key, rel=1e-6)


@pytest.mark.parametrize("job,sql,key", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_profile_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key_cols=key, rel=1e-6)


def _values(spark, xs):
    return spark.createDataFrame([("d", 0, float(x)) for x in xs], "dataset string, position int, x double")


def test_rank_rule_quartiles_and_fences(spark):
    v = _values(spark, [1, 2, 3, 4])
    q = pr.rank_quartiles(v).collect()[0]
    assert (q.q1, q.median, q.q3) == (2.0, 3.0, 4.0)
    f = pr.fences(v).collect()[0]
    assert (f.iqr, f.trimean, f.lower_fence, f.upper_fence) == (2.0, 3.0, -1.0, 7.0)


def test_histogram_counts_every_value(spark):
    xs = [0.5, 3, 3, 9.99, 10, 47, 100]
    rows = pr.histogram(_values(spark, xs), width=7).collect()
    assert sum(r["count"] for r in rows) == len(xs)
    assert sorted(r.bin for r in rows) == list(range(len(rows)))


def test_normal_qq_is_symmetric_and_ordered(spark):
    rows = sorted(pr.normal_qq(_values(spark, [5, 1, 3, 2, 4])).collect(), key=lambda r: r["rank"])
    assert [r.ordered for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].theoretical == pytest.approx(-rows[-1].theoretical)
    assert rows[2].theoretical == pytest.approx(0.0, abs=1e-9)
    assert rows[0].slope > 0


def test_normal_quantile_accuracy(spark):
    from pyspark.sql import functions as F
    from statistics import NormalDist

    ps = [1e-6, 0.001, 0.02, 0.1, 0.3, 0.5, 0.77, 0.975, 0.9999]
    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", pr.normal_quantile(F.col("p")).alias("z"))
    for r in df.collect():
        assert r.z == pytest.approx(NormalDist().inv_cdf(r.p), rel=1e-8, abs=1e-8)


def test_box_summary_interpolates(spark):
    b = pr.box_summary(_values(spark, [1, 2, 3, 4, 100])).collect()[0]
    assert (b.q1, b.median, b.q3) == (2.0, 3.0, 4.0)
    assert b.whisker_high == 4.0 and b.whisker_low == 1.0 and b.outliers == 1


def test_long_runs_of_numbers_are_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from tablelearn.operators.ranks import each_number

    runs = spark.createDataFrame([("a", 3, 2002), ("b", 5, 5), ("c", -1, 98)], "name string, lo int, hi int")
    out = each_number(runs, F.col("lo"), F.col("hi"), "number", longest=100)
    assert out.columns == ["name", "lo", "hi", "number"]
    found = out.groupBy("name").agg(F.count("*"), F.countDistinct("number"), F.min("number"), F.max("number")).collect()
    assert sorted(map(tuple, found)) == [("a", 2000, 2000, 3, 2002), ("b", 1, 1, 5, 5), ("c", 100, 100, -1, 98)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = out.filter("name = 'a'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 3 and max(r["count"] for r in per_task) <= 800


def test_normal_qq_with_one_frequent_value(spark):
    from pyspark.sql import functions as F

    values = spark.range(200_000).select(F.lit("d").alias("dataset"), F.lit(0).alias("position"), F.when(F.col("id") < 5, F.col("id")).otherwise(7).cast("double").alias("x"))
    points = pr.normal_qq(values)
    assert points.agg(F.count("*"), F.countDistinct("rank"), F.max("rank")).first()[:] == (200_000, 200_000, 200_000)
    assert [r.ordered for r in points.orderBy("rank").limit(6).collect()] == [0, 1, 2, 3, 4, 7]
