"""Physical plans: scoring stays shuffle-free and rank work never uses one partition."""

import contextlib
import io

from pyspark.sql import functions as F

from tablelearn.operators import ensembles
from tablelearn.operators.linear_models import LinearModel, Scaling
from tablelearn.operators.ranks import sums_below
from tablelearn.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_is_one_stage_with_pushed_filters(spark, sf01):
    model = LinearModel("logistic", [0.1] * 30, 0.0, Scaling([0.0] * 30, [1.0] * 30), 0.5)
    rows = read_table(spark, sf01, "labeled_rows").filter(F.col("dataset") == "screening")
    plan = _plan(rows.select("row_id", model.probability().alias("p"), model.prediction().alias("y")))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,screening)]" in plan
    assert "ReadSchema: struct<row_id:bigint,dataset:string,features:array<double>>" in plan


def test_votes_aggregate_before_the_shuffle(spark, sf01):
    plan = _plan(ensembles.ensemble_vote(spark, sf01))
    assert "partial_count" in plan


def test_running_sums_of_a_large_group_use_many_partitions(spark):
    counts = spark.range(5000).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("v"),
                                      F.lit(1).cast("long").alias("c"))
    out = sums_below(counts, ["g"], "v", ["c"], rows_per_partition=500)
    # The sums are stored as they were computed, so their partitions show how the work was spread.
    held = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) >= 8 and max(held) <= 1500 and sum(held) == 5000
    assert out.agg(F.max("c_below")).first()[0] == 4999
