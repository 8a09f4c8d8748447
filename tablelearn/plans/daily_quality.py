"""Following the quality of predictions from day to day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.runs import ema
from tablelearn.session import cut_lineage, fresh_output
from tablelearn.sources.tables import CLASSIFICATION_DATASETS, finite, read_table

SCHEMA = "dataset string, method string, day date, metric string, rows long, value double, smoothed double"
SERIES = ["dataset", "method"]


def daily_values(scored: DataFrame) -> DataFrame:
    """Per dataset, method and UTC day: ``metric`` (``acc`` for classes, else ``mae``), ``rows`` and ``value``."""
    classes = F.col("dataset").isin(*CLASSIFICATION_DATASETS)
    right = (F.col("prediction") == F.col("label")).cast("double")
    return scored.filter(finite("label") & finite("prediction")).groupBy(*SERIES, F.to_date("scored_at").alias("day")).agg(
        F.when(F.first(classes), "acc").otherwise("mae").alias("metric"), F.count("*").alias("rows"),
        F.avg(F.when(classes, right).otherwise(F.abs(F.col("prediction") - F.col("label")))).alias("value"))


def add_days(scored: DataFrame, store: str, decay: float = 0.5) -> None:
    """Add the days of ``scored`` after the last stored one, smoothed onward from the stored results.

    A stored average takes part as if it were the first value of the days that follow."""
    days = daily_values(scored)
    earlier = read_days(scored.sparkSession, store)
    if earlier is not None:
        last = earlier.agg(F.max("day")).first()[0]
        ends = earlier.groupBy(*SERIES).agg(F.max_by(F.struct("day", "smoothed"), "day").alias("end"))
        ends = ends.select(*SERIES, "end.day", F.col("end.smoothed").alias("value"))
        days = days.filter(F.col("day") > F.lit(last)).unionByName(ends, allowMissingColumns=True)
    days = cut_lineage(days.withColumn("id", F.monotonically_increasing_id()))
    readings = days.select(F.to_json(F.struct(*SERIES)).alias("key"), F.col("id").alias("reading_id"), F.col("day").cast("timestamp").alias("ts"), "value")
    smoothed = ema(readings, decay).select(F.col("reading_id").alias("id"), F.col("ema").alias("smoothed"))
    fresh = days.filter("rows IS NOT NULL").join(smoothed, "id")
    fresh.select(*SERIES, "day", "metric", "rows", "value", "smoothed").write.mode("append").parquet(store)


def read_days(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored days, None where nothing is stored yet."""
    try:
        return spark.read.schema(SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def daily_quality_job(spark: SparkSession, root: str, decay: float = 0.5) -> DataFrame:
    """Every method's daily quality on every dataset, raw and smoothed, in a new store."""
    store = fresh_output(spark, "daily_quality")
    add_days(read_table(spark, root, "scored_rows"), store, decay)
    return read_days(spark, store)


DAILY_VALUES_SQL = """
SELECT dataset, method, (scored_at AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN dataset IN ('screening', 'glyphs', 'petals') THEN 'acc' ELSE 'mae' END AS metric, count(*) AS rows,
       avg(CASE WHEN dataset IN ('screening', 'glyphs', 'petals') THEN (prediction = label)::INTEGER ELSE abs(prediction - label) END) AS value
FROM scored_rows WHERE isfinite(prediction) AND isfinite(label) GROUP BY ALL
"""
