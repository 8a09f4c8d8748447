"""From raw 'area price' lines to a price estimate for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.polynomial import polynomial_coefficients, polynomial_table
from tablelearn.sources.published import publish
from tablelearn.sources.tables import read_table
from tablelearn.sources.text import parse_lines


def price_model_job(spark: SparkSession, root: str, degree: int = 3) -> DataFrame:
    """Fit price as a polynomial of area by least squares and estimate every line's price.

    Writes the estimates, the coefficients and the lines that do not parse, with
    a reason; a rerun replaces all three. Returns ``line_id``, ``area``,
    ``price`` and ``predicted``. Too few distinct areas for the curve are an error.
    """
    parsed = parse_lines(read_table(spark, root, "price_lines"))
    sales = parsed.filter("reason IS NULL").select("line_id", F.col("features")[0].alias("area"), F.col("label").alias("price"))
    curve = polynomial_coefficients(sales, "area", "price", degree)
    predicted = F.lit(0.0)
    for coefficient in reversed(curve):
        predicted = predicted * F.col("area") + F.lit(coefficient)
    return publish(spark, "price_model", {
        "estimates": sales.withColumn("predicted", predicted),
        "coefficients": polynomial_table(spark, curve),
        "quarantine": parsed.filter("reason IS NOT NULL").select("line_id", "line", "reason"),
    })["estimates"]
