"""Least-squares polynomial of one feature.

One aggregation computes the power sums of the centred and scaled feature,
``t = (x - c) / s``, up to ``2 * degree``; the small normal system is solved on
the driver and the coefficients are mapped back to powers of the raw ``x``.
Centring keeps the system well conditioned where raw power sums would not be.
"""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources.tables import regression_rows


def polynomial_coefficients(rows: DataFrame, x: str = "x", y: str = "y", degree: int = 3) -> list[float]:
    """Coefficients ``c_0..c_degree`` of ``sum_k c_k x^k`` minimizing squared error."""
    if degree < 0:
        raise ValueError("degree must be non-negative")
    first = rows.agg(F.count(x).alias("n"), F.avg(x).alias("c"), F.stddev_pop(x).alias("s")).collect()[0]
    if not first.n:
        raise ValueError("no rows to fit")
    c = float(first.c)
    s = float(first.s) if first.s else 1.0
    t = (F.col(x) - F.lit(c)) / F.lit(s)
    sums = rows.agg(
        *[F.sum(F.pow(t, F.lit(k))).alias(f"t{k}") for k in range(2 * degree + 1)],
        *[F.sum(F.col(y) * F.pow(t, F.lit(k))).alias(f"ty{k}") for k in range(degree + 1)],
    ).collect()[0]
    gram = np.array([[sums[f"t{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
    rhs = np.array([sums[f"ty{k}"] for k in range(degree + 1)], dtype=float)
    if np.linalg.matrix_rank(gram) < degree + 1:
        raise ValueError(f"fewer than {degree + 1} distinct feature values: the polynomial is undefined")
    a = np.linalg.solve(gram, rhs)
    # sum_k a_k ((x - c)/s)^k expanded into powers of x.
    coef = np.zeros(degree + 1)
    for k, ak in enumerate(a):
        for j in range(k + 1):
            coef[j] += ak * comb(k, j) * (-c) ** (k - j) / s**k
    return [float(v) for v in coef]


def polynomial_table(spark: SparkSession, coefficients: list[float]) -> DataFrame:
    degree = len(coefficients) - 1
    rows = [(degree - i, coefficients[degree - i]) for i in range(degree + 1)]
    return spark.createDataFrame(rows, "power int, coefficient double")


def polynomial_fit(spark: SparkSession, root: str, degree: int = 3) -> DataFrame:
    """Coefficients of the curve dataset's target on its one feature, highest power first."""
    rows = regression_rows(spark, root, "curve").select(F.col("features")[0].alias("x"), F.col("target").alias("y"))
    return polynomial_table(spark, polynomial_coefficients(rows, "x", "y", degree))
