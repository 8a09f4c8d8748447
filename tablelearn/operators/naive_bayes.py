"""Naive Bayes models fitted by one distributed aggregation.

Gaussian: per class a prior ``n_c / n`` and per position the mean and the
population variance, each variance widened by ``var_smoothing`` times the
largest position variance over all rows of the group.

Multinomial: an unsmoothed log prior ``ln(n_c / n)`` and smoothed log weights
``ln((N_cj + alpha) / sum_j (N_cj + alpha))`` with ``N_cj`` the sum of
position ``j`` over the class's rows; zero sums are kept.

Both fits explode the feature arrays inside the scan and aggregate partially
before the shuffle, so only ``groups x classes x positions`` partial rows move.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.arrays import argmax_first, array_sum, softmax
from tablelearn.operators.sizing import broadcast_if_small
from tablelearn.session import cut_lineage

_GROUP = "__group"


def _with_groups(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def gaussian_nb_fit(df: DataFrame, features: str = "features", label: str = "label",
                    groups: Sequence[str] = (), var_smoothing: float = 1e-9) -> DataFrame:
    """Fit Gaussian naive Bayes per group.

    Returns ``groups..., label, position, prior, mean, variance``.
    """
    df, g = _with_groups(df, groups)
    cells = (
        df.select(*g, F.col(label).alias("label"), F.posexplode(features).alias("position", "x"))
        .groupBy(*g, "label", "position")
        .agg(F.count("x").alias("n_c"), F.avg("x").alias("mean"), F.var_pop("x").alias("var_c"))
    )
    by_pos = Window.partitionBy(*g, "position")
    # Overall variance of a position from the class moments (law of total variance).
    cells = (
        cells.withColumn("n", F.sum("n_c").over(by_pos))
        .withColumn("ex2", F.sum(F.col("n_c") * (F.col("var_c") + F.col("mean") * F.col("mean"))).over(by_pos) / F.col("n"))
        .withColumn("ex", F.sum(F.col("n_c") * F.col("mean")).over(by_pos) / F.col("n"))
        .withColumn("var_all", F.greatest(F.col("ex2") - F.col("ex") * F.col("ex"), F.lit(0.0)))
        .withColumn("v_max", F.max("var_all").over(Window.partitionBy(*g)))
    )
    out = cells.select(
        *g, F.col("label").cast("int").alias("label"), F.col("position").cast("int").alias("position"),
        (F.col("n_c") / F.col("n")).alias("prior"), "mean",
        (F.col("var_c") + F.lit(var_smoothing) * F.col("v_max")).alias("variance"),
    )
    return out.drop(_GROUP) if not groups else out


def multinomial_nb_fit(df: DataFrame, features: str = "features", label: str = "label",
                       groups: Sequence[str] = (), alpha: float = 1.0) -> DataFrame:
    """Fit multinomial naive Bayes per group.

    Returns ``groups..., label, position, log_prior, weight``.
    """
    df, g = _with_groups(df, groups)
    class_n = df.groupBy(*g, F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_c"))
    sums = (
        df.select(*g, F.col(label).alias("label"), F.posexplode(features).alias("position", "x"))
        .groupBy(*g, "label", "position")
        .agg(F.sum("x").alias("n_cj"))
    )
    by_class = Window.partitionBy(*g, "label")
    out = (
        sums.join(class_n, [*g, "label"])
        .withColumn("n", F.sum("n_c").over(Window.partitionBy(*g, "position")))
        .withColumn("smoothed", F.col("n_cj") + F.lit(alpha))
        .select(
            *g, F.col("label").cast("int").alias("label"), F.col("position").cast("int").alias("position"),
            F.log(F.col("n_c") / F.col("n")).alias("log_prior"),
            F.log(F.col("smoothed") / F.sum("smoothed").over(by_class)).alias("weight"),
        )
    )
    return out.drop(_GROUP) if not groups else out


def _class_table(params: DataFrame, g: list[str], value_cols: Sequence[str], prior_expr: Column) -> DataFrame:
    """One row per group holding its classes, sorted by label, each with per-position arrays."""
    per_class = params.groupBy(*g, "label").agg(
        F.first(prior_expr).alias("log_prior"),
        F.sort_array(F.collect_list(F.struct("position", *value_cols))).alias("cells"),
    )
    per_class = per_class.select(
        *g, "label", "log_prior", *[F.col("cells")[c].alias(c) for c in value_cols]
    )
    return per_class.groupBy(*g).agg(
        F.sort_array(F.collect_list(F.struct("label", "log_prior", *value_cols))).alias("classes")
    )


def _score_columns(scored: DataFrame, g: list[str], score_of) -> DataFrame:
    scores = F.transform("classes", score_of)
    labels = F.transform("classes", lambda c: c["label"])
    return (
        scored.withColumn("__scores", scores)
        .withColumn("probability", softmax("__scores"))
        .withColumn("prediction", F.element_at(labels, argmax_first("__scores") + 1).cast("int"))
        .drop("__scores", "classes")
    )


def gaussian_nb_predict(df: DataFrame, params: DataFrame, features: str = "features",
                        groups: Sequence[str] = ()) -> DataFrame:
    """Append ``probability`` (softmax of the class log joint) and ``prediction``
    (the most probable class, the lowest label on a tie)."""
    df, g = _with_groups(df, groups)
    params, _ = _with_groups(params, groups)
    model = _class_table(params, g, ["mean", "variance"], F.log("prior"))
    joined = df.join(broadcast_if_small(model), g)
    two_pi = 2.0 * math.pi

    def score(c: Column) -> Column:
        terms = F.zip_with(
            F.zip_with(F.col(features), c["mean"], lambda x, m: x - m), c["variance"],
            lambda d, v: -(d * d) / (F.lit(2.0) * v) - F.lit(0.5) * F.log(F.lit(two_pi) * v),
        )
        return c["log_prior"] + array_sum(terms)

    out = _score_columns(joined, g, score)
    return out.drop(_GROUP) if not groups else out


def multinomial_nb_predict(df: DataFrame, params: DataFrame, features: str = "features",
                           groups: Sequence[str] = ()) -> DataFrame:
    """Append ``probability`` and ``prediction`` from log prior plus ``x · w``."""
    df, g = _with_groups(df, groups)
    params, _ = _with_groups(params, groups)
    model = _class_table(params, g, ["weight"], F.col("log_prior"))
    joined = df.join(broadcast_if_small(model), g)

    def score(c: Column) -> Column:
        return c["log_prior"] + array_sum(F.zip_with(F.col(features), c["weight"], lambda x, w: x * w))

    out = _score_columns(joined, g, score)
    return out.drop(_GROUP) if not groups else out


def categorical_nb_predict(train: DataFrame, test: DataFrame, classes: int) -> DataFrame:
    """Naive Bayes on categorical features: ``test`` rows with ``probability`` and ``prediction``.

    Every value that a position has in ``train`` is one 0/1 indicator, and the
    indicators' counts are smoothed by one, as in multinomial naive Bayes.
    Values that ``train`` lacks say nothing. Rows have a unique ``row_id``.
    """
    found = train.groupBy("label").count().collect()
    rows = {row["label"]: row["count"] for row in found}
    cells = train.select("label", F.posexplode("features").alias("position", "category"))
    counts = [F.count(F.when(F.col("label") == c, 1)).alias(f"n_{c}") for c in range(classes)]
    indicators = cut_lineage(cells.groupBy("position", "category").agg(*counts))
    sizes = indicators.agg(F.count("*"), *[F.sum(f"n_{c}") for c in range(classes)]).first()
    weights = [F.log((F.col(f"n_{c}") + 1) / F.lit(float(sizes[c + 1] + sizes[0]))).alias(f"w_{c}") for c in range(classes)]
    table = broadcast_if_small(indicators.select("position", "category", *weights))
    # The cells of a row stand together, so they are summed up before the shuffle.
    sums = test.select("row_id", F.posexplode("features").alias("position", "category")).join(table, ["position", "category"], "left")
    sums = sums.groupBy("row_id").agg(*[F.coalesce(F.sum(f"w_{c}"), F.lit(0.0)).alias(f"w_{c}") for c in range(classes)])
    total = sum(rows.values())
    scores = [F.col(f"w_{c}") + math.log(rows[c] / total) if rows.get(c) else F.lit(-math.inf) for c in range(classes)]
    scored = test.join(sums.select("row_id", F.array(*scores).alias("__scores")), "row_id")
    return scored.withColumns({"probability": softmax("__scores"), "prediction": argmax_first("__scores")}).drop("__scores")
