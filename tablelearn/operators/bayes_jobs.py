"""Naive Bayes jobs over the classification examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.naive_bayes import (
    categorical_nb_predict, gaussian_nb_fit, gaussian_nb_predict, multinomial_nb_fit, multinomial_nb_predict,
)
from tablelearn.session import cut_lineage
from tablelearn.sources.tables import CLASSIFICATION_CLASSES, classification_rows, finite


def gaussian_nb(spark: SparkSession, root: str, var_smoothing: float = 1e-9) -> DataFrame:
    """Priors, means and smoothed variances per dataset, class and position."""
    rows = classification_rows(spark, root)
    return gaussian_nb_fit(rows, groups=("dataset",), var_smoothing=var_smoothing)


def multinomial_nb(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Log priors and smoothed log weights of the pixel-count dataset."""
    return multinomial_nb_fit(classification_rows(spark, root, "glyphs"), alpha=alpha)


def nb_posterior(spark: SparkSession, root: str, dataset: str = "petals") -> DataFrame:
    """Posterior class probabilities of Gaussian naive Bayes fitted on the same rows."""
    rows = classification_rows(spark, root, dataset).select("row_id", "features", "label")
    model = gaussian_nb_fit(rows)
    return gaussian_nb_predict(rows, model).select("row_id", "probability", "prediction")


def multinomial_nb_posterior(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Posterior class probabilities of multinomial naive Bayes fitted on the same pixel-count rows,
    one element per class of the dataset; a class without rows gets 0."""
    rows = classification_rows(spark, root, "glyphs").select("row_id", "features", "label")
    rows = rows.filter(F.forall("features", lambda x: (x >= 0) & (x < float("inf"))))
    model = multinomial_nb_fit(rows, alpha=alpha)
    seen = sorted(r[0] for r in model.select("label").distinct().collect())
    scored = multinomial_nb_predict(rows, model)
    every = [F.col("probability")[seen.index(c)] if c in seen else F.lit(0.0) for c in range(CLASSIFICATION_CLASSES["glyphs"])]
    return scored.select("row_id", F.array(*every).alias("probability"), "prediction")


def categorical_nb_job(spark: SparkSession, root: str) -> DataFrame:
    """Classify a fifth of the glyph rows with every pixel count as a category of its own."""
    rows = cut_lineage(classification_rows(spark, root, "glyphs").filter(F.forall("features", finite)))
    held_out = F.col("row_id") % 5 == 0
    scored = categorical_nb_predict(rows.filter(~held_out), rows.filter(held_out), CLASSIFICATION_CLASSES["glyphs"])
    return scored.select("row_id", "label", "probability", "prediction")


_CLEAN = "NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR NOT (isfinite(x) OR x = 'inf'::DOUBLE OR x = '-inf'::DOUBLE)))"
_ROWS = f"""
r AS (SELECT * FROM (SELECT DISTINCT ON (row_id) * FROM labeled_rows)
      WHERE features IS NOT NULL AND {_CLEAN} AND label IS NOT NULL AND label >= 0
        AND ((dataset = 'screening' AND len(features) = 30 AND label < 2)
          OR (dataset = 'glyphs' AND len(features) = 64 AND label < 10)
          OR (dataset = 'petals' AND len(features) = 4 AND label < 3))),
e AS (SELECT row_id, dataset, label, unnest(features) AS x, unnest(range(len(features)))::INTEGER AS position FROM r)"""

GAUSSIAN_NB_SQL = "WITH " + _ROWS + """,
n AS (SELECT dataset, count(*) AS n FROM r GROUP BY dataset),
vm AS (SELECT dataset, max(v) AS vmax FROM (SELECT dataset, position, var_pop(x) AS v FROM e GROUP BY ALL) GROUP BY dataset),
c AS (SELECT dataset, label, position, count(*) AS nc, avg(x) AS mean, var_pop(x) AS var FROM e GROUP BY ALL)
SELECT dataset, label, position, nc::DOUBLE / n AS prior, mean, var + 1e-9 * vmax AS variance
FROM c JOIN n USING (dataset) JOIN vm USING (dataset)
"""

MULTINOMIAL_NB_SQL = "WITH " + _ROWS + """,
g AS (SELECT * FROM e WHERE dataset = 'glyphs'),
n AS (SELECT count(*) AS n FROM r WHERE dataset = 'glyphs'),
k AS (SELECT label, count(*) AS nc FROM r WHERE dataset = 'glyphs' GROUP BY label),
s AS (SELECT label, position, sum(x) + 1.0 AS sm FROM g GROUP BY ALL)
SELECT s.label, s.position, ln(k.nc::DOUBLE / n.n) AS log_prior,
       ln(sm / sum(sm) OVER (PARTITION BY s.label)) AS weight
FROM s JOIN k USING (label), n
"""
