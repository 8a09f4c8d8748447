"""Combining the predictions of many fitted models per example.

Members are rows of a scored table: one row per (method, repeat, example).
Votes are counted with a partial aggregation per (example, class) before the
example-level reduction, so a model with many members or an example scored
many times never gathers its rows in one place. Probability vectors are
averaged elementwise with one sum per position, unrolled up to the widest
vector of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.sources.tables import CLASSIFICATION_DATASETS, read_table

KEYS = ("dataset", "row_id")


def vote(scored: DataFrame, keys: Sequence[str] = KEYS, prediction: str = "prediction") -> DataFrame:
    """Majority vote per example: the most frequent class, the lowest on a tie;
    ``voters`` counts every member row. NaN and null predictions do not vote."""
    k = list(keys)
    p = F.col(prediction)
    members = scored.filter(p.isNotNull() & ~F.isnan(p))
    counts = members.groupBy(*k, p.cast("int").alias("cls")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*k).agg(
        F.max(F.struct(F.col("n"), (-F.col("cls")).alias("neg"))).alias("b"), F.sum("n").alias("voters"))
    return best.select(*k, (-F.col("b.neg")).cast("int").alias("vote"), F.col("voters").cast("long"))


def probability_width(scored: DataFrame, probability: str = "probability") -> int:
    return int(scored.agg(F.max(F.size(probability))).first()[0] or 0)


def mean_members(scored: DataFrame, keys: Sequence[str] = KEYS, width: int | None = None) -> DataFrame:
    """Per example: mean of the non-NaN predictions (null when none), elementwise mean
    of the non-null probability vectors (null when none), and the members used."""
    k = list(keys)
    w = probability_width(scored) if width is None else width
    p = F.col("prediction")
    ok = p.isNotNull() & ~F.isnan(p)
    prob = F.col("probability")
    sums = [F.sum(F.try_element_at(prob, F.lit(i + 1))).alias(f"__s{i}") for i in range(w)]
    agg = scored.groupBy(*k).agg(
        F.avg(F.when(ok, p)).alias("mean_prediction"),
        F.count(F.when(ok, F.lit(1))).alias("members"),
        F.count(prob).alias("__np"),
        F.max(F.size(prob)).alias("__w"),
        *sums,
    )
    mean_vec = F.slice(F.array(*[F.col(f"__s{i}") / F.col("__np") for i in range(w)]), 1, F.col("__w")) if w else \
        F.lit(None).cast("array<double>")
    return agg.select(
        *k, "mean_prediction",
        F.when(F.col("__np") > 0, mean_vec).cast("array<double>").alias("mean_probability"),
        F.col("members").cast("long"),
    )


def combine(scored: DataFrame, rule: Callable[[Column, Column], Column], keys: Sequence[str] = KEYS) -> DataFrame:
    """A user rule over each example's member arrays: ``rule(values, probabilities)``
    gets the array of member predictions and the array of member probability
    vectors and returns the combined value. Members per example are bounded by
    the number of fitted models, not by the data."""
    k = list(keys)
    p = F.col("prediction")
    members = scored.filter(p.isNotNull() & ~F.isnan(p)).groupBy(*k).agg(
        F.collect_list(p).alias("values"), F.collect_list("probability").alias("probabilities"))
    return members.select(*k, rule(F.col("values"), F.col("probabilities")).alias("value"))


def median_rule(values: Column, probabilities: Column) -> Column:
    """The lower median of the member predictions."""
    s = F.array_sort(values)
    return F.element_at(s, ((F.size(s) + 1) / 2).cast("int"))


def classification_members(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("dataset").isin(*CLASSIFICATION_DATASETS))


# ---------------------------------------------------------------- jobs

def _scored(spark, root):
    return read_table(spark, root, "scored_rows")


def ensemble_vote(spark, root):
    """Majority vote of all members' class predictions per classification example."""
    return vote(classification_members(_scored(spark, root)))


def ensemble_mean(spark, root):
    """Mean prediction and mean probability vector of all members per example."""
    return mean_members(_scored(spark, root))


def custom_ensemble(spark, root):
    """A user rule (here the lower median of the member predictions) per example."""
    return combine(_scored(spark, root), median_rule)


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

# NaN is tested with isfinite because DuckDB folds isnan() away from Parquet statistics.
_NUMBER = "(isfinite(prediction) OR prediction = 'inf'::DOUBLE OR prediction = '-inf'::DOUBLE)"

ENSEMBLE_VOTE_SQL = f"""
WITH c AS (
  SELECT dataset, row_id, TRY_CAST(prediction AS INTEGER) AS cls, count(*) AS n
  FROM scored_rows
  WHERE dataset IN ('screening', 'glyphs', 'petals') AND {_NUMBER}
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, row_id ORDER BY n DESC, cls) AS rn,
             sum(n) OVER (PARTITION BY dataset, row_id) AS voters FROM c)
SELECT dataset, row_id, cls AS vote, CAST(voters AS BIGINT) AS voters FROM r WHERE rn = 1
"""

ENSEMBLE_MEAN_SQL = f"""
WITH base AS (
  SELECT dataset, row_id,
         avg(prediction) FILTER (WHERE {_NUMBER}) AS mean_prediction,
         count(*) FILTER (WHERE {_NUMBER}) AS members,
         count(probability) AS np
  FROM scored_rows GROUP BY ALL),
cells AS (
  SELECT dataset, row_id, generate_subscripts(probability, 1) AS pos, unnest(probability) AS v
  FROM scored_rows WHERE probability IS NOT NULL),
sums AS (SELECT dataset, row_id, pos, sum(v) AS s FROM cells GROUP BY ALL),
vec AS (SELECT s.dataset, s.row_id, list(s.s / b.np ORDER BY s.pos) AS mean_probability
        FROM sums s JOIN base b USING (dataset, row_id) GROUP BY ALL)
SELECT b.dataset, b.row_id, b.mean_prediction, v.mean_probability, CAST(b.members AS BIGINT) AS members
FROM base b LEFT JOIN vec v USING (dataset, row_id)
"""
