"""Reviews of stored predictions: where methods are weak, and which labels they doubt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.compare import method_scores
from tablelearn.operators.evaluation import (
    accuracy_agg, classification_scores, evaluate_registered, register_metric, registered_metric, valid_prediction,
)
from tablelearn.sources.tables import finite, read_table

# Scores closer than this many decimals are ties.
TIE_DECIMALS = 9


def ranked(scores: DataFrame, *groups: str) -> DataFrame:
    """Add ``rank`` within the groups, highest score first and ties by method name."""
    order = Window.partitionBy(*groups).orderBy(F.round("score", TIE_DECIMALS).desc(), "method")
    return scores.withColumn("rank", F.row_number().over(order))


def _examples(labeled: DataFrame, *columns: str) -> DataFrame:
    """The examples behind the predictions, one row each; their copies agree in all columns."""
    return labeled.select("row_id", *columns).dropDuplicates(["row_id"])


def site_leaderboard(scored: DataFrame, labeled: DataFrame) -> DataFrame:
    """Methods ranked by accuracy at every site: ``dataset``, ``site``, ``method``,
    ``rows`` (predictions counted), ``mean``, ``std``, ``score`` and ``rank``.

    Every repeat weighs the same, however many rows it scored. Predictions
    without an example or with an unknown site are left out.
    """
    sites = _examples(labeled, "site").filter("site IS NOT NULL")
    rows = classification_scores(scored).filter(valid_prediction()).select("row_id", "dataset", "method", "repeat", "label", "prediction")
    repeats = rows.join(sites, "row_id").groupBy("dataset", "site", "method", "repeat").agg(
        F.count("*").alias("rows"), accuracy_agg().alias("value"))
    scores = repeats.groupBy("dataset", "site", "method").agg(
        F.sum("rows").alias("rows"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return ranked(scores.withColumn("score", F.col("mean") - F.col("std")), "dataset", "site")


def suspect_labels(scored: DataFrame, labeled: DataFrame) -> DataFrame:
    """Examples whose label most methods contradict, with the class they suggest.

    A method votes once per example, with its most frequent prediction. The rows
    are shuffled once, by example; all counting happens behind that shuffle.
    """
    rows = classification_scores(scored).filter(valid_prediction()).select("row_id", "method", "prediction").repartition("row_id")
    uses = rows.groupBy("row_id", "method", "prediction").count()
    most = F.max_by("prediction", F.struct(F.col("count"), -F.col("prediction")))
    votes = uses.groupBy("row_id", "method").agg(most.alias("suggested")).groupBy("row_id", "suggested").agg(F.count("*").alias("votes"))
    leading = votes.groupBy("row_id").agg(F.max_by("suggested", "votes").cast("int").alias("suggested"),
                                          F.max("votes").alias("votes"), F.sum("votes").alias("voters"))
    examples = _examples(labeled.filter("label IS NOT NULL"), "dataset", "site", "label")
    doubted = leading.filter("2 * votes > voters").join(examples, "row_id").filter("label != suggested")
    return doubted.select("row_id", "dataset", "site", "label", "suggested", "voters", (F.col("votes") / F.col("voters")).alias("share"))


def metric_leaderboard(scored: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Screening methods ranked on accuracy and on ``metrics`` that users registered,
    each with its own sign. Registered metrics see only rows with two finite probabilities."""
    rows = scored.filter((F.col("dataset") == "screening") & F.col("label").isin(0, 1) & valid_prediction())
    values = rows.groupBy("method", "repeat").agg(accuracy_agg().alias("value")).withColumn("metric", F.lit("acc"))
    sure = rows.filter((F.size("probability") == 2) & F.forall("probability", finite))
    for name in metrics:
        own = evaluate_registered(sure, name).select("method", "repeat", F.col("value").cast("double").alias("value"), F.lit(name).alias("metric"))
        values = values.unionByName(own)
    scores = method_scores(values.filter("value IS NOT NULL"), ("metric", "method")).withColumnRenamed("n", "repeats")
    return ranked(scores, "metric").select("metric", "method", "repeats", "mean", "std", "score", "rank")


# ---------------------------------------------------------------- jobs


def site_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Classification methods ranked at every collection site, to show where one is weak."""
    return site_leaderboard(read_table(spark, root, "scored_rows"), read_table(spark, root, "labeled_rows"))


def suspect_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Examples whose label most methods contradict, to be checked by hand."""
    return suspect_labels(read_table(spark, root, "scored_rows"), read_table(spark, root, "labeled_rows"))


def _large_is_good(config: dict) -> list[tuple[object, Column]]:
    return [("", F.avg((F.col("probability")[1] >= config["cut"]).cast("double")))]


def _brier(config: dict) -> list[tuple[object, Column]]:
    error = F.col("probability")[1] - F.col("label")
    return [("", F.avg(error * error))]


def user_metric_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Screening methods ranked by accuracy and by two metrics registered here the way a user would."""
    if not registered_metric("large_is_good"):
        register_metric("large_is_good", sign=1.0, requires_prob=True, cut=0.5)(_large_is_good)
    if not registered_metric("brier"):
        register_metric("brier", sign=-1.0, requires_prob=True)(_brier)
    return metric_leaderboard(read_table(spark, root, "scored_rows"), ["large_is_good", "brier"])


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_VALID = """
valid AS (SELECT * FROM scored_rows WHERE dataset IN ('screening', 'glyphs', 'petals') AND prediction::VARCHAR <> 'nan')"""
_RANK = "row_number() OVER (PARTITION BY {} ORDER BY round(score, 9) DESC, method COLLATE \"C\")::INTEGER AS rank"

SITE_LEADERBOARD_SQL = f"""
WITH {_VALID},
examples AS (SELECT DISTINCT row_id, site FROM labeled_rows WHERE site IS NOT NULL),
repeats AS (SELECT v.dataset, site, method, repeat, count(*) AS n, avg((prediction = label)::INTEGER) AS value
            FROM valid v JOIN examples USING (row_id) GROUP BY ALL),
scores AS (SELECT dataset, site, method, sum(n)::BIGINT AS rows, avg(value) AS mean, stddev_pop(value) AS std,
                  avg(value) - stddev_pop(value) AS score FROM repeats GROUP BY ALL)
SELECT *, {_RANK.format('dataset, site')} FROM scores
"""

SUSPECT_LABELS_SQL = f"""
WITH {_VALID},
uses AS (SELECT row_id, method, prediction, count(*) AS n FROM valid GROUP BY ALL),
votes AS (SELECT DISTINCT ON (row_id, method) row_id, prediction FROM uses ORDER BY row_id, method, n DESC, prediction),
counted AS (SELECT row_id, prediction::INTEGER AS suggested, count(*) AS n, sum(count(*)) OVER (PARTITION BY row_id)::BIGINT AS voters
            FROM votes GROUP BY row_id, prediction),
examples AS (SELECT DISTINCT row_id, dataset, site, label FROM labeled_rows)
SELECT row_id, dataset, site, label, suggested, voters, n / voters AS share
FROM counted JOIN examples USING (row_id) WHERE n > voters / 2 AND label <> suggested
"""

USER_METRIC_LEADERBOARD_SQL = f"""
WITH {_VALID},
screening AS (SELECT * FROM valid WHERE dataset = 'screening' AND label IN (0, 1)),
sure AS (SELECT *, probability[2] AS p FROM screening WHERE len(probability) = 2 AND isfinite(probability[1]) AND isfinite(probability[2])),
measured AS (
    SELECT 'acc' AS metric, 1 AS sign, method, repeat, avg((prediction = label)::INTEGER) AS value FROM screening GROUP BY method, repeat
    UNION ALL SELECT 'large_is_good', 1, method, repeat, avg((p >= 0.5)::INTEGER) FROM sure GROUP BY method, repeat
    UNION ALL SELECT 'brier', -1, method, repeat, avg((p - label) * (p - label)) FROM sure GROUP BY method, repeat),
scores AS (SELECT metric, method, count(*) AS repeats, avg(value) AS mean, stddev_pop(value) AS std,
                  any_value(sign) * avg(value) - stddev_pop(value) AS score FROM measured GROUP BY metric, method)
SELECT *, {_RANK.format('metric')} FROM scores
"""
