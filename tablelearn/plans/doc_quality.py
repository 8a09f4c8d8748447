"""Document quality from four text statistics with Gaussian naive Bayes.

The four statistics are cheap projections of the raw text, computed in the
scan before the join so that only four doubles per document are shuffled:

1. ``ln(1 + n_chars)``
2. share of lower-case ASCII letters, ``count([a-z]) / L``
3. share of spaces, ``count(' ') / L``
4. distinct parts over parts when the text is split at every single space,
   empty parts included, case-sensitive

with ``L = greatest(length(text), 1)``. Documents whose ``doc_id % 5 = 0`` are
held out; the rest train the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.linear_models import materialize
from tablelearn.operators.naive_bayes import gaussian_nb_fit, gaussian_nb_predict
from tablelearn.operators.sizing import broadcast_if_small
from tablelearn.sources.tables import read_table


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, features`` with the four statistics of each document's text."""
    text = F.col("text")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    parts = F.split(text, " ", -1)
    return documents.filter(text.isNotNull() & F.col("n_chars").isNotNull()).select(
        "doc_id",
        F.array(
            F.log1p(F.col("n_chars").cast("double")),
            F.length(F.regexp_replace(text, "[^a-z]", "")) / length,
            (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) / length,
            F.size(F.array_distinct(parts)) / F.size(parts),
        ).alias("features"),
    )


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the labelled documents only. While the labels are small
    enough to broadcast (counted first), documents are filtered by a broadcast
    semi-join before any text work and nothing is shuffled; otherwise the
    statistics are computed first and only they are shuffled to the join."""
    lab = labels.filter(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    small = broadcast_if_small(lab)
    if small is not lab:
        documents = documents.join(F.broadcast(lab.select("doc_id")), "doc_id", "left_semi")
    return text_statistics(documents).join(small, "doc_id")


def doc_quality_predictions(documents: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Held-out ``doc_id, label, prediction``."""
    rows = materialize(labelled_statistics(documents, labels), "doc_id", "features", "label")
    held = (F.col("doc_id") % holdout_mod) == 0
    model = gaussian_nb_fit(rows.filter(~held))
    scored = gaussian_nb_predict(rows.filter(held), model)
    return scored.select("doc_id", "label", "prediction")


def doc_quality_nb(spark: SparkSession, root: str) -> DataFrame:
    """Held-out document quality predicted from four text statistics by Gaussian naive Bayes."""
    return doc_quality_predictions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


DOC_QUALITY_SQL = """
WITH feats AS (
  SELECT d.doc_id, l.quality AS label,
         ln(1 + d.n_chars) AS f1,
         length(regexp_replace(d.text, '[^a-z]', '', 'g')) / greatest(length(d.text), 1) AS f2,
         (length(d.text) - length(replace(d.text, ' ', ''))) / greatest(length(d.text), 1) AS f3,
         len(list_distinct(string_split(d.text, ' '))) / len(string_split(d.text, ' ')) AS f4
  FROM documents d JOIN labels l ON d.doc_id = l.doc_id
  WHERE d.text IS NOT NULL AND d.n_chars IS NOT NULL AND l.quality IS NOT NULL
),
train AS (SELECT * FROM feats WHERE doc_id % 5 <> 0),
test AS (SELECT * FROM feats WHERE doc_id % 5 = 0),
vmax AS (SELECT greatest(var_pop(f1), var_pop(f2), var_pop(f3), var_pop(f4)) AS v FROM train),
cls AS (
  SELECT label, count(*)::DOUBLE / (SELECT count(*) FROM train) AS prior,
         avg(f1) AS m1, avg(f2) AS m2, avg(f3) AS m3, avg(f4) AS m4,
         var_pop(f1) + 1e-9 * (SELECT v FROM vmax) AS v1,
         var_pop(f2) + 1e-9 * (SELECT v FROM vmax) AS v2,
         var_pop(f3) + 1e-9 * (SELECT v FROM vmax) AS v3,
         var_pop(f4) + 1e-9 * (SELECT v FROM vmax) AS v4
  FROM train GROUP BY label
),
scores AS (
  SELECT t.doc_id, t.label, c.label AS cls,
         ln(c.prior)
         - pow(t.f1 - c.m1, 2) / (2 * c.v1) - 0.5 * ln(2 * pi() * c.v1)
         - pow(t.f2 - c.m2, 2) / (2 * c.v2) - 0.5 * ln(2 * pi() * c.v2)
         - pow(t.f3 - c.m3, 2) / (2 * c.v3) - 0.5 * ln(2 * pi() * c.v3)
         - pow(t.f4 - c.m4, 2) / (2 * c.v4) - 0.5 * ln(2 * pi() * c.v4) AS s
  FROM test t CROSS JOIN cls c
)
SELECT doc_id, label::INTEGER AS label, cls::INTEGER AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY s DESC, cls) AS rn FROM scores
) WHERE rn = 1
"""
