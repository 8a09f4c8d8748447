"""From raw documents to packed training sequences.

The stages filter by quality, filter by toxicity, keep one of every family of near
copies, redact personal data and pack what is left. Every stage takes (session,
documents, folder of the input tables) and returns a table; all but the last
return the columns of the documents.

Texts reach Python in batches of at most ``BATCH_ROWS`` rows. An executor runs several
Python workers at once, and each holds a batch and what it makes of it, so
batches of Spark's usual 10,000 texts would take a large part of its memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tablelearn.llm import jaccard_join, packing, personal_data, text_quality, toxicity
from tablelearn.llm.storage import folder_of_tokenizers, stored
from tablelearn.sources.tables import read_table

BATCH_ROWS = 2000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with the session's batches lowered to ``BATCH_ROWS``. They stay so, since the table is only computed later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model of trusted text does not reject."""
    return text_quality.keep_good_text(docs, read_table(spark, root, "labels"))


@in_small_batches
def keep_harmless_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5, under a model fitted to the labels."""
    return toxicity.keep_harmless(docs, toxicity.fit_toxicity(docs, read_table(spark, root, "labels")))


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the smallest ``doc_id``, of every component of near copies. Empty texts are nobody's copy."""
    return jaccard_join.one_of_each(docs)


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents with personal data in their texts replaced. Null texts stay null."""
    return personal_data.redact_documents(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of all documents. A null or empty text is an end token alone."""
    return packing.pack_documents(docs, f"{folder_of_tokenizers()}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", keep_harmless_text),
    ("near copies", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``, each stored before the next reads it."""
    docs = read_table(spark, root, "documents")
    batch_rows = spark.conf.get(_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    finally:
        spark.conf.set(_BATCH_SETTING, batch_rows)
    return docs
