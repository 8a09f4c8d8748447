"""Token totals by source, language and tokenizer version, kept up by signed changes.

Every batch of changes becomes signed document entries: a new or revised
document adds its count, and what the document counted before is taken away.
Totals are the sum of the committed batches' pre-aggregated deltas, so they are
never recounted. A batch counts once however often it is sent: each attempt
writes to its own folder, and the commit log names the one that counts.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.storage import folder_of_tokenizers
from tablelearn.llm.tokens import byte_bpe
from tablelearn.session import fresh_output
from tablelearn.sources.tables import read_table

_KEYS = ["source", "lang", "tokenizer_version"]
_COMMITS = "batch_id string, attempt string"
_ENTRIES = "doc_id long, source string, lang string, tokenizer_version string, docs long, tokens long, attempt string"
_DELTAS = "source string, lang string, tokenizer_version string, docs long, tokens long, attempt string"


def token_counter(ranks_path: str):
    """Column function: the number of byte-level BPE ids of a text (null: 0)."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        codec = byte_bpe(ranks_path)
        return pd.Series([len(codec.encode(text)) // 4 if text else 0 for text in texts], dtype="int64")

    return count


class TokenRollup:
    """A store of token totals below ``path``, written with one tokenizer version at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema in (("commits", _COMMITS), ("entries", _ENTRIES), ("deltas", _DELTAS)):
            columns = spark.createDataFrame([], schema)
            folder = f"{path}/{name}" + ("" if name == "commits" else "/attempt=none")
            (columns if name == "commits" else columns.drop("attempt")).write.mode("append").parquet(folder)

    def _committed(self, name: str, schema: str) -> DataFrame:
        counted = self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")
        counted = counted.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).select("attempt")
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").join(counted, "attempt", "left_semi")

    def commit(self, batch_id: str, changes: DataFrame, ranks_path: str, version: str) -> bool:
        """Apply a batch of changes; false if the batch was committed before.

        ``changes`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``op``:
        ``delete`` takes the document away, any other value sets its current
        text. Revising an unknown document inserts it and inserting a known one
        revises it; deleting an unknown one does nothing. A document sent several
        times in a batch counts once, by its largest count, and a deletion among
        its rows wins. Rows without ``doc_id`` each count as a document of their
        own, which no later change can reach. Null sources and languages are
        groups of their own; other columns are ignored.
        """
        commits = self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")
        if commits.filter(F.col("batch_id") == batch_id).count():
            return False
        gone = F.coalesce(F.col("op") == "delete", F.lit(False))
        attempt = uuid.uuid4().hex
        counted = changes.select(
            F.col("doc_id").cast("long"), F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("row"),
            gone.alias("gone"), F.struct(F.when(~gone, token_counter(ranks_path)("text")).alias("tokens"), "source", "lang").alias("now"))
        current = counted.groupBy("doc_id", "row").agg(F.max("gone").alias("gone"), F.max("now").alias("now"))
        current = current.select("doc_id", "gone", "now.*")
        plus = current.filter(~F.col("gone")).select(
            "doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), F.lit(1).cast("long").alias("docs"), "tokens")
        touched = changes.select(F.col("doc_id").cast("long")).distinct()
        before = self._committed("entries", _ENTRIES).join(touched, "doc_id", "left_semi")
        minus = before.groupBy("doc_id", *_KEYS).agg((-F.sum("docs")).alias("docs"), (-F.sum("tokens")).alias("tokens"))
        minus = minus.filter((F.col("tokenizer_version") == version) & (F.col("docs") != 0))
        plus.unionByName(minus).write.parquet(f"{self.path}/entries/attempt={attempt}")
        entries = self.spark.read.schema(_ENTRIES).parquet(f"{self.path}/entries/attempt={attempt}")
        entries.groupBy(*_KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(
            f"{self.path}/deltas/attempt={attempt}")
        self.spark.createDataFrame([(batch_id, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; emptied groups are left out."""
        summed = self._committed("deltas", _DELTAS).groupBy(*_KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return summed.filter(F.col("docs") != 0)


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """All documents committed to a new rollup as one batch: token totals by source and language."""
    rollup = TokenRollup(spark, fresh_output(spark, "token-rollup"))
    documents = read_table(spark, root, "documents").withColumn("op", F.lit("insert"))
    rollup.commit("documents", documents, f"{folder_of_tokenizers()}/byte_bpe_50k.tiktoken", "byte_bpe_50k")
    return rollup.totals()
