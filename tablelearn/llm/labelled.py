"""Labelled documents for fitting text models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.sparing_join import key_bits, maybe_in
from tablelearn.llm.storage import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of all labelled documents, stored.

    Texts that surely have no label are left out before the join, so they are not
    shuffled. Rows without a label or ``doc_id`` are left out, and of repeated
    labels the largest counts.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.filter(usable) if usable is not None else known
    known = stored(known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label")), "labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return stored(texts.filter(maybe_in(F.col("doc_id"), key_bits(known.select("doc_id")))).join(known, "doc_id"), "labelled-texts")
