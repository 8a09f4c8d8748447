"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not the
    work that led to the table.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_of_tokenizers() -> str:
    """The folder of vocabulary files that TOKENIZER_DIR names."""
    import os

    return os.environ["TOKENIZER_DIR"]
