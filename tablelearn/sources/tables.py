"""Loading the input tables and selecting clean training rows.

Every table is one Parquet dataset below a root folder, named after the table.
Rows that share a key in ``labeled_rows``, ``target_rows``, ``scalar_log`` and
``readings`` are exact copies, so deduplicating on the key alone is exact, and
filters and column selection come first: only what is needed is shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Feature width and class count of each classification dataset.
CLASSIFICATION_WIDTH = {"screening": 30, "glyphs": 64, "petals": 4}
CLASSIFICATION_CLASSES = {"screening": 2, "glyphs": 10, "petals": 3}
# Feature width of each regression dataset.
REGRESSION_WIDTH = {"housing": 8, "curve": 1, "cubic": 1}

CLASSIFICATION_DATASETS = tuple(CLASSIFICATION_WIDTH)
REGRESSION_DATASETS = tuple(REGRESSION_WIDTH)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream: new Parquet files under the table's path
    arrive as micro-batches. A table stored as one file is matched by a
    pattern, since a file stream watches a folder."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    pattern = path if os.path.isdir(path) else f"{root.rstrip('/')}/{name}.parq[u]et"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(pattern)


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per key; valid where rows sharing a key are copies."""
    return df.dropDuplicates([key])


def clean_array(col: Column | str, width: int | None = None) -> Column:
    """True for a non-null array without null or NaN elements (of ``width`` if given)."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.isNotNull() & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))
    if width is not None:
        ok = ok & (F.size(c) == F.lit(width))
    return ok


def width_of(dataset: Column, widths: dict[str, int]) -> Column:
    expr = None
    for name, w in widths.items():
        expr = F.when(dataset == name, F.lit(w)) if expr is None else expr.when(dataset == name, F.lit(w))
    return expr


def finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def classification_rows(spark: SparkSession, root: str, dataset: str | None = None,
                        labeled: bool = True) -> DataFrame:
    """Distinct, well-formed classification rows: full-width clean features and,
    when ``labeled``, a label inside the dataset's class range."""
    df = read_table(spark, root, "labeled_rows").select("row_id", "dataset", "features", "label")
    if dataset is not None:
        df = df.filter(F.col("dataset") == dataset)
    else:
        df = df.filter(F.col("dataset").isin(*CLASSIFICATION_DATASETS))
    df = df.filter(clean_array("features") & (F.size("features") == width_of(F.col("dataset"), CLASSIFICATION_WIDTH)))
    if labeled:
        k = width_of(F.col("dataset"), CLASSIFICATION_CLASSES)
        df = df.filter(F.col("label").isNotNull() & (F.col("label") >= 0) & (F.col("label") < k))
    return dedupe(df, "row_id")


def regression_rows(spark: SparkSession, root: str, dataset: str, with_target: bool = True) -> DataFrame:
    """Distinct, well-formed regression rows of one dataset."""
    df = read_table(spark, root, "target_rows").filter(F.col("dataset") == dataset)
    df = df.select("row_id", "dataset", "features", "target", "targets")
    df = df.filter(clean_array("features", REGRESSION_WIDTH.get(dataset)))
    if with_target:
        df = df.filter(finite("target"))
    return dedupe(df, "row_id")
