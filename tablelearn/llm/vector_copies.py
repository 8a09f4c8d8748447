"""Near copies among embedding vectors by random-hyperplane hashing.

A table of the index cuts the space with random planes and hashes a vector to
the signs of its products with their normals. Vectors that point almost the same
way share a bucket in at least one of several tables; every pair in a bucket is
then checked by its exact cosine. Buckets are cut into tiles of bounded size, so
a bucket that holds most of the table is spread over many tasks, and a task
returns sums and a spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.storage import stored
from tablelearn.llm.vectors import unit_rows
from tablelearn.sources.tables import read_table

_TILE_ROWS = 1024  # half of what a task compares at once
_SMALL_BUCKET = 8  # the number of planes grows until buckets hold about this many vectors
_MISSED = 1e-5  # chance that a pair just at the threshold shares no bucket


def tables_needed(rows: int, cosine: float) -> tuple[int, int]:
    """(planes of a table, tables) for ``rows`` vectors of one label."""
    planes = max(8, min(48, math.ceil(math.log2(max(1, rows) / _SMALL_BUCKET))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(_MISSED) / math.log(1 - together))


def _signs(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Bucket numbers, one column per table; the same planes in every process."""
    width = vectors.shape[1]
    normals = np.random.default_rng(width).standard_normal((width, planes * tables))
    bits = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return bits @ (np.int64(1) << np.arange(planes, dtype=np.int64))


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row the first row it is connected to, itself included."""
    first = np.arange(len(linked))
    while True:
        best = np.where(linked, first[None, :], len(first)).min(axis=1)
        best = np.minimum(best, first)
        best = best[best]
        if (best == first).all():
            return first
        first = best


def _tile_links(table: int, nodes: np.ndarray, copies: np.ndarray, chunks: np.ndarray, vectors: np.ndarray,
                planes: int, tables: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row that no earlier table and no other tile counts, and each row's root in this tile."""
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if not linked.any():
        return np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    roots = _forest(linked)
    if chunks[0] != chunks[-1]:  # pairs within one chunk belong to that chunk's own tile
        linked &= chunks[:, None] != chunks[None, :]
    buckets = _signs(vectors, planes, tables)
    for earlier in range(table):
        linked &= buckets[:, earlier, None] != buckets[None, :, earlier]
    return linked @ copies, roots


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows (``vec_id``, ``embedding``, ``label``) are compared only where labels are
    equal and not null; vectors of different lengths never link. ``n_links``
    counts the other rows whose cosine is ``cosine`` or more,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept``
    marks the rows whose own id that is. Null, zero and non-finite vectors link
    with nothing. Repeated rows are copies of each other; rows without
    ``vec_id`` take part. Other columns are ignored. Pairs at the threshold
    are found with a probability above 0.9999, closer ones almost surely.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("node", F.when(F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    nodes = rows.filter("node is not null").groupBy("node", "label").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    nodes = stored(nodes, "vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = tables_needed(largest, cosine)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, units = unit_rows(batch.column(1))
            widths = np.array([len(x) for x in units])
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                signs = _signs(np.stack([units[i] for i in at]), planes, tables)
                chosen = batch.column(0).take(pa.array(good[at]))
                yield pa.RecordBatch.from_arrays(
                    [chosen, pa.array(np.full(len(at), width)), pa.array(list(signs), pa.list_(pa.int64()))], ["node", "width", "signs"])

    hashed = nodes.select("node", "embedding").mapInArrow(hash_rows, "node long, width long, signs array<long>")
    labels = nodes.select("node", "label")
    placed = hashed.join(labels, "node").select("node", "label", "width", F.posexplode("signs").alias("table", "bucket"))
    placed = stored(placed.select("node", "table", F.xxhash64("label", "width", "table", "bucket").alias("bucket")), "buckets")
    sizes = placed.groupBy("bucket").count().filter("count > 1")
    # A tile compares two chunks of a bucket, or one with itself.
    tiled = placed.join(sizes, "bucket").withColumn("chunks", F.ceil(F.col("count") / _TILE_ROWS).cast("int"))
    tiled = tiled.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    tile = F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other"))
    tiled = tiled.select(tile.alias("tile"), "table", "chunk", "node").join(nodes.select("node", "copies", "embedding"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def results(table: pa.Table) -> Iterator[pa.RecordBatch]:
            _, units = unit_rows(table.column("embedding").combine_chunks())
            tiles, numbers, chunks, ids, copies = (table.column(c).to_numpy() for c in ("tile", "table", "chunk", "node", "copies"))
            edges = np.flatnonzero(np.concatenate(([True], tiles[1:] != tiles[:-1], [True])))
            found = []
            for a, b in zip(edges[:-1], edges[1:]):
                links, roots = _tile_links(int(numbers[a]), ids[a:b], copies[a:b], chunks[a:b], np.stack(units[a:b]), planes, tables, cosine)
                some = np.flatnonzero((links > 0) | (roots != np.arange(b - a)))
                if len(some):
                    found.append((ids[a:b][some], links[some], ids[a:b][roots[some]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "links", "root"])

        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            tiles = held.column("tile").to_numpy()
            whole = int(np.searchsorted(tiles, tiles[-1]))  # the last tile may go on in the next batch
            if whole:
                yield from results(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield from results(held)

    ordered = tiled.repartition("tile").sortWithinPartitions("tile", "chunk")
    ordered = ordered.select("tile", "table", "chunk", "node", "copies", F.col("embedding").cast(kind).alias("embedding"))
    found = stored(ordered.mapInArrow(compare, "node long, links long, root long"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    usable = hashed.select("node", F.lit(True).alias("usable"))
    summary = nodes.select("node", "copies").join(usable, "node").join(counts, "node", "left").join(roots, "node", "left")
    summary = summary.select("node", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    known = rows.select("vec_id", "node").join(summary, "node", "left")
    smallest = known.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    known = known.join(smallest, "root", "left")
    component = F.when(F.col("root").isNotNull(), F.col("smallest")).otherwise(F.col("vec_id"))
    return known.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_copy_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near copies and their component: equal labels, cosine 0.98 or more."""
    return linked_vectors(read_table(spark, root, "embeddings"))
