"""Approximate nearest neighbours by a graph that improves itself.

Neighbours of neighbours are likely neighbours. The graph starts from comparisons
among vectors that lie close along random directions; then, in every round,
each vector's neighbourhood (the vectors it points to and those that point to it)
is compared within itself, and all its members keep the closest vectors found.
Neighbourhoods are dealt to blocks of bounded size that receive every vector they
need once. A query walks the graph greedily: it visits the neighbours of the
closest vectors so far until these stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.llm.vectors import unit_rows
from tablelearn.sources.tables import read_table

_BLOCK = 4096  # vectors whose neighbourhoods one task compares at a time
_COMPARED = 2048  # neighbours along the first direction
_KEPT = 16  # closest vectors that a block reports to each vector
_AT_ONCE = 128
_FOUND = "node long, near array<long>, far array<float>"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lists(node: np.ndarray, near: np.ndarray, far: np.ndarray, most: int) -> pa.Table:
    """The ``most`` closest distinct neighbours of every node, nearest first."""
    order = np.lexsort((far, near, node))
    node, near, far = node[order], near[order], far[order]
    fresh = np.ones(len(node), dtype=bool)
    fresh[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
    order = np.flatnonzero(fresh)[np.lexsort((near[fresh], far[fresh], node[fresh]))]
    node, near, far = node[order], near[order], far[order]
    starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1]))) if len(node) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(node)))
    kept = np.arange(len(node)) - np.repeat(starts, sizes) < most
    offsets = pa.array(np.concatenate(([0], np.cumsum(np.minimum(sizes, most)))), pa.int32())
    return pa.table({"node": node[starts], "near": pa.ListArray.from_arrays(offsets, pa.array(near[kept])),
                     "far": pa.ListArray.from_arrays(offsets, pa.array(far[kept].astype(np.float32)))})


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(-1)[..., :, None] + (y * y).sum(-1)[..., None, :] - 2 * x @ np.swapaxes(y, -1, -2), 0)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``node`` (a number of its own for every row), ``vec_id`` and ``vector`` of the rows that take part: vectors of the most
    frequent length that are not zero and have neither null nor non-finite components."""
    kind = vectors.schema["embedding"].dataType
    sizes = vectors.filter("embedding is not null and size(embedding) > 0").groupBy(F.size("embedding").alias("width")).count()
    width = sizes.orderBy(F.desc("count"), "width").first()
    rows = vectors.select(F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(unit_rows(batch.column(2))[0]))

    rows = rows.filter(F.size("vector") == (width[0] if width else 0))
    return stored(rows.mapInArrow(check, f"node long, vec_id long, vector {kind.simpleString()}"), "graph-vectors")


def _first_graph(points: DataFrame, degree: int, direction: float) -> DataFrame:
    """The closest vectors among those next to each other along one direction."""
    along = F.aggregate(F.transform("vector", lambda x, i: x * F.sin(i * 12.9898 + direction)), F.lit(0.0), lambda total, x: total + x)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(rows)
            for a in range(0, len(table), _COMPARED):
                part = table.slice(a, _COMPARED)
                nodes, x = part.column("node").to_numpy(), _matrix(part.column("vector")).astype(np.float32)
                far = _squares(x, x)
                np.fill_diagonal(far, np.inf)
                most = min(degree, len(nodes) - 1)
                near = np.argpartition(far, most, axis=1)[:, :most] if 0 < most else np.zeros((len(nodes), 0), np.int64)
                yield from _lists(np.repeat(nodes, most), nodes[near.ravel()], np.take_along_axis(far, near, 1).ravel(), degree).to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _BLOCK:
                yield from block(held)
                held = []
        if held:
            yield from block(held)

    ordered = points.select("node", "vector", along.alias("along")).repartitionByRange("along", "node").sortWithinPartitions("along")
    return ordered.select("node", "vector").mapInArrow(compare, _FOUND)


def _block_of(node: str | Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).alias("block")


def _merged(lists: DataFrame, degree: int, blocks: int) -> DataFrame:
    """One list of the closest neighbours from all lists of a vector."""

    def merge(table: pa.Table) -> pa.Table:
        sizes = np.diff(table.column("near").combine_chunks().offsets.to_numpy())
        flat = [table.column(c).combine_chunks().flatten().to_numpy() for c in ("near", "far")]
        return _lists(np.repeat(table.column("node").to_numpy(), sizes), *flat, degree)

    return lists.withColumn("block", _block_of("node", blocks)).groupBy("block").applyInArrow(merge, _FOUND)


def _improved(points: DataFrame, graph: DataFrame, degree: int, blocks: int) -> DataFrame:
    """The graph after comparing every neighbourhood within itself."""
    links = graph.select("node", F.explode(F.arrays_zip("near", "far")).alias("link")).select("node", "link.near", "link.far")
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near"), "far")).distinct()
    # A vector that very many point to takes part with the closest of them.
    rank = F.row_number().over(Window.partitionBy("node").orderBy("far", "near"))
    hoods = both.withColumn("rank", rank).filter(F.col("rank") <= 2 * degree).select(_block_of("node", blocks), "node", "near")
    hoods = stored(hoods, "neighbourhoods")
    worst = graph.select("node", F.when(F.size("far") < degree, float("inf")).otherwise(F.element_at("far", -1)).alias("worst"))
    needed = hoods.select(F.col("block").alias("place"), F.col("near").alias("node")).distinct()
    needed = needed.join(points.join(worst, "node").select("node", "worst", F.col("vector").cast("array<float>").alias("vector")), "node")

    def compare(hoods: pa.Table, members: pa.Table) -> pa.Table:
        ids = members.column("node").to_numpy()
        order = np.argsort(ids)
        ids, x, worst = ids[order], _matrix(members.column("vector"))[order], members.column("worst").to_numpy()[order]
        owner, near = hoods.column("node").to_numpy(), np.searchsorted(ids, hoods.column("near").to_numpy())
        order = np.argsort(owner, kind="stable")
        owner, near = owner[order], near[order]
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        sizes = np.diff(np.append(starts, len(owner)))
        grid = np.full((len(starts), 2 * degree), -1)
        grid[np.repeat(np.arange(len(starts)), sizes), np.arange(len(owner)) - np.repeat(starts, sizes)] = near
        found = []
        for a in range(0, len(grid), _AT_ONCE):
            hood = grid[a: a + _AT_ONCE]
            far = _squares(x[hood], x[hood])
            far[np.broadcast_to((hood < 0)[:, None, :], far.shape)] = np.inf
            far[:, np.arange(hood.shape[1]), np.arange(hood.shape[1])] = np.inf
            most = min(_KEPT, hood.shape[1] - 1)
            best = np.argpartition(far, most, axis=2)[:, :, :most]
            far = np.take_along_axis(far, best, 2)
            group, member, place = np.nonzero((far < worst[hood][:, :, None]) & (hood >= 0)[:, :, None])
            found.append((hood[group, member], hood[group, best[group, member, place]], far[group, member, place]))
        node, near, far = (np.concatenate(c) for c in zip(*found))
        return _lists(ids[node], ids[near], far, _KEPT * 2)

    found = hoods.groupBy("block").cogroup(needed.groupBy("place")).applyInArrow(compare, _FOUND)

    return _merged(graph.unionByName(found), degree, blocks)


def neighbour_graph(points: DataFrame, degree: int = 32, rounds: int = 7) -> DataFrame:
    """``node``, ``near`` and ``far`` (squared distances), nearest first, for every row of ``points``.
    Rounds end early once fewer than one link in a thousand changes."""
    blocks = max(1, -(-points.count() // _BLOCK))
    # Several directions tie the groups of each together, so that every part of the graph can reach the rest.
    first = [_first_graph(points, degree // 4, float(direction)) for direction in range(4)]
    graph = stored(_merged(reduce(DataFrame.unionByName, first), degree, blocks), "graph")
    mark = F.sum(F.aggregate("far", F.lit(0.0), lambda total, x: total + F.sqrt(x)))
    before = graph.agg(mark).first()[0]
    for _ in range(rounds):
        graph = stored(_improved(points, graph, degree, blocks), "graph")
        after = graph.agg(mark).first()[0]
        if before is None or abs(before - after) < 1e-3 * abs(before):
            break
        before = after
    return graph


def nearest(points: DataFrame, graph: DataFrame, queries: DataFrame, count: int = 10, breadth: int = 128, steps: int = 8) -> DataFrame:
    """``query``, ``rank``, ``node``, ``vec_id`` and ``score`` (Euclidean distance in double precision) of the ``count`` nearest
    vectors that a greedy walk finds for each of ``queries`` (a column ``node`` of ``points``), the query itself left out.

    The walk keeps the ``breadth`` closest vectors and ends when all of them have been visited, after ``steps`` steps at most.
    """
    asked = points.join(queries.select("node").distinct(), "node", "left_semi").select(F.col("node").alias("query"), F.col("vector").alias("asked"))
    asked = stored(asked, "queries")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = _matrix(batch.column(3)).astype(np.float64) - _matrix(batch.column(4)).astype(np.float64)
            far = np.sqrt((gap * gap).sum(axis=1)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(far)], ["query", "node", "vec_id", "far"])

    def closest(rows: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("query").orderBy("far", F.col("vec_id").asc_nulls_last(), "node")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    pool = None
    frontier = asked.select("query", F.col("query").alias("node"))
    for _ in range(steps):
        reached = frontier.join(graph, "node").select("query", F.explode("near").alias("node")).filter("query != node").distinct()
        if pool is not None:
            reached = reached.join(pool.select("query", "node"), ["query", "node"], "left_anti")
        rows = reached.join(points, "node").join(asked, "query").select("query", "node", "vec_id", "asked", "vector")
        fresh = rows.mapInArrow(measure, "query long, node long, vec_id long, far double").withColumn("visited", F.lit(False))
        known = fresh if pool is None else fresh.unionByName(pool.withColumn("visited", F.lit(True)).select(fresh.columns))
        pool = stored(closest(known, breadth).drop("rank"), "closest")
        frontier = pool.filter("not visited").select("query", "node")
        if frontier.isEmpty():
            break
    return closest(pool, count).select("query", "rank", "node", "vec_id", F.col("far").alias("score"))


def nearest_in_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, found in the neighbour graph of all."""
    points = usable_vectors(read_table(spark, root, "embeddings"))
    queries = points.filter("vec_id % 100 = 0").select("node", F.col("vec_id").alias("query_id"))
    found = nearest(points, neighbour_graph(points), queries)
    return found.join(queries.withColumnRenamed("node", "query"), "query").select("query_id", "rank", "vec_id", "score")
