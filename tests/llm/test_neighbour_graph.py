"""Neighbours found in the graph against all distances."""

import math

import numpy as np
from pyspark.sql import functions as F

from tablelearn.llm.neighbour_graph import nearest, neighbour_graph, usable_vectors


def search(spark, rows, **settings):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("clash"))
    points = usable_vectors(vectors)
    ids = {r.node: r.vec_id for r in points.collect()}
    found = nearest(points, neighbour_graph(points, **settings), points.filter("vec_id % 7 = 0")).collect()
    out = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        out.setdefault(ids[r["query"]], []).append((r["vec_id"], r["score"]))
    return out


def test_recall_and_exact_distances(spark):
    draw = np.random.default_rng(6)
    x = draw.standard_normal((5000, 12))
    found = search(spark, [(i, v.tolist()) for i, v in enumerate(x)], degree=16)
    assert len(found) == len(range(0, 5000, 7))
    hits = 0
    for query, rows in found.items():
        far = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        hits += len(set(np.argsort(far)[:10].tolist()) & {i for i, _ in rows})
        assert len(rows) == 10 and all(math.isclose(far[i], s, rel_tol=1e-12) for i, s in rows)
    assert hits / (10 * len(found)) > 0.9


def test_small_and_odd_tables(spark):
    rows = [(0, [0.0, 0.0]), (7, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (14, [None, 1.0]), (5, [math.nan, 1.0]), (21, [5.0, 0.0]), (4, [1.0]), (None, [1.0, 3.0])]
    assert search(spark, rows) == {7: [(1, 0.0), (2, 0.0), (None, 3.0), (21, 4.0)], 21: [(1, 4.0), (2, 4.0), (7, 4.0), (None, 5.0)]}
    assert search(spark, rows[:1]) == {} and search(spark, rows[1:2]) == {}
