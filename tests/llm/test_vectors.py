"""Vector links against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from tablelearn.llm.vector_copies import linked_vectors


def rows():
    draw = np.random.default_rng(3)
    out = []
    for family in range(12):
        base = draw.standard_normal(16)
        for _ in range(int(draw.choice([1, 4, 30]))):
            noise = draw.standard_normal(16) * draw.choice([0.0, 0.05, 0.12, 0.16])
            out.append((base + noise) * draw.choice([1e-3, 1.0, 50.0]))
    out = [(i, [float(x) for x in v], int(i % 2)) for i, v in enumerate(out)]
    last = out[-1][1]
    odd = [None, [0.0] * 16, [math.nan] * 16, [math.inf] + last[1:], [None] + last[1:], [], last[:8]]
    return out + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, last, None), (None, last, 0), (3, out[3][1], 1)]


def plain(rows, cosine):
    unit = []
    for _, v, label in rows:
        ok = v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v) / np.linalg.norm(v) if ok else None)
    links = [[j for j, y in enumerate(unit) if i != j and x is not None and y is not None and len(x) == len(y)
              and rows[i][2] == rows[j][2] and x @ y >= cosine] for i, x in enumerate(unit)]
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((vec_id, len(links[i]), min(ids, default=None)))
    return out


def test_links_equal_all_pairs(spark):
    data = rows()
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit("clash"))
    got = linked_vectors(vectors).collect()
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted([(r.vec_id, r.n_links, r.component_id) for r in got], key=order) == sorted(plain(data, 0.98), key=order)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert linked_vectors(vectors.limit(0)).count() == 0


def test_large_buckets_are_cut_into_tiles(spark, monkeypatch):
    import tablelearn.llm.vector_copies as module

    monkeypatch.setattr(module, "_TILE_ROWS", 8)
    data = rows()
    got = linked_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted([(r.vec_id, r.n_links, r.component_id) for r in got], key=order) == sorted(plain(data, 0.98), key=order)
