"""Near-copy components against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.jaccard_join import jaccard_components, listed_members, one_of_each, pairs_apart


def plain_components(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[find(i)] = min(ids.get(find(i), doc_id), doc_id)
    return [(rows[i][0], len(sets[i]), ids.get(find(i)) if sets[i] else rows[i][0]) for i in range(len(rows))]


def texts():
    """Made-up texts: families of near copies, a passage shared by many, short and empty ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6)))
    passage = [word() for _ in range(30)]
    rows = [None, "", " \n ", "one", "ONE", "one two three", "one two  three", "one two four", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([20, 60, 200]))]
        for _ in range(draw.choice([1, 3, 15])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 4, 6])):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
        rows.append(" ".join(base + passage))
    for _ in range(40):
        rows.append(" ".join(passage + [word() for _ in range(draw.choice([2, 8, 40]))]))
    draw.shuffle(rows)
    return [(i * 3 if i % 17 else None, text) for i, text in enumerate(rows)]


def test_components_equal_all_pairs(spark):
    rows = texts()
    rows += rows[5:9]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()]
    order = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(got, key=order) == sorted(plain_components(rows), key=order)


def test_many_shared_members_give_a_pair_once(spark):
    common = list(range(10, 60))
    prefixes = [(1, 100, 901, common), (2, 100, 902, [3, *common]), (3, 100, 903, [m for m in common if m % 7]), (4, 100, 904, [5, 6])]
    rows = listed_members(spark.createDataFrame(prefixes, "node long, n int, family long, prefix array<long>"))
    same = {f"fold{i}": F.lit(0).cast("long") for i in range(4)}
    entries = rows.withColumns({"n": F.lit(100), "root": F.col("node"), **same})
    assert sorted(tuple(r) for r in pairs_apart(entries, 80).collect()) == [(1, 2), (1, 3), (2, 3)]


def test_one_document_of_each_component_stays(spark):
    rows = [r for r in texts() if r[0] is not None]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    kept = one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in plain_components(rows)})
    assert one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(200, 100), (100, 150), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 150: 100, 200: 100}
