"""Repeated lines against a plain loop over all documents."""

import hashlib
import random
import string

from pyspark.sql import functions as F

from tablelearn.llm.repeated_lines import deduplicate_corpus, drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(docs):
    """{row number: (lines, dropped, text)}"""
    def key(line):
        own = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
        return own if len(own) >= 10 else None

    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and key(line):
                holders.setdefault(key(line), set()).add(doc_id)
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or key(x) is None or min(holders[key(x)]) == doc_id]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows, key=str)


def cleaned(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"keys": F.lit(1), "key": F.lit("x"), "part": F.lit(0)})
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(table.repartition(5)).collect()), key=str)


def test_equals_a_plain_loop(spark):
    draw = random.Random(3)
    lines = [" A shared Line of text\t", "a shared line of text", "short", "", "éééééé", "ééééééééééÀ", "ÉÉÉÉÉÉÉÉÉÉÀ", "　ten letters　", "x\r", "own words here   and on"]
    docs = [(i * 7 % 101, "\n".join(draw.choice(lines) + draw.choice(["", "", " ", f" {draw.randrange(60)}"]) for _ in range(draw.randrange(9)))) for i in range(101)]
    docs += [(200, None), (201, ""), (None, "a shared line of text"), (None, None), docs[0], docs[1], (-5, "A SHARED LINE OF TEXT\nA shared line of text"),
             (300, "\n".join(f"line number {i % 5000}" for i in range(20000))), (301, "line number 77\nline number 78\n" + "long " * 100000)]
    assert cleaned(spark, docs) == plain(docs)


def test_empty_table(spark):
    assert cleaned(spark, []) == [] and cleaned(spark, [(None, None)]) == [(None, 1, 0, "")]


def test_corpus(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(docs))
    assert sorted(map(tuple, deduplicate_corpus(spark, sf001).collect())) == expected
    assert sum(d for _, _, d, _ in expected) > 0
