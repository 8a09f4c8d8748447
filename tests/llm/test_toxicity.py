"""Toxic passages: the segment search against all segments, and accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablelearn.llm.toxicity import ToxicityModel, best_segments, fit_toxicity, in_holdout, score_toxicity
from tablelearn.llm.words import hashed_words


def plain_segments(scores):
    """Take the best segment (the shortest among equals), then search left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    right = [(x + b, y + b, s) for x, y, s in plain_segments(scores[b:])]
    return plain_segments(scores[:a]) + [(a, b, best[0])] + right


def test_segments_equal_recursive_search():
    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.choice([-3, -2, -1, 1, 2, 5]) + draw.random() / 8 for _ in range(draw.randint(0, 14))]
        got = best_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in plain_segments(scores)]


def corpus(spark, n=600):
    """Made-up documents; every fifth holds a few words that only bad ones have."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 5)))
    rows, labels = [], []
    for i in range(n):
        words = [word() for _ in range(draw.randint(5, 200))]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "vilex" + draw.choice(["", "ed", "ing", word()]))
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(i % 5 == 0)))
    rows += [(n, None, ""), (n + 1, "", ""), (None, "vilex vilexed vilexing", ""), (0, rows[0][1], "")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id long, toxic int")


def test_held_out_documents(spark):
    docs, labels = corpus(spark)
    model = fit_toxicity(docs, labels, ~in_holdout("doc_id", 5))
    rows = score_toxicity(docs, model).withColumn("held", in_holdout("doc_id", 5)).collect()
    assert len(rows) == docs.count()
    held = [(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in rows if r.held and r.doc_id is not None and r.doc_id < 600]
    assert len(held) > 80 and sum(held) / len(held) > 0.97
    assert all(r.score < 0.5 and not r.passages for r in rows if not r.text)
    assert next(r for r in rows if r.doc_id is None).score > 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = corpus(spark, 30)
    model = fit_toxicity(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_repeats_count_less_and_later_passages_afresh(spark):
    """Made-up texts with one known word: alone, five times close together, and in two places far apart."""
    term = next(hashed_words(pa.array(["vilex"]))).words
    model = ToxicityModel(term, np.array([7.0]), -0.02, 1.0, 0.0)
    filler = "na " * 30
    texts = ["vilex " + filler * 5, ("vilex " + filler) * 5, "vilex " + filler * 20 + "vilex"]
    rows = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    once, often, apart = ([p.odds for p in r.passages] for r in sorted(rows, key=lambda r: r.doc_id))
    assert once == [7.0] and apart == [7.0, 7.0]
    assert len(often) == 1 and 10 < often[0] < 5 * 7


def test_every_labelled_document_teaches(spark):
    """Made-up documents: 50,000 labelled ones. Each toxic one shares a word with just one other, and every such word is learnt."""
    letters = lambda number: f"translate({number}, '-0123456789', 'zabcdefghij')"
    other = ", ".join(letters(f"hash(id, {i})") for i in range(6))
    docs = spark.range(50_000).selectExpr("id as doc_id", f"if(id < 5000, concat('vile', {letters('id div 2')}), 'na') as word", f"concat_ws(' ', word, {other}) as text")
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 5000) as toxic"), strength=1.0, least_z=0.5)
    # A quarter of the documents give the scale and not the words.
    teaching = docs.filter("doc_id < 5000").filter(F.pmod(F.xxhash64("doc_id", F.lit("scale")), F.lit(4)) > 0)
    words = [r.word for r in teaching.groupBy("word").count().filter("count = 2").collect()]
    assert len(words) > 1000
    assert np.isin(np.concatenate([block.words for block in hashed_words(pa.array(words))]), model.terms).all()
