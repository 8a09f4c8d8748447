"""Unigram scores against a direct count, and the model against them on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from tablelearn.llm.word_model import _tree, log_probabilities, score_texts


def corpus():
    """Made-up texts in two word lists, with rare words, repeated rows and odd ones."""
    draw = random.Random(8)
    lists = [[f"{p}{i}" for i in range(40)] for p in "ab"]
    rows = []
    for i in range(500):
        words = [draw.choice(lists[i % 2]) if draw.random() < 0.8 else f"rare{draw.randrange(3000)}" for _ in range(draw.randint(1, 120))]
        rows.append((i, " ".join(words).replace("a1 ", "A1\n"), i % 10 != 0))
    return rows + [(600, None, True), (601, "", False), (602, " \t", True), (None, "a1 never", False), (5, rows[5][1], True), (600, "É é", False)]


def test_scores(spark):
    rows = corpus()
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for _, t, learn in rows if learn for w in words(t))
    total = sum(counts.values())
    floor = math.log10(total + 0.1 * (len(counts) + 1))
    expected = [(i or -1, len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(sum(math.log10(counts[w] + 0.1) - floor for w in words(t)), 6)) for i, t, _ in rows]
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(expected)
    held = [r for r in got if not r.learn]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)


def test_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame(corpus()[:6], "doc_id long, text string, learn boolean")
    assert score_texts(docs.limit(0)).count() == 0
    assert all(r.n_known == 0 for r in score_texts(docs.selectExpr("doc_id", "text", "false as learn")).collect())


def test_context_tells_rare_words_apart(spark):
    """Made-up pairs of words, each too rare to be counted in place: the first of a pair foretells the second."""
    draw = random.Random(9)
    rows = [(i, " ".join(f"key{k} value{k}" for k in (draw.randrange(3000) for _ in range(40))), i % 10 != 0) for i in range(1500)]
    held = [r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect() if not r.learn]
    tokens = sum(r.n_tokens for r in held)
    assert sum(r.score - r.base_score for r in held) / tokens > 0.5


def test_frequent_words_have_short_paths():
    """The tree starts from the words' shares, and a word of the text takes hardly more steps than the shares' entropy."""
    counts = 1e6 / np.arange(1, 3001)
    tree, leaves = _tree(counts), np.arange(3000)
    shares = counts / counts.sum()
    start = np.exp(log_probabilities(np.zeros(1 << 14, np.float32), tree, leaves, np.zeros((2, 3000), np.uint64)))
    assert np.allclose(start, shares, rtol=1e-4)
    assert shares @ tree.depth[leaves] < 1 - shares @ np.log2(shares)
    weights = np.random.default_rng(1).normal(size=1 << 14).astype(np.float32)
    assert np.isclose(np.exp(log_probabilities(weights, tree, leaves, np.zeros((2, 3000), np.uint64))).sum(), 1, atol=1e-4)
    assert log_probabilities(weights, _tree(np.ones(1)), np.zeros(2, np.int64), np.zeros((2, 2), np.uint64)).tolist() == [0, 0]
