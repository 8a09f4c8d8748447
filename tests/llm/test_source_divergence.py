"""Divergence of sources against plain arithmetic over all terms."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablelearn.llm.source_divergence import audit_corpus, joint_prices, source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, least=3, listed=200):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    uses, holders = {}, {}
    for text, lang, source in docs:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        uses.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    rows = []
    for lang, sources in uses.items():
        kept = [t for t, n in holders[lang].items() if n >= least]
        chance = lambda own: {t: 1 + 10**9 * (own[t] + 1) // (sum(own[t] for t in kept) + len(kept)) for t in kept}
        p = {source: chance(own) for source, own in sources.items()}
        whole = chance(sum(sources.values(), Counter()))
        for source in sources:
            price = lambda t, q: (p[source][t] - q[t]) ** 2 // q[t]
            pair = [(other, sum(price(t, p[other]) for t in kept)) for other in sources if other != source]
            term = [(t, price(t, whole)) for t in kept if sources[source][t] and p[source][t] > whole[t]]
            for part, items, most in (("pair", pair, None), ("term", term, listed)):
                best = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(best, 1)]
    return sorted(rows)


def test_equals_plain_arithmetic(spark):
    draw = random.Random(8)
    words = ["The", "the", "Straße", "ÉTÉ", "été", "a-b", "x9y", "語", "🙂", "…"] + [f"w{chr(97 + i)}" for i in range(26)]
    docs = [(" ".join(draw.choices(words, k=draw.choice([0, 3, 40]))), draw.choice(["en", "fr", None, ""]), draw.choice(["a", "b", "ß", None, "c"])) for _ in range(300)]
    docs += [(None, "xx", "only"), ("rare words", "yy", "one"), ("", "yy", "two"), (None, None, None), ("same same " * 200000, "en", "a"), docs[0], docs[0]]
    table = spark.createDataFrame(docs, "text string, lang string, source string").withColumns({"term": F.lit(1), "uses": F.lit("x"), "total": F.lit(0)})
    assert sorted(map(tuple, source_divergence(table.repartition(4), listed=5).collect())) == plain(docs, listed=5)
    assert source_divergence(table.limit(0)).count() == 0


def test_products_with_many_levels():
    draw = np.random.default_rng(2)
    levels = np.where(draw.random((900, 7)) < 0.4, 0, draw.zipf(1.3, (900, 7)).clip(max=10**6))
    totals, terms = levels.sum(axis=0), 900
    p = 1 + 10**9 * (levels + 1) // (totals + terms)
    expected = ((p[:, :, None] - p[:, None, :]) ** 2 // p[:, None, :]).sum(axis=0)
    assert (joint_prices(levels, totals, terms) == expected).all()


def test_corpus(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, audit_corpus(spark, sf001).collect())) == plain(docs)
