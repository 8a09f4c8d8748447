"""Toxic passages by a search for maximum-scoring segments.

Words carry log-odds of standing in toxic rather than other documents, smoothed
by a Dirichlet prior that follows the words' overall frequency; an inflected form
that was not seen often enough has the log-odds of its first letters. All other
words count slightly against toxicity, and a word's repeats within one passage count
less and less. One pass over a text then finds every
segment whose sum no longer or shorter segment beats. How high the best segment
of a harmless text climbs by chance follows an extreme-value distribution that
grows with the logarithm of the text's length, so a document's score compares its
passages with that, on a scale fitted to labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelearn.llm.labelled import labelled_texts
from tablelearn.llm.sparing_join import without
from tablelearn.llm.storage import stored
from tablelearn.llm.words import hashed_words, shingle_sets
from tablelearn.sources.tables import read_table

# Letters make words; every byte of a character outside ASCII counts as a letter.
_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_STEM_BYTES = 4
_STEM_SALT = np.uint64(0x5851F42D4C957F2D)
_NO_PASSAGE = -25.0


class ToxicityModel(NamedTuple):
    """``terms`` (sorted hashes) with their ``odds``, the score of any other word, and the document scale."""

    terms: np.ndarray
    odds: np.ndarray
    other: float
    slope: float
    offset: float


def best_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of a sequence, in linear time.

    Each positive item opens a segment; it joins with earlier ones back to the
    nearest that starts lower, as long as that raises the sum.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum up to its end
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, top = i, before, total
        while found:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at -= 1
            if at < 0 or found[at][3] >= top:
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
        found.append((start, i + 1, low, top))
    return [(start, end, top - low) for start, end, low, top in found]


def _values(words: np.ndarray, stems: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words with odds of their own, and those odds."""
    if not len(model.terms):
        return np.zeros(0, np.int64), np.zeros(0)
    out = np.full(len(words), np.nan)
    for keys in (stems ^ _STEM_SALT, words):
        at = np.searchsorted(model.terms, keys)
        at[at == len(model.terms)] = 0
        hit = model.terms[at] == keys
        out[hit] = model.odds[at[hit]]
    known = np.flatnonzero(~np.isnan(out))
    return known, out[known]


def _apart(texts: DataFrame) -> DataFrame:
    """``texts`` without most of its near copies, whose shared words would all look
    telling: of the texts with the same smallest 5-word hash, in either of two
    orders, one stays. Only texts that go are shuffled."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams for block in hashed_words(batch.column(1)) for grams in shingle_sets(block, 5)]
            low, high = ([int(pick(g).view(np.int64)) if len(g) else 0 for g in sets] for pick in (np.min, np.max))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["doc_id", "low", "high"])

    every = stored(texts.select("doc_id", "text").mapInArrow(keys, "doc_id long, low long, high long"), "text-keys")
    ids = every
    for key in ("low", "high"):
        ids = ids.groupBy(key).agg(F.min(F.struct("doc_id", "low", "high")).alias("row")).select("row.*")
    copies = every.select("doc_id").distinct().join(ids.select("doc_id"), "doc_id", "left_anti")
    return without(texts, F.col("doc_id"), stored(copies, "text-copies"))


def _faded(words: list[int], odds: list[float], losses: list[float]) -> list[float]:
    """Odds of known words in a row, where the n-th use of a word in a passage has an n-th of its odds.

    A new passage starts where the other words before a known one (``losses``) cost
    all that the passage had, or more than the word can make up for.
    """
    out, uses, level = [], {}, 0.0
    for word, score, loss in zip(words, odds, losses):
        if loss >= min(level, score):
            uses, level = {}, 0.0
        else:
            level -= loss
        uses[word] = uses.get(word, 0) + 1
        out.append(score / uses[word])
        level += out[-1]
    return out


def _passages(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Per text its number of words and its toxic passages (first word, end, sum)."""
    for block in hashed_words(texts, _GAPS, _STEM_BYTES):
        known, odds = _values(block.words, block.stems, model)
        edges = np.searchsorted(known, block.bounds)
        for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            first, end = int(block.bounds[i]), int(block.bounds[i + 1])
            if a == b:
                yield end - first, []
                continue
            # Runs of other words between the known ones are one item each.
            places = (known[a:b] - first).tolist()
            runs = [(place - last - 1) * model.other for place, last in zip(places, [-1, *places])]
            scores = _faded(block.words[known[a:b]].tolist(), odds[a:b].tolist(), [-run for run in runs])
            items = [x for pair in zip(runs, scores) for x in pair]
            yield end - first, [(places[s // 2], places[(e - 1) // 2] + 1, total) for s, e, total in best_segments(items)]


def _evidence(words: int, passages: list[tuple[int, int, float]]) -> float:
    """How far the passages rise above what chance gives a text of this length."""
    if not passages:
        return _NO_PASSAGE
    above = [odds - math.log(words) for *_, odds in passages]
    return sum(x for x in above if x > 0) or max(above)


def _term_odds(texts: DataFrame, strength: float, least_z: float) -> tuple[np.ndarray, np.ndarray]:
    """All words and word beginnings whose log-odds are above zero by ``least_z`` deviations."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy() > 0
            for block in hashed_words(batch.column(0), _GAPS, _STEM_BYTES):
                own = [np.unique(np.concatenate((block.words[a:b], np.unique(block.stems[a:b]) ^ _STEM_SALT)))
                       for a, b in zip(block.bounds[:-1], block.bounds[1:])]
                marks = np.repeat(toxic[block.first: block.first + len(own)], [len(x) for x in own])
                terms, at = np.unique(np.concatenate(own), return_inverse=True)
                in_toxic = np.bincount(at, marks, len(terms)).astype(np.int64)
                in_all = np.bincount(at, minlength=len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(in_toxic), pa.array(in_all - in_toxic)], ["term", "y", "o"])

    counts = _apart(texts).select("text", "label").mapInArrow(count, "term long, y long, o long").groupBy("term").agg(F.sum("y").alias("y"), F.sum("o").alias("o"))
    counts = stored(counts, "term-counts")
    sums = counts.agg(F.sum("y"), F.sum("o")).first()
    toxic, others = float(sums[0] or 0), float(sums[1] or 0)
    if not toxic or not others:
        return np.zeros(0, np.uint64), np.zeros(0)
    prior = 0.5 + strength * (F.col("y") + F.col("o")) / (toxic + others)
    odds = F.log((F.col("y") + prior) / (toxic + strength)) - F.log((F.col("o") + prior) / (others + strength))
    z = odds / F.sqrt(1 / (F.col("y") + prior) + 1 / (F.col("o") + prior))
    telling = counts.filter("y > 1").select("term", odds.alias("odds"), z.alias("z")).filter(F.col("z") >= least_z).toArrow()
    terms = telling.column("term").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return terms[order], telling.column("odds").to_numpy()[order]


def _fit_scale(evidence: np.ndarray, labels: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton steps, with one made-up document of each class on either side.
    Every value of ``evidence`` and its label count ``times`` times."""
    x = np.concatenate((evidence, [10.0, -10.0]))
    y = np.concatenate((labels, [1.0, 0.0]))
    times = np.concatenate((times, [1.0, 1.0]))
    design, weights = np.stack((x, np.ones_like(x)), 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T * (times * p * (1 - p)) @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (times * (y - p)) - 1e-3 * weights)
        weights = weights + np.clip(step, -1, 1)
    return max(float(weights[0]), 1e-3), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, strength: float = 100.0,
                 least_z: float = 3.0) -> ToxicityModel:
    """Learn from all documents that rows of ``labels`` (``doc_id``, ``toxic``) which pass ``usable`` name.

    Three quarters of them give the words' log-odds, the rest the document scale.
    Without toxic or without other documents every text gets the same low score.
    """
    texts = labelled_texts(docs, labels, "toxic", usable)
    part = F.pmod(F.xxhash64("doc_id", F.lit("scale")), F.lit(4))
    terms, odds = _term_odds(texts.filter(part > 0), strength, least_z)
    model = ToxicityModel(terms, odds, -0.02, 1.0, 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_evidence(words, passages) for words, passages in _passages(batch.column(0), model)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["evidence", "label"])

    # Values that differ by less than 0.0001 count as their mean, which keeps what reaches the driver small for any number of documents.
    found = texts.filter(part == 0).select("text", "label").mapInArrow(measure, "evidence double, label int")
    near = found.groupBy(F.round("evidence", 4), (F.col("label") > 0).cast("double").alias("toxic"))
    rows = near.agg(F.avg("evidence").alias("evidence"), F.count("*").alias("count")).toPandas()
    slope, offset = _fit_scale(*(rows[c].to_numpy(float) for c in ("evidence", "toxic", "count")))
    return model._replace(slope=slope, offset=offset)


_SCORED = "score double, passages array<struct<first_word:int,end_word:int,odds:double>>"


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages`` in place of columns of these
    names. Null and empty texts have no passages and the lowest score."""
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("score", "passages")])
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for words, passages in _passages(batch.column(at), model):
                scores.append(1 / (1 + math.exp(-max(-700.0, model.slope * _evidence(words, passages) + model.offset))))
                found.append([{"first_word": a, "end_word": b, "odds": s} for a, b, s in passages])
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("odds", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, kind)],
                                             [*batch.schema.names, "score", "passages"])

    return kept.mapInArrow(run, StructType(kept.schema.fields + StructType.fromDDL(_SCORED).fields))


def keep_harmless(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the texts that score 0.5 or more."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_evidence(words, passages) for words, passages in _passages(batch.column(at), model)]
            yield batch.filter(pa.array([model.slope * x + model.offset < 0 for x in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def in_holdout(doc_id: Column | str, parts: int) -> Column:
    """One part in ``parts`` of the documents, by the checksum of the id as text."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(0)).cast("string")) % parts == 0


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents outside the held-out fifth."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, root, "labels"), ~in_holdout("doc_id", 5))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", in_holdout("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
