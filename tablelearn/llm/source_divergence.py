"""How far the vocabulary of each source diverges from the other sources of its language.

A source gives every term a probability that depends only on how often the term
occurs there, its count level. So two sources are compared by their joint table:
how many terms have level i in one and level j in the other. One-hot columns for
(source, level), multiplied by their transpose, yield the joint tables of all
pairs at once; pricing their cells gives the divergences. The terms are dealt
over blocks of bounded size, so that no task sees a whole vocabulary, and all
arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

LEAST_DOCUMENTS = 3
LISTED_TERMS = 200
SCALE = 1_000_000_000

# Letters are A-Z, a-z and everything beyond ASCII; all other bytes separate terms.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_HELD_TERMS = 1 << 18
_TERMS_PER_BLOCK = 1 << 14
_COLUMNS = 1 << 10


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, by language and source, added up over many documents.
    A group's empty term has its number of documents, so groups without terms are known too."""
    uses: dict[tuple[str, str], Counter] = {}
    holders: dict[tuple[str, str], Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in holders.items():
            terms = list(own)
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                       pa.array(terms, pa.binary()).cast(pa.string()),
                       pa.array([uses[lang, source][term] for term in terms], pa.int64()), pa.array(list(own.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "documents"])
        uses.clear()
        holders.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            terms = Counter((text.as_py() or b"").translate(_LETTERS).split())
            group = (lang or "", source or "")
            uses.setdefault(group, Counter()).update(terms)
            holders.setdefault(group, Counter()).update(terms.keys() | {b""})
        if sum(map(len, holders.values())) > _HELD_TERMS:
            yield from flush()
    yield from flush()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``uses`` and ``documents``; the term '' stands for the documents themselves."""
    counted = docs.select("text", "lang", "source").mapInArrow(_counted, "lang string, source string, term string, uses long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def probability(uses: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for any count."""
    share = F.call_function("div", (uses + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)"))
    return share.cast("long") + 1


def _prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term of probability ``p`` here and ``q`` there adds to the divergence."""
    gap = p - q
    return gap * gap // q


def joint_prices(levels: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Divergence of every source from every other over a block of terms.

    ``levels`` has a row per term and a column per source. The rows are cut so
    that each product has a bounded number of one-hot columns; it counts in
    floating point, exactly, since no cell exceeds the number of rows. Pairs of
    sources are priced tile by tile when one row alone has too many columns.
    """
    sources = levels.shape[1]
    prices = np.zeros((sources, sources), dtype=np.int64)
    tiles = [np.arange(at, min(at + _COLUMNS, sources)) for at in range(0, sources, _COLUMNS)]
    # Rows with like counts stand together, so that a cut has few levels.
    levels = levels[np.lexsort((levels.max(axis=1), levels.sum(axis=1)))]
    at = 0
    while at < len(levels):
        size = len(levels) - at
        while size > 1 and any(_one_hot_width(levels[at: at + size, tile]) > _COLUMNS for tile in tiles):
            size = (size + 1) // 2
        hot = [_one_hot(levels[at: at + size, tile], tile, totals, terms) for tile in tiles]
        for rows, owner, p, starts in hot:
            for others, other_owner, q, other_starts in hot:
                joint = (rows.T @ others).astype(np.int64)
                cells = joint * _prices(p[:, None], q[None, :])
                prices[np.ix_(owner, other_owner)] += np.add.reduceat(np.add.reduceat(cells, starts, axis=0), other_starts, axis=1)
        at += size
    return prices


def _one_hot_width(levels: np.ndarray) -> int:
    ordered = np.sort(levels, axis=0)
    return levels.shape[1] + int((ordered[1:] != ordered[:-1]).sum())


def _one_hot(levels: np.ndarray, sources: np.ndarray, totals: np.ndarray, terms: int) -> tuple:
    """Indicator columns for each (source, level), the sources, the columns' probabilities and each source's first column."""
    columns, chances, starts = [], [], []
    for own, source in zip(levels.T, sources.tolist()):
        found, place = np.unique(own, return_inverse=True)
        starts.append(len(chances))
        columns.append(place + len(chances))
        chances.extend(1 + SCALE * (level + 1) // (int(totals[source]) + terms) for level in found.tolist())
    hot = np.zeros((len(levels), len(chances)))
    hot[np.arange(len(levels))[:, None], np.stack(columns, axis=1)] = 1
    return hot, sources, np.array(chances, dtype=np.int64), np.array(starts)


def _compare(vectors: pa.Table, sources: pa.Table) -> pa.Table:
    """Partial divergences of one block: its terms' counts by source against all sources of the language."""
    empty = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    if not len(vectors) or not len(sources):
        return empty.empty_table()
    names = sources.column("source").to_pylist()
    index = {name: i for i, name in enumerate(names)}
    levels = np.zeros((len(vectors), len(names)), dtype=np.int64)
    counts = vectors.column("counts").combine_chunks()
    rows = np.repeat(np.arange(len(vectors)), np.diff(counts.offsets.to_numpy()))
    flat = counts.flatten()
    levels[rows, [index[name] for name in flat.field("source").to_pylist()]] = flat.field("uses").to_numpy()
    prices = joint_prices(levels, sources.column("total").to_numpy(), sources.column("terms")[0].as_py())
    here, there = np.nonzero(prices)
    lang = sources.column("lang")[0].as_py()
    return pa.table([[lang] * len(here), [names[i] for i in here], [names[i] for i in there], prices[here, there]], schema=empty)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set a source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are empty strings and
    other columns are ignored. Terms are runs of letters, A-Z in lower case, in
    at least ``least_documents`` documents of the language. Repeated rows count
    once each. With p a term's smoothed share in the source, in billionths, it
    adds (p - q)^2 / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language as the item: q is the
    share there, and all terms are added. Part ``term`` has up to ``listed``
    terms that the source uses more than the language as a whole, whose share is
    q. Ranks go by falling value, then by item. An empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    vectors = counts.filter("term != ''").groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "uses")).alias("counts"), F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    vectors = stored(vectors.filter(F.col("documents") >= least_documents).drop("documents"), "terms")
    kept = vectors.select("lang", "term", F.col("uses").alias("all_uses"), F.inline("counts"))
    languages = vectors.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = stored(sources.fillna(0, ["total", "terms", "lang_total"]), "sources")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(vectors, sources).withColumn("rank", F.row_number().over(order))
    # With the limit beside the window, every task keeps only its own best terms before the shuffle.
    terms = _terms(kept, sources).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= listed)
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def _pairs(vectors: DataFrame, sources: DataFrame) -> DataFrame:
    blocks = F.ceil(F.col("terms") / _TERMS_PER_BLOCK)
    sized = sources.select("lang", blocks.alias("blocks")).distinct()
    dealt = vectors.join(sized, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    present = sources.filter("terms > 0").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    parts = dealt.select("lang", "block", "counts").groupBy("lang", "block").cogroup(present.groupBy("lang", "block"))
    values = parts.applyInArrow(_compare, "lang string, source string, item string, value long")
    values = values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.select("lang", "source").join(others, "lang").filter("source != item")
    pairs = pairs.join(values, ["lang", "source", "item"], "left").fillna(0, ["value"])
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _terms(kept: DataFrame, sources: DataFrame) -> DataFrame:
    p = probability(F.col("uses"), F.col("total"), F.col("terms"))
    q = probability(F.col("all_uses"), F.col("lang_total"), F.col("terms"))
    shares = kept.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    return shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))


def audit_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the corpus's sources and their most distinctive terms."""
    return source_divergence(read_table(spark, root, "documents"))
