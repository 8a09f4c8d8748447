"""Documents whose word n-gram sets overlap, by a grouped prefix join.

Two sets with a Jaccard similarity of at least t share one of their first
n - ceil(t * n) + 1 members in any common order (the prefix). The join

1. hashes every document to its set of n-grams and keeps one node per set,
   so exact copies cost nothing further;
2. counts the n-grams of a fixed share of the hash space over all nodes. These
   come first in the common order, rare before frequent. A node whose prefix
   consists of n-grams that no other node has links with nothing and is done,
   and passages that many documents contain rarely enter a prefix;
3. collapses nodes with the same prefix and size into one group, and pairs
   groups that share a prefix member and have compatible sizes;
4. expands the groups' members and verifies them on their whole sets.

A large family of near copies would still give every pair of its members. Step 3
therefore links each group to a few leaders first; only pairs whose ends are not
connected by then are expanded. No link that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.sparing_join import key_bits, maybe_in, without
from tablelearn.llm.storage import stored
from tablelearn.llm.words import hashed_words, mix, shingle_sets
from tablelearn.sources.tables import read_table

_COUNTED = np.uint64(int(0.35 * 2**64))  # n-grams with a smaller hash are counted: more than a prefix of a fifth needs
_FOLDS = ("fold0", "fold1", "fold2", "fold3")  # a set's sketch folded to 256 bits
_MOST_FILTER_BITS = 1 << 26
_SPREAD = 8
_BEFORE = 4  # members before a shared one that tell whether it is the first that two nodes share
_LEADERS = 3  # families that each family is compared with before the rest are expanded


def _sum_hash(grams: np.ndarray) -> int:
    """An order-free hash of a set that also holds its size, as a signed 64-bit integer."""
    total = mix(grams ^ np.uint64(1)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Parity of the number of members per cell, with a cell or more for each member:
    sets that differ in d members differ in at most d cells."""
    cells = max(256, 1 << (len(grams) - 1).bit_length()) if len(grams) else 256
    bits = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has with fewer cells."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n`` (distinct n-grams),
    ``node`` (hash of the set), ``sketch`` and its folds."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, folds = [], [], [], []
            for block in hashed_words(batch.column(2)):
                for grams in shingle_sets(block, size):
                    sketch = _sketch(grams)
                    sizes.append(len(grams))
                    nodes.append(_sum_hash(grams))
                    sketches.append(sketch.tobytes())
                    folds.append(_folded(sketch, len(_FOLDS)))
            folds = np.array(folds, dtype=np.int64).reshape(-1, len(_FOLDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary()), *[pa.array(folds[:, i]) for i in range(len(_FOLDS))]],
                ["doc_id", "text_key", "n", "node", "sketch", *_FOLDS])

    schema = "doc_id long, text_key long, n long, node long, sketch binary, " + ", ".join(f"{f} long" for f in _FOLDS)
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(describe, schema)


def _counted_members(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``member``, ``node``, ``n`` and ``listed`` (members listed for the node): the n-grams of the
    counted share of the hash space, and the next ones of a set that has too few there for a prefix."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for block in hashed_words(batch.column(0)):
                heads, parts = [], []
                for grams in shingle_sets(block, size):
                    node = _sum_hash(grams)
                    if len(grams) and node not in seen:
                        seen.add(node)
                        listed = max(int(np.searchsorted(grams, _COUNTED)), _prefix_length(len(grams), percent))
                        heads.append((node, len(grams), listed))
                        parts.append(grams[:listed])
                if heads:
                    columns = np.repeat(np.array(heads, dtype=np.int64), [len(x) for x in parts], axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(parts).view(np.int64)), pa.array(columns[:, 0]), pa.array(columns[:, 1].astype(np.int32)),
                         pa.array(columns[:, 2].astype(np.int32))], ["member", "node", "n", "listed"])

    return docs.select("text").mapInArrow(members, "member long, node long, n int, listed int")


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node``, ``n``, ``family`` (the same for equal prefixes and sizes) and ``prefix`` (its members
    that other nodes have) of every node that may link with another."""
    rows = _counted_members(docs, size, percent).repartition("member").dropDuplicates(["member", "node"])
    own = Window.partitionBy("member")
    rows = rows.select("*", F.count("*").over(own).alias("uses")).filter("uses > 1")
    # Counted members come first, rare ones before frequent ones; the others follow by hash.
    counted = F.expr(f"member >= 0 and member < {int(_COUNTED)}")
    place = F.struct(F.when(counted, F.col("uses")).otherwise(F.lit(2**62)).alias("uses"), "member")
    lists = rows.groupBy("node").agg(F.first("n").alias("n"), F.first("listed").alias("listed"), F.sort_array(F.collect_list(place)).alias("shared"))
    length = F.expr(f"n - cast(ceil({percent} * n / 100) as int) + 1")
    lists = lists.withColumn("most", length - (F.col("listed") - F.size("shared"))).filter("most > 0")
    lists = lists.withColumn("prefix", F.slice(F.col("shared.member"), 1, F.col("most")))
    family = F.when(F.col("most") == length, F.xxhash64("n", "prefix")).otherwise(F.col("node"))
    return lists.select("node", "n", family.alias("family"), "prefix")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return (100 * F.least(a, b)) >= (percent * F.greatest(a, b))


def listed_members(prefixes: DataFrame) -> DataFrame:
    """``node``, ``member`` and ``before`` (the members listed just before it) for every member of a prefix and for its family."""
    listed = F.concat("prefix", F.array("family"))
    before = lambda i: F.slice(listed, F.greatest(i - _BEFORE + 1, F.lit(1)), F.least(i, F.lit(_BEFORE)))
    rows = F.transform(listed, lambda member, i: F.struct(member.alias("member"), before(i).alias("before")))
    return prefixes.select("node", F.explode(rows).alias("row")).select("node", "row.member", "row.before")


def pairs_apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes with different roots that share a member and may reach the similarity.

    Near copies share most of their members, and each would give the same pair again. Prefixes have a common
    order, so a member that follows another shared one is not the first that both have, and gives no row.
    A pair's first shared member always gives one; some pairs come more than once.
    """
    other = entries.select("member", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "root", "before", *_FOLDS)])
    # A small sketch in the join itself keeps pairs that are too far apart from becoming rows.
    apart = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in _FOLDS])
    close = apart * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent)
    near = (entries["member"] == other["member"]) & (F.col("root") < F.col("root_b")) & _sizes_fit(F.col("n"), F.col("n_b"), percent) & close
    pairs = entries.join(other, near & ~F.arrays_overlap("before", "before_b"))
    return pairs.select(F.col("node").alias("a"), F.col("node_b").alias("b"))


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets reach the similarity, checked on whole sets."""
    side = nodes.select("node", "n", "sketch", "text_key")
    for end in ("a", "b"):
        pairs = pairs.join(side.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in side.columns]), end)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(4).to_numpy()
            apart = np.zeros(len(batch), dtype=np.int64)
            for i, (x, y) in enumerate(zip(batch.column(5), batch.column(6))):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                words = min(len(x), len(y))
                apart[i] = np.bitwise_count((_folded(x, words) ^ _folded(y, words)).view(np.uint64)).sum()
            # 100 * shared >= percent * union bounds the members that only one side has.
            close = apart * (100 + percent) <= total * (100 - percent)
            yield batch.select([0, 1, 2, 3]).filter(pa.array(close))

    fitting = pairs.filter(_sizes_fit(F.col("n_a"), F.col("n_b"), percent))
    close = fitting.select("a", "b", "text_key_a", "text_key_b", (F.col("n_a") + F.col("n_b")).alias("total"), "sketch_a", "sketch_b")
    close = stored(close.mapInArrow(near, "a long, b long, text_key_a long, text_key_b long"), "close-pairs")

    # Whole sets are made again from the texts, and only for texts that may be needed:
    # a bit table names them, with some strangers that the join drops.
    filter_bits = min(_MOST_FILTER_BITS, 1 << (32 * close.count() + 64).bit_length())
    keys = close.select(F.explode(F.array("text_key_a", "text_key_b")).alias("key"))
    bit = F.pmod("key", F.lit(filter_bits))
    words = keys.groupBy((bit / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {filter_bits}) % 64 as int))")).alias("bits"))
    wanted = np.zeros(filter_bits // 64, dtype=np.int64)
    for row in words.toLocalIterator():
        wanted[row["word"]] = row["bits"]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            bits = np.mod(keys, filter_bits)
            named = np.flatnonzero(wanted[bits >> 6] >> (bits & 63) & 1)
            _, first = np.unique(keys[named], return_index=True)
            rows = pa.array(named[first])
            sets = [grams.tobytes() for block in hashed_words(batch.column(1).take(rows)) for grams in shingle_sets(block, size)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[named[first]]), pa.array(sets, pa.binary())], ["text_key", "grams"])

    sets = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(rebuild, "text_key long, grams binary")
    sets = sets.dropDuplicates(["text_key"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    kept.append(i)
            yield batch.select([0, 1]).take(pa.array(kept, pa.int64()))

    for end in ("a", "b"):
        close = close.join(sets.select(F.col("text_key").alias(f"text_key_{end}"), F.col("grams").alias(f"grams_{end}")), f"text_key_{end}")
    return close.select("a", "b", "grams_a", "grams_b").mapInArrow(check, "a long, b long")


def _joined_evenly(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join with a table of one row per ``key``, each key's rows dealt over several tasks."""
    dealt = rows.withColumn("__part", F.pmod(F.monotonically_increasing_id(), F.lit(_SPREAD)))
    copies = table.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SPREAD - 1).cast("long"))))
    return dealt.join(copies, [key, "__part"], "left").drop("__part")


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable
    over links, its own included) for every row of ``docs``.

    Documents link when ``100 * shared >= percent * union`` of their distinct
    n-grams of ``size`` white-space words, A-Z in lower case. A text with fewer
    words is one n-gram; null, empty and blank texts have none and stay alone.
    Repeated rows keep their number and share a component; rows without
    ``doc_id`` take part, and alone they have no component id. Other columns are
    ignored. N-grams are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    documents = stored(document_sets(docs, size), "document-sets")
    prefixes = stored(_prefixes(docs, size, percent), "prefixes")
    sets = documents.filter("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.min("text_key").alias("text_key"))
    sets = stored(sets, "sets")
    shapes = documents.join(prefixes.select("node"), "node", "left_semi").select("node", "n", "sketch", *_FOLDS).dropDuplicates(["node"])
    nodes = stored(shapes.join(sets.select("node", "text_key"), "node").join(prefixes.select("node", "family"), "node"), "nodes")

    # Each prefix member names its smallest family; a family tries those that most of its members name.
    families = prefixes.groupBy("family").agg(F.min("node").alias("head"), F.first("prefix").alias("prefix"))
    members = stored(families.select("head", F.explode("prefix").alias("member")), "prefix-members")
    lows = members.groupBy("member").agg(F.min("head").alias("b"), F.max("head").alias("high")).filter("b < high").select("member", "b")
    votes = members.join(lows, "member").filter("head != b").groupBy("head", "b").agg(F.count("*").alias("votes"))
    place = F.row_number().over(Window.partitionBy("head").orderBy(F.desc("votes"), "b"))
    leaders = votes.withColumn("place", place).filter(F.col("place") <= _LEADERS).select("head", "b")
    heads = families.select("family", "head")
    inside = prefixes.select("node", "family").join(heads, "family").filter("node != head")
    first = leaders.select(F.col("head").alias("a"), "b").unionByName(inside.select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = stored(_verified(docs, nodes, first, size, percent), "links")
    roots = connected_components(links)

    def with_roots(roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        placed = nodes.select("node", "n", *_FOLDS).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        placed = stored(placed, "placed-nodes")
        entries = prefixes.select("node", F.explode(F.concat("prefix", F.array("family"))).alias("member"))
        return placed, stored(entries.join(placed.select("node", "root"), "node"), "placed-members")

    # A node apart from its family's leader may be close to others there: each tries a few, drawn by hash.
    placed, entries = with_roots(roots)
    drawn = F.struct("root", F.xxhash64("node", "member").alias("draw"), "node")
    lows = entries.groupBy("member").agg(F.min(drawn).alias("low"), F.max("root").alias("high")).filter("low.root < high")
    tries = entries.join(lows, "member").filter("root != low.root").select(F.col("node").alias("a"), F.col("low.node").alias("b")).distinct()
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b"), "b"))
    tries = tries.withColumn("place", place).filter(F.col("place") <= 2 * _LEADERS).select("a", "b")
    steps = placed.filter("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected_components(steps.unionByName(_verified(docs, nodes, tries, size, percent)))

    # What is still apart: expand families that share a member across components.
    placed, entries = with_roots(roots)
    spans = entries.groupBy("member").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    entries = listed_members(prefixes).join(spans.select("member"), "member", "left_semi").join(placed, "node")
    open_pairs = pairs_apart(stored(entries, "open-members"), percent)
    open_pairs = stored(open_pairs.distinct(), "open-pairs")
    more = _verified(docs, nodes, open_pairs, size, percent)
    steps = placed.filter("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected_components(steps.unionByName(more))

    # Only sets with copies or links need a component other than the document's own id.
    grouped = sets.join(roots, "node", "left").filter("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "node"))
    grouped = stored(grouped.select("node", "root", "first_doc"), "grouped-sets")
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("smallest"))
    named = _joined_evenly(grouped.select("node", "root"), smallest, "root").select("node", "smallest")
    rows = _joined_evenly(documents.select("doc_id", "n", "node"), named, "node")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near copies: 5-word n-grams, similarity 0.8 or more."""
    return jaccard_components(read_table(spark, root, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every component of near copies: the one with
    the smallest ``doc_id``. Repeated rows of a document are copies of it and stay
    once; rows without ``doc_id`` stay, once for each text. Texts of documents that
    neither go nor repeat are not shuffled."""
    components = stored(jaccard_components(docs), "components")
    dropped = components.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = components.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = without(docs, F.col("doc_id"), dropped).withColumn("__again", F.coalesce(maybe_in(F.col("doc_id"), key_bits(repeated)), F.lit(True)))
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    once = kept.filter("__again").withColumn("__unnamed", unnamed).dropDuplicates(["doc_id", "__unnamed"]).drop("__unnamed")
    return kept.filter("not __again").unionByName(once).select(*[F.col(f"`{c}`") for c in docs.columns])
