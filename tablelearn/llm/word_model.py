"""A maximum-entropy language model over words, and a unigram model beside it.

The model predicts a word from features of the words before it (an n-gram and
words further back, hashed into a table of weights) as a path down a binary tree in
which frequent words have short paths. The head of the tree tells the common words apart and, for any other
word, its hash range; its weights are few enough for every task, which makes gradient
steps over its part of the corpus, and the results are averaged. Below each hash
range hangs a tree of all words of that range with a weight table of its own. The
ranges grow in number with the corpus, and so do the words and weights of the model.

Word counts cover the whole corpus. Common words are counted in place; rare ones
are sent with the words before them, packed by hash range, to tasks that know all
uses in their range, train its tree and send back only each document's sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.llm.toxicity import in_holdout
from tablelearn.llm.words import Block, hashed_words, mix
from tablelearn.sources.tables import read_table

_COMMON = 4096  # words counted in place
_SEEN_IN_BLOCK = 8
_RANGE_BYTES = 16 << 20  # text per hash range of rare words
_STEP_ROWS = 16_384
_PIECE = 1 << 14  # weights that fit the processor's cache
_SALTS = 64
_UNIGRAM_SHARE = 0.2  # of a rare word's probability within its range


class Frequent(NamedTuple):
    """Hashes of the common words in order, each one's path, and the number of hash ranges of all other words."""

    hashes: np.ndarray
    ranges: int


class Tree(NamedTuple):
    """A binary tree by node, leaves first and the root last: the node above, the side of it that the node is on, the
    steps up to the root, a hash, and for inner nodes the log-odds of side 1 by the leaves' counts."""

    above: np.ndarray
    side: np.ndarray
    depth: np.ndarray
    salt: np.ndarray
    prior: np.ndarray


def _tree(counts: np.ndarray) -> Tree:
    """Huffman's tree over leaves with ``counts`` above zero."""
    leaves, last = len(counts), 2 * len(counts) - 2
    order, sums = np.argsort(counts, kind="stable").tolist(), [*counts.tolist(), *[0.0] * (leaves - 1)]
    above, side, depth = [last] * (last + 1), [0] * (last + 1), [0] * (last + 1)
    leaf, inner = 0, leaves
    for node in range(leaves, last + 1):
        for branch in (0, 1):
            if leaf < leaves and (inner == node or sums[order[leaf]] <= sums[inner]):
                least, leaf = order[leaf], leaf + 1
            else:
                least, inner = inner, inner + 1
            above[least], side[least] = node, branch
            sums[node] += sums[least]
    for node in range(last - 1, -1, -1):
        depth[node] = depth[above[node]] + 1
    up, one, total = np.array(above), np.array(side, dtype=np.float32), np.array(sums)
    right = np.bincount(up[:-1], total[:-1] * one[:-1], last + 1)
    inside = np.arange(last + 1) >= leaves
    prior = np.log(np.where(inside, right, 1) / np.where(inside, total - right, 1)).astype(np.float32)
    return Tree(up, one, np.array(depth, dtype=np.int16), mix(np.arange(last + 1, dtype=np.uint64)) >> np.uint64(1), prior)


def _range_of(words: np.ndarray, ranges: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _places(words: np.ndarray, frequent: Frequent) -> np.ndarray:
    """Each word's place among the common words, or -1."""
    if not len(frequent.hashes):
        return np.full(len(words), -1)
    at = np.searchsorted(frequent.hashes, words)
    at[at == len(frequent.hashes)] = 0
    return np.where(frequent.hashes[at] == words, at, -1)


def _common_words(docs: DataFrame) -> Frequent:
    """The most frequent words of the training texts, and hash ranges for the rest by the bytes of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            size = sum(len(text.as_buffer()) for text in batch.column(0) if text.is_valid)
            words, counts = [np.zeros(1, np.int64)], [np.array([size])]
            for block in hashed_words(batch.column(0)):
                rows = np.repeat(learn[block.first: block.first + len(block.bounds) - 1], np.diff(block.bounds))
                own, n = np.unique(block.words[rows], return_counts=True)
                words.append(own[n >= _SEEN_IN_BLOCK].view(np.int64))
                counts.append(n[n >= _SEEN_IN_BLOCK])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(counts))], ["word", "n"])

    counts = docs.select("text", "learn").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "common-words")
    size = counts.filter("word = 0").agg(F.sum("n")).first()[0] or 0
    top = counts.filter("word != 0").orderBy(F.desc("n"), "word").limit(_COMMON).collect()
    hashes = np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)
    return Frequent(np.sort(hashes), max(1, -(-int(size) // _RANGE_BYTES)))


def _rare_sums(docs: DataFrame, frequent: Frequent) -> tuple[DataFrame, np.ndarray, int, int]:
    """Sums over each document's rare words (``key``, ``logs``, ``known``, ``model``), the common
    words' counts in training texts, and number and sum of the rare words' counts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(len(frequent.hashes) + 1, dtype=np.int64)
        for batch in batches:
            keys, learn = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for block in hashed_words(batch.column(1)):
                rows = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
                places = _places(block.words, frequent)
                mine = slice(block.first, block.first + len(block.bounds) - 1)
                common += np.bincount(np.where(places < 0, len(common) - 1, places)[learn[mine][rows]], minlength=len(common))
                rare = places < 0
                order = np.argsort(block.words[rare])
                words, rows = block.words[rare][order], rows[rare][order].astype(np.int32)
                before = np.stack([x[rare][order] for x in _words_before(block)], axis=1).astype("<u4")
                edges = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1], [True]))) if len(words) else np.zeros(1, np.int64)
                distinct = words[edges[:-1]]
                parts = _range_of(distinct, frequent.ranges)
                cuts = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1], [True]))) if len(parts) else np.zeros(1, np.int64)
                used = []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    uses = slice(edges[a], edges[b])
                    own, at = np.unique(rows[uses], return_inverse=True)  # a range gets the keys of its own documents only
                    used.append((int(parts[a]), distinct[a:b].tobytes(), np.diff(edges[a: b + 1]).astype("<i4").tobytes(), at.astype("<i4").tobytes(),
                                 before[uses].tobytes(), keys[mine][own].tobytes(), np.packbits(learn[mine][own]).tobytes()))
                if used:
                    columns = list(zip(*used))
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                                     ["part", "words", "times", "rows", "before", "keys", "learn"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1], pa.int64()), *[pa.array([x], pa.binary()) for x in (common.tobytes(), b"", b"", b"", b"", b"")]],
            ["part", "words", "times", "rows", "before", "keys", "learn"])

    schema = "part long, words binary, times binary, rows binary, before binary, keys binary, learn binary"
    packed = stored(docs.select("key", "text", "learn").mapInArrow(pack, schema), "rare-words")

    def add(table: pa.Table) -> pa.Table:
        """All uses of one hash range's words: counts first, then the range's tree, then the documents' sums."""
        words, rows, before, keys, learn, done = [], [], [], [], [], 0
        for own, times, used, last, ids, taught in zip(*(table.column(c) for c in ("words", "times", "rows", "before", "keys", "learn"))):
            ids = np.frombuffer(ids.as_buffer(), np.int64)
            words.append(np.repeat(np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(times.as_buffer(), "<i4")))
            rows.append(np.frombuffer(used.as_buffer(), np.int32) + done)
            before.append(np.frombuffer(last.as_buffer(), "<u4").reshape(-1, 2))
            keys.append(ids)
            learn.append(np.unpackbits(np.frombuffer(taught.as_buffer(), np.uint8))[: len(ids)])
            done += len(ids)
        rows, keys, learn = np.concatenate(rows), np.concatenate(keys), np.concatenate(learn)
        words, before = np.concatenate(words), np.concatenate(before).astype(np.uint64)
        distinct, at = np.unique(words, return_inverse=True)
        counts = np.bincount(at, learn[rows], len(distinct))
        # The order of training must not depend on the order of arrival.
        order = np.argsort(mix(words ^ mix(keys[rows].view(np.uint64) ^ (before[:, 0] << np.uint64(32)) ^ before[:, 1])), kind="stable")
        model = np.bincount(rows, _in_range(at, counts, before, order[learn[rows[order]] > 0]), done)
        logs = np.bincount(rows, np.log10(counts + 0.1)[at], done)
        known = np.bincount(rows, counts[at] > 0, done).astype(np.int64)
        used = np.bincount(rows, minlength=done) > 0
        total = pa.table({"key": pa.array([None], pa.int64()), "logs": [float(counts.sum())], "known": [int((counts > 0).sum())], "model": [0.0]})
        return pa.concat_tables([pa.table({"key": keys[used], "logs": logs[used], "known": known[used], "model": model[used]}), total])

    sums = packed.filter("part >= 0").groupBy("part").applyInArrow(add, "key long, logs double, known long, model double")
    sums = stored(sums, "rare-sums")
    totals = sums.filter("key is null").agg(F.sum("known"), F.sum("logs")).first()
    common = np.zeros(len(frequent.hashes) + 1, dtype=np.int64)
    for row in packed.filter("part = -1").select("words").toLocalIterator():
        common += np.frombuffer(row["words"], np.int64)
    sums = sums.filter("key is not null").groupBy("key").agg(F.sum("logs").alias("logs"), F.sum("known").alias("known"), F.sum("model").alias("model"))
    return sums, common[:-1], int(totals[0] or 0), int(totals[1] or 0)


def _words_before(block: Block) -> list[np.ndarray]:
    """Hashes of the word before each word and of the one before that, 0 beyond the text's start."""
    place = np.arange(len(block.words)) - np.repeat(block.bounds[:-1], np.diff(block.bounds))
    return [np.where(place >= steps, np.roll(block.words, steps), np.uint64(0)) for steps in (1, 2)]


def _examples(block: Block, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves, hashed features (a row per kind) and texts of the block's words and ends. The tree's leaves are
    the common words, the end and the hash ranges."""
    lengths = np.diff(block.bounds)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    inner = np.ones(len(owner), dtype=bool)
    inner[np.cumsum(lengths + 1) - 1] = False
    places = _places(block.words, frequent)
    end = len(frequent.hashes)
    leaves, words, rare = np.full(len(owner), end), np.zeros(len(owner), np.uint64), np.zeros(len(owner), dtype=bool)
    leaves[inner] = np.where(places < 0, end + 1 + _range_of(block.words, frequent.ranges), places)
    words[inner], rare[inner] = block.words, places < 0
    starts = (np.cumsum(lengths + 1) - lengths - 1)[owner]
    at = np.arange(len(owner))
    # The last common word, over any number of rare ones.
    last = np.concatenate(([0], np.maximum.accumulate(np.where(rare, 0, at))[:-1]))
    (one, rare_one), (two, rare_two), (nearest, _) = (
        (np.where(near >= starts, words[near], np.uint64(0)), (near >= starts) & rare[near]) for near in (at - 1, at - 2, last))
    none = np.zeros(len(at), dtype=bool)
    features = mix(np.stack((none.astype(np.uint64), one, mix(two) + one, two, nearest)) + _KINDS)
    # Features of rare words have the upper half of the weights, so they never blur those of common words.
    upper = np.stack((none, rare_one, rare_one | rare_two, rare_two, none)).astype(np.uint64)
    return leaves, features >> np.uint64(1) | upper << np.uint64(63), owner


_KINDS = mix(np.arange(1, 6, dtype=np.uint64))[:, None]


def _climb(weights: np.ndarray, tree: Tree, leaves: np.ndarray, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """From every example's leaf to the root: per step the examples that are still below it, the sides they come
    from, the cells of ``weights`` they use, and the log-odds of side 1."""
    depth = tree.depth[leaves]
    order = np.argsort(-depth, kind="stable")
    shift = np.uint64(65 - len(weights).bit_length())
    own, nodes = (features[:, order] >> shift).astype(np.int64), leaves[order]
    for count in (len(leaves) - np.cumsum(np.bincount(depth)))[:-1].tolist():
        side, nodes = tree.side[nodes[:count]], tree.above[nodes[:count]]
        cells = own[:, :count] ^ (tree.salt[nodes] >> shift).astype(np.int64)
        yield order[:count], side, cells, weights.take(cells).sum(axis=0) + tree.prior[nodes]


def log_probabilities(weights: np.ndarray, tree: Tree, leaves: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithm of each leaf's probability."""
    out = np.zeros(len(leaves))
    for a in range(0, len(leaves), _STEP_ROWS):
        for at, side, _, odds in _climb(weights, tree, leaves[a: a + _STEP_ROWS], features[:, a: a + _STEP_ROWS]):
            odds *= 2 * side - 1
            out[a + at] += np.minimum(odds, 0) - np.log(1 + np.exp(-np.abs(odds)))
    return out


class _Learner:
    """Weights that learn by gradient steps, with a step size per weight."""

    def __init__(self, weights: np.ndarray, tree: Tree, rate: float):
        self.weights, self.tree, self.rate = weights, tree, rate
        # Not zeros_like: NumPy adds in place ten times slower where the type object came with a received array.
        self.squares, self.sums, self.waiting = np.zeros(len(weights), np.float32), np.zeros(len(weights), np.float32), 0

    def learn(self, leaves: np.ndarray, features: np.ndarray) -> None:
        """Add up gradients over all levels of the tree, with a step whenever enough examples have come."""
        for _, side, cells, odds in _climb(self.weights, self.tree, leaves, features):
            gradient = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - side
            for own in cells:
                np.add.at(self.sums, own, gradient)
        self.waiting += len(leaves)
        if self.waiting >= _STEP_ROWS:
            self.step()

    def step(self) -> None:
        """One gradient step with the examples since the last."""
        self.waiting = 0
        # A step touches much of the table, so walking through it in pieces costs less than looking up the touched cells.
        for a in range(0, len(self.sums), _PIECE):
            sums, squares = self.sums[a: a + _PIECE], self.squares[a: a + _PIECE]
            squares += sums * sums
            self.weights[a: a + _PIECE] -= self.rate * sums / np.sqrt(squares + 1)
            sums.fill(0)


def _in_range(at: np.ndarray, counts: np.ndarray, before: np.ndarray, taught: np.ndarray, rate: float = 0.3) -> np.ndarray:
    """log10 probability of every use of a hash range's words (``at`` in ``counts``) within the range.

    The tree starts from the words' counts and learns from the ``taught`` uses what the two words before
    change. Words without counts share what a count of 0.1 gives them.
    """
    known = counts > 0
    total = counts.sum() + 0.1 * (known.sum() + 1)
    out = np.full(len(at), np.log10(0.1 / total))
    if not len(taught):
        return out
    tree, leaves = _tree(counts[known]), np.cumsum(known)[at] - 1
    features = mix(np.stack((before[:, 0], mix(before[:, 1]) + before[:, 0], before[:, 1])) + _KINDS[:3])
    learner = _Learner(np.zeros(max(1 << 14, 16 << (len(taught) // 4).bit_length()), dtype=np.float32), tree, rate)
    for a in range(0, len(taught), _STEP_ROWS):
        step = taught[a: a + _STEP_ROWS]
        learner.learn(leaves[step], features[:, step])
    learner.step()
    seen = np.flatnonzero(known[at])
    p = np.exp(log_probabilities(learner.weights, tree, leaves[seen], features[:, seen]))
    out[seen] = np.log10((1 - 0.1 / total) * ((1 - _UNIGRAM_SHARE) * p + _UNIGRAM_SHARE * (counts[at[seen]] + 0.1) / (total - 0.1)))
    return out


def train(docs: DataFrame, frequent: Frequent, tree: Tree, rounds: int = 2, rate: float = 0.3) -> np.ndarray:
    """Weights of the tree's head after ``rounds`` rounds. Each takes another part of the training texts, so all
    are read once; tasks start from the common weights, and their results are averaged by words read."""
    weights = np.zeros(1 << 19 + -(-(frequent.ranges - 1).bit_length() // 4), dtype=np.float32)
    kinds = "part long, salt long, n double, weights binary"
    names = ["part", "salt", "n", "weights"]

    def average(table: pa.Table) -> pa.Table:
        n = table.column("n").to_numpy()
        total = sum(np.frombuffer(w.as_buffer(), np.float32) * np.float32(k / n.sum()) for w, k in zip(table.column("weights"), n))
        return pa.table({"part": table.column("part")[:1], "salt": table.column("salt")[:1], "n": [float(n.sum())], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner, read, salt = _Learner(shared.value.copy(), tree, rate), 0, 0
            for batch in batches:
                for block in hashed_words(batch.column(0)):
                    leaves, features, _ = _examples(block, frequent)
                    salt = salt or int(block.words[:1].sum() % np.uint64(_SALTS))
                    for a in range(0, len(leaves), _STEP_ROWS):
                        learner.learn(leaves[a: a + _STEP_ROWS], features[:, a: a + _STEP_ROWS])
                    read += len(leaves)
            if read:
                learner.step()
                parts = np.array_split(learner.weights, 40)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(40), pa.int64()), pa.array([salt] * 40, pa.int64()), pa.array([float(read)] * 40), pa.array([p.tobytes() for p in parts], pa.binary())], names)

        part = docs.filter("learn").filter(F.pmod(F.col("key"), F.lit(rounds)) == turn).select("text")
        sent = part.mapInArrow(descend, kinds).groupBy("part", "salt").applyInArrow(average, kinds)
        rows = sent.groupBy("part").applyInArrow(average, kinds).collect()
        if rows:
            weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(rows, key=lambda r: r["part"])])
        shared.unpersist()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``, ``learn``), learnt from the rows marked ``learn``.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and the end), ``n_known`` (those
    that training texts have), ``train_tokens``, ``base_score`` (log10 probability
    under the unigram counts, each raised by 0.1) and ``score`` (log10
    probability under the maximum-entropy model). Null and empty texts are an end
    alone; repeated rows are scored alike; other columns are ignored. Without
    training texts every word is unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "learn", F.xxhash64("doc_id", "text").alias("key"))
    frequent = _common_words(docs)
    rare, common, rare_words, rare_total = _rare_sums(docs, frequent)
    ends = docs.filter("learn").count()
    tree = _tree(np.concatenate((common, [ends], np.full(frequent.ranges, rare_total / frequent.ranges))) + 0.1)
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, frequent, tree))
    tokens = rare_total + int(common.sum()) + ends
    distinct = rare_words + int((common > 0).sum()) + (ends > 0)
    floor = np.log10(tokens + 0.1 * (distinct + 1))
    logs = np.log10(common + 0.1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for block in hashed_words(batch.column(2)):
                rows = len(block.bounds) - 1
                leaves, features, owner = _examples(block, frequent)
                places = _places(block.words, frequent)
                words = np.repeat(np.arange(rows), np.diff(block.bounds))
                hit = places >= 0
                for column, values in zip(columns, (
                        np.diff(block.bounds) + 1, np.bincount(words[hit], common[places[hit]] > 0, rows),
                        np.bincount(words[hit], logs[places[hit]], rows),
                        np.bincount(owner, log_probabilities(weights.value, tree, leaves, features), rows) / np.log(10))):
                    column.append(values.astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), *[pa.array(np.concatenate(c) if c else [], pa.float64()) for c in columns]],
                                             ["key", "doc_id", "learn", "n", "seen", "base", "head"])

    scored = docs.select("key", "doc_id", "text", "learn").mapInArrow(
        run, "key long, doc_id long, learn boolean, n double, seen double, base double, head double")
    scored = stored(scored, "scored-texts")
    copies = scored.groupBy("key").agg(F.count("*").alias("copies"))  # repeated rows have added up in the rare words' sums
    rare = copies.join(rare, "key").select("key", *[(F.col(c) / F.col("copies")).alias(c) for c in ("logs", "known", "model")])
    rows = scored.join(rare, "key", "left")
    end_log = float(np.log10(ends + 0.1))
    return rows.select(
        "doc_id", "learn", F.col("n").cast("long").alias("n_tokens"),
        F.round(F.col("seen") + F.coalesce("known", F.lit(0.0)) + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("logs", F.lit(0.0)) + end_log - F.col("n") * float(floor)).alias("base_score"),
        (F.col("head") + F.coalesce("model", F.lit(0.0))).alias("score"))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document, learnt from those outside the held-out tenth."""
    documents = read_table(spark, root, "documents").withColumn("learn", ~in_holdout("doc_id", 10))
    return score_texts(documents).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
