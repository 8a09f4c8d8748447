"""Dropping lines that repeat across documents.

A line is known by its key: the line without white space at both ends, A-Z in
lower case. Two Bloom filters find the suspects. The first holds the keys seen
once, the second those met again while the first already had them. Both are cut
into slices by hash: every slice is filled in one task from packed hash values
(eight bytes for a line and batch) and their number grows with the lines. Only
lines that the second filter knows are shuffled for the exact comparison, which
also chooses the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

BLANKS = b" \t\n\x0b\x0c\r"
SHORTEST_KEY = 10

_SLICE_BITS = 1 << 20
_BITS_PER_LINE = 16
# The filter sent to all tasks is at most this many slices (64 MiB). A larger one is folded onto
# itself: it then suspects more lines than repeat, and the exact comparison clears them.
_SENT_SLICES = 512


def line_keys(lines: list[bytes], shortest: int) -> list[bytes | None]:
    """Digests of the keys of UTF-8 ``lines``, None for keys of fewer than ``shortest`` code points."""
    digests: list[bytes | None] = []
    for line in lines:
        key = line.strip(BLANKS)
        if len(key) < shortest or (len(key) < 4 * shortest and not key.isascii() and len(key.decode()) < shortest):
            digests.append(None)
        else:
            digests.append(blake2b(key.lower(), digest_size=16).digest())
    return digests


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _batch_keys(batch: pa.RecordBatch, shortest: int) -> tuple[list[int], list[bytes], np.ndarray]:
    """Every document's distinct line keys: row numbers, digests, and the digests' first eight bytes as numbers."""
    rows: list[int] = []
    digests: list[bytes] = []
    for row, text in enumerate(_texts(batch)):
        own = set(line_keys(text.split(b"\n"), shortest)) - {None}
        rows.extend([row] * len(own))
        digests.extend(own)
    return rows, digests, np.frombuffer(b"".join(digests), dtype="<u8")[::2]


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) & (slices - 1)


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash inside its slice."""
    low = hashes.astype(np.int64)
    return low & (_SLICE_BITS - 1), (low >> 20) & (_SLICE_BITS - 1)


def _packed(batches: Iterator[pa.RecordBatch], slices: int, shortest: int) -> Iterator[pa.RecordBatch]:
    """The distinct hashes of a batch by slice; ``again`` has those of several documents of the batch."""
    for batch in batches:
        hashes, uses = np.unique(_batch_keys(batch, shortest)[2], return_counts=True)
        home = _slice_of(hashes, slices)
        order = np.argsort(home, kind="stable")
        hashes, uses, home = hashes[order], uses[order], home[order]
        names, starts = np.unique(home, return_index=True)
        parts = list(zip(np.split(hashes, starts[1:]), np.split(uses, starts[1:]))) if len(names) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int32()), pa.array([h.tobytes() for h, _ in parts], pa.binary()),
             pa.array([h[n > 1].tobytes() for h, n in parts], pa.binary())], ["slice", "seen", "again"])


def _seen_twice(packs: pa.Table) -> pa.Table:
    """Fill both filters of one slice; the result is the second one."""
    once, twice = np.zeros(_SLICE_BITS, dtype=bool), np.zeros(_SLICE_BITS, dtype=bool)
    for seen, again in zip(packs.column("seen"), packs.column("again")):
        first, second = _places(np.frombuffer(seen.as_buffer(), dtype="<u8"))
        known = once[first] & once[second]
        twice[first[known]] = twice[second[known]] = True
        once[first] = once[second] = True
        for places in _places(np.frombuffer(again.as_buffer(), dtype="<u8")):
            twice[places] = True
    return _filter_row(packs, np.packbits(twice))


def _folded(filters: pa.Table) -> pa.Table:
    bits = np.zeros(_SLICE_BITS // 8, dtype=np.uint8)
    for one in filters.column("bits"):
        bits |= np.frombuffer(one.as_buffer(), dtype=np.uint8)
    return _filter_row(filters, bits)


def _filter_row(group: pa.Table, bits: np.ndarray) -> pa.Table:
    return pa.table({"slice": group.column("slice").slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary())})


def _filter_of_repeats(docs: DataFrame, shortest: int) -> tuple[int, Broadcast]:
    """The number of slices and the second filter, folded to the size that is sent to every task."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.select(F.sum(breaks + 1)).first()[0] or 1
    slices = 1 << max(0, (lines * _BITS_PER_LINE // _SLICE_BITS).bit_length())
    sent = min(slices, _SENT_SLICES)
    packs = docs.mapInArrow(lambda batches: _packed(batches, slices, shortest), "slice int, seen binary, again binary")
    twice = packs.groupBy("slice").applyInArrow(_seen_twice, "slice int, bits binary")
    twice = twice.withColumn("slice", F.col("slice").bitwiseAND(F.lit(sent - 1)))
    table = np.zeros((sent, _SLICE_BITS // 8), dtype=np.uint8)
    for row in twice.groupBy("slice").applyInArrow(_folded, "slice int, bits binary").toLocalIterator():
        table[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return slices, docs.sparkSession.sparkContext.broadcast(table)


def _suspects(docs: DataFrame, shortest: int) -> DataFrame:
    """``doc_id`` and ``key`` of lines that the second filter knows, once for every document."""
    slices, sent = _filter_of_repeats(docs, shortest)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            rows, digests, hashes = _batch_keys(batch, shortest)
            home = _slice_of(hashes, slices) & (len(table) - 1)
            known = np.ones(len(hashes), dtype=bool)
            for place in _places(hashes):
                known &= (table[home, place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
            at = np.flatnonzero(known)
            ids = batch.column("doc_id").take(pa.array(np.asarray(rows, dtype=np.int64)[at]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([digests[i] for i in at], pa.binary())], ["doc_id", "key"])

    return docs.mapInArrow(find, "doc_id long, key binary")


def _lines_to_drop(suspects: DataFrame) -> DataFrame:
    """``doc_id`` and the ``keys`` it loses: those that a smaller ``doc_id`` holds too.

    A key may be in a third of all documents, so it is dealt over many parts by
    document, both when its smallest holder is found and when the holders learn of it.
    """
    parts = max(16, int(suspects.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = suspects.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    held = dealt.groupBy("key", "part").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    key = Window.partitionBy("key")
    held = held.select("key", "part", F.min("least").over(key).alias("least"), F.max("most").over(key).alias("most"))
    repeated = held.filter("least < most").drop("most")
    return dealt.join(repeated, ["key", "part"]).filter("doc_id > least").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_KEY) -> DataFrame:
    """``docs`` (``doc_id``, ``text``; other columns are ignored) without repeated lines.

    A line whose key has at least ``shortest`` code points and occurs in several
    documents stays only in the smallest ``doc_id`` that holds it, there with
    all its repeats. Returns ``doc_id``, ``text`` (the other lines, joined by
    line feeds), ``n_lines`` (before) and ``n_dropped``. A null or empty text is
    one empty line. Rows with the same ``doc_id`` count as one document and are
    returned once each. Lines of rows without a ``doc_id`` all stay and count
    for no other document. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    suspects = stored(_suspects(docs.filter("doc_id IS NOT NULL"), shortest), "suspected-lines")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, losses = [], [], []
            for text, keys in zip(_texts(batch), batch.column("keys").to_pylist()):
                lines = text.split(b"\n")
                gone = set(keys or ())
                kept = [line for line, key in zip(lines, line_keys(lines, shortest)) if key not in gone] if gone else lines
                texts.append(b"\n".join(kept) if gone else text)
                counts.append(len(lines))
                losses.append(len(lines) - len(kept))
            columns = [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(losses, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    known = docs.join(_lines_to_drop(suspects), "doc_id", "left")
    return known.mapInArrow(clean, "doc_id long, text string, n_lines long, n_dropped long")


def deduplicate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document and the digest of what stays of it."""
    clean = drop_repeated_lines(read_table(spark, root, "documents"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
