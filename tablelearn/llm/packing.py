"""Packing documents into training sequences by power-of-two decomposition.

A document's token count is written as a sum of powers of two: full-length
pieces first, then one piece per binary digit of the rest. Every piece is a
sequence of its own, so no sequence crosses documents, none needs padding, and
sequences of equal length batch together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.storage import folder_of_tokenizers
from tablelearn.llm.tokens import byte_bpe
from tablelearn.sources.tables import read_table

_PIECES = "doc_id long, start long, length long, doc_tokens long, input_ids binary"
_PIECES_PER_BATCH = 4096


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, ranks_path: str, max_length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per sequence: ``doc_id``, ``start`` (the document's tokens before
    it), ``length`` (a power of two up to ``max_length``), ``doc_tokens``,
    ``input_ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset`` (always 0: a sequence holds one piece). Each document ends with
    ``end_id``. A null or empty text is the end token alone; repeated rows are
    packed once each; a null ``doc_id`` stays null; an empty table gives no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(ranks_path)
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = codec.encode(text.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, max_length):
                    rows.append((doc_id, start, length, total, ids[4 * start: 4 * (start + length)]))
                    start += length
                    if len(rows) == _PIECES_PER_BATCH:
                        yield _batch(rows)
                        rows = []
        if rows:
            yield _batch(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ["doc_id", "start", "length", "doc_tokens", "input_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def write_buckets(sequences: DataFrame, path: str, writers: int = 64) -> None:
    """Write sequences to a new folder with one subfolder per length, for
    readers that draw batches of equal length. Each length is dealt over
    ``writers`` tasks, since one length may hold most of the tokens."""
    deal = F.pmod(F.xxhash64("sequence_id"), F.lit(writers))
    sequences.repartition("length", deal).write.partitionBy("length").parquet(path)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of up to 1,024 tokens, with a
    checksum of each sequence's ids in place of the ids."""
    packed = pack_documents(read_table(spark, root, "documents"), f"{folder_of_tokenizers()}/byte_bpe_50k.tiktoken")
    return packed.select("doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
