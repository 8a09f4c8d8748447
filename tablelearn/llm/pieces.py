"""SentencePiece encoding and decoding of BPE models by backtracking.

Instead of merging a text's characters step by step, the encoder walks from
left to right and takes the longest vocabulary piece found by an Aho-Corasick
automaton. A piece may follow another only if merging their joined text gives
exactly these two pieces; if none fits, the walk steps back to the next shorter
piece, and a bit field remembers positions that lead nowhere. An encoding whose
neighbours are all compatible is the one that merging would give.

No piece of such a model holds a blank after other characters, so the text is
cut before each run of blanks and the parts' results are remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.storage import folder_of_tokenizers
from tablelearn.sources.tables import read_table

BLANK = "▁"  # how the vocabulary writes a blank
_PARTS = re.compile(" *[^ ]+| +")
REMEMBERED = 250_000


class PieceBpe:
    def __init__(self, model_path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        plain = [i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = model.eos_id()
        self._texts = {i: piece.replace(BLANK, " ") for piece, i in self.ids.items()}
        self._byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece), piece))
        self._automaton.make_automaton()
        self._fits: dict[tuple[str, str], bool] = {}
        self._touching = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self._parts = _Remembered(self._part)
        self._runs = _Remembered(self._run)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored neighbours first, leftmost among equals."""
        parts, never = list(text), -float("inf")
        score = self.scores.get
        joined = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) != never:
            at = joined.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging keeps these neighbours apart and whole (``left`` is empty at a part's start)."""
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= 4 * REMEMBERED:
                self._fits.clear()
            known = self._fits[key] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def pieces(self, text: str) -> list[str]:
        """The model's pieces of ``text`` (blanks written as in the vocabulary);
        a character outside the vocabulary stands alone."""
        if text in self.ids and self._compatible("", text):
            return [text]
        found: list[list[str]] = [[character] for character in text]
        for last, (length, piece) in self._automaton.iter(text):
            found[last - length + 1].append(piece)  # ever longer, as the end moves right
        chosen: list[str] = []
        tried: list[int] = []  # candidates of each chosen piece's position still left
        at, left, failed = 0, len(found[0]) if text else 0, 0
        while at < len(text):
            while left:
                left -= 1
                piece = found[at][left]
                end = at + len(piece)
                if not failed >> end & 1 and self._compatible(chosen[-1] if chosen else "", piece):
                    chosen.append(piece)
                    tried.append(left)
                    at, left = end, len(found[end]) if end < len(text) else 0
                    break
            else:
                failed |= 1 << at
                at -= len(chosen.pop())
                left = tried.pop()
        return chosen

    def _run(self, run: str) -> tuple[str, int, str]:
        """A run's ids as text (a blank before each), their number, and the decoded text."""
        ids: list[int] = []
        for piece in self.pieces(run):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return "".join([f" {i}" for i in ids]), len(ids), self._decoded(ids)

    def _part(self, part: str) -> tuple[str, int, str]:
        """As :meth:`_run`, for a word with the blanks before it. No piece can
        cross two characters that touch in no piece, so the word is cut there."""
        part = part.replace(" ", BLANK)
        cuts = [i for i, pair in enumerate(zip(part, part[1:]), 1) if pair not in self._touching]
        if not cuts:
            return self._runs[part]
        runs = [self._runs[part[a:b]] for a, b in zip([0, *cuts], [*cuts, len(part)])]
        return "".join([r[0] for r in runs]), sum([r[1] for r in runs]), "".join([r[2] for r in runs])

    def _decoded(self, ids: list[int]) -> str:
        out = b"".join(bytes([self._byte_of[i]]) if i in self._byte_of else self._texts.get(i, "").encode() for i in ids)
        return out.decode("utf-8", "replace")

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(BLANK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return _PARTS.findall(" " + text)
        return [" " + word for word in text.split(" ")]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, with the end id."""
        return [int(i) for part in self._cut(text) for i in self._parts[part][0].split()] + [self.end_id]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the blank that encoding puts before a text is taken away."""
        return self._decoded(ids).removeprefix(" ")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids as decimal text, SHA-256 of the text decoded from them."""
        parts = [self._parts[part] for part in self._cut(text)]
        ids = "".join([part[0] for part in parts]) + f" {self.end_id}"
        decoded = "".join([part[2] for part in parts]).removeprefix(" ")
        return (sum([part[1] for part in parts]) + 1, hashlib.sha256(ids[1:].encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())


class _Remembered(dict):
    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, part: str):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self.compute(part)
        if len(part) < 64:
            self[part] = value
        return value


@lru_cache(maxsize=2)
def piece_bpe(model_path: str) -> PieceBpe:
    """One encoder per Python worker and model file."""
    return PieceBpe(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array, the end id last) of every whole text. A
    null text counts as empty and gives the end id alone; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_bpe(model_path)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows made by :func:`encode_documents`; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_bpe(model_path)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` (the end id included), ``ids_sha256`` of the
    ids as decimals joined by blanks, and ``decoded_sha256`` of the text decoded
    from them. Encodes and decodes as the two operators above do, without
    moving the ids out of the task. Null texts count as empty."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_bpe(model_path)
        for batch in batches:
            counts, ids, decoded = zip(*[codec.digest(text.as_py() or "") for text in batch.column(1)]) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the 32,000-piece model and decoded again, as digests."""
    return round_trip_digests(read_table(spark, root, "documents"), f"{folder_of_tokenizers()}/piece_bpe_32k.model")
