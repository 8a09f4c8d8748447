"""Packing, piece encoding and token totals against the tokenizer libraries."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm.packing import pack_documents, piece_lengths
from tablelearn.llm.pieces import decode_documents, encode_documents, round_trip_digests
from tablelearn.llm.token_rollup import TokenRollup

TEXTS = [None, "", " ", "  ", "a ", " a", "a  b", "\n", "one two\nthree  four \n five ", "it's 'said' we'll", "日本語 テキスト 🙂",
         "▁ under", "x\x00y\r\n\tz", "a\x85b　c", "<s> </s> <unk> <0x0A>", "aaaaaaaaaaaaaaaaaaaa", "word " * 3000, "one two\nthree  four \n five "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("clash"))


def test_packing_keeps_every_token_once(spark, docs, folder):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    rows = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", max_length=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [int(x) for r in pieces for x in np.frombuffer(r.input_ids, "<u4")]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.doc_tokens == len(ids) for r in pieces)
    assert pack_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_piece_lengths():
    assert piece_lengths(2 * 8 + 5, 8) == [8, 8, 4, 1] and piece_lengths(0, 8) == []


def test_pieces_equal_the_library(docs, folder):
    import sentencepiece

    path = f"{folder}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_documents(docs, path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in decode_documents(encoded, path).collect()}
    for i, text in enumerate(TEXTS):
        expected = model.encode(text or "") + [model.eos_id()]
        assert ids[i] == expected and texts[i] == model.decode(expected)
    digests = {r.doc_id: r for r in round_trip_digests(docs, path).collect()}
    import hashlib
    for i in ids:
        assert digests[i].n_tokens == len(ids[i])
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids[i])).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(texts[i].encode()).hexdigest()
    assert round_trip_digests(docs.limit(0), path).count() == 0


def test_rollup_equals_a_recount(spark, folder, tmp_path):
    ranks = f"{folder}/byte_bpe_50k.tiktoken"
    schema = "doc_id long, text string, source string, lang string, op string, attempt string"
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))

    def commit(batch, rows):
        return rollup.commit(batch, spark.createDataFrame([(*r, "clash") for r in rows], schema), ranks, "v1")

    totals = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in rollup.totals().collect()}
    first = [(1, "one two", "a", "en", "insert"), (2, "one", "a", "en", "insert"), (2, "one", "a", "en", "insert"),
             (3, None, None, "de", "insert"), (None, "one", "b", "en", "insert"), (None, "one", "b", "en", None)]
    assert commit("first", first) and totals() == {("a", "en"): (2, 3), (None, "de"): (1, 0), ("b", "en"): (2, 2)}
    assert not commit("first", first) and totals()[("a", "en")] == (2, 3)
    second = [(1, "one two three", "b", "en", "revise"), (2, None, None, None, "delete"), (9, None, None, None, "delete"), (3, "one", None, "de", "insert")]
    assert commit("second", second) and totals() == {("b", "en"): (3, 5), (None, "de"): (1, 1)}
    assert commit("none", []) and totals() == {("b", "en"): (3, 5), (None, "de"): (1, 1)}
    TokenRollup(spark, str(tmp_path / "rollup"))
    assert totals() == {("b", "en"): (3, 5), (None, "de"): (1, 1)}
