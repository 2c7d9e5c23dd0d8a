"""SentencePiece ids against the library, with whole texts and odd ones made up for the test."""

from __future__ import annotations

import random
from array import array

import pytest

from registrylake.llm import piece_bpe, queries

ALPHABET = "ab thein▁\n\t  é漢字😀<s>0x41..²'"


@pytest.fixture(scope="module")
def encoder():
    return piece_bpe.PieceEncoder(queries.vocabulary("piece_bpe_32k.model"))


def by_library(encoder, texts):
    return [array("I", ids).tobytes() for ids in encoder.library.encode(texts, add_bos=True, add_eos=True)]


def test_ids_equal_the_librarys(encoder):
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    texts += ["", " ", "x" * 50_000, " " * 5000, "word " * 20_000, "\x00\x01", "</s> <unk> <0x41>"]
    assert encoder.encode(texts) == by_library(encoder, texts)


def test_remembered_parts_keep_their_ids(encoder, monkeypatch):
    monkeypatch.setattr(piece_bpe, "_REMEMBERED", 3)
    texts = [f"word{n % 7} again, and again {n % 5}" for n in range(50)]
    assert [encoder.encode([t])[0] for t in texts] == by_library(encoder, texts)


def test_wrong_merges_are_refused():
    encoder = piece_bpe.PieceEncoder(queries.vocabulary("piece_bpe_32k.model"))
    encoder._order = {}
    with pytest.raises(ValueError):
        encoder.encode(["the house"])


def test_tables_keep_rows_and_texts(spark, encoder):
    rows = [(1, "The house. ", "x"), (1, "The house. ", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = piece_bpe.encode_pieces(docs, queries.vocabulary("piece_bpe_32k.model")).collect()
    assert sorted(r["tokens"]["decoded"] for r in got) == ["", "", "The house. ", "The house. "]
    assert [bytes(r["tokens"]["ids"]) for r in got] == by_library(encoder, [r["text"] or "" for r in got])
    assert piece_bpe.encode_pieces(docs.limit(0), queries.vocabulary("piece_bpe_32k.model")).collect() == []
