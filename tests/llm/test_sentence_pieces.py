"""Piece encoding and decoding against the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from riverbed.llm.sentence_pieces import PieceModel, decode_texts, document_piece_round_trips, encode_texts, read_model
from riverbed.sources.tables import read_table

# Invented fragments that are hard to cut: runs of spaces, written-out control pieces, letters without a piece.
FRAGMENTS = ["a", "b", "ab", " ", "  ", "\n", "\t", "▁", "é", "ﬁ", "<s>", "<0x0A>", "</s>", "<unk>", "12", "...",
             "\x00", " ", "中文", "😀", "́", "aaaaaaa", "the", "ing", "'s", "İ"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def made_texts(n: int) -> list:
    rng = random.Random(1)
    return [None, "", " ", "   ", *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(n))]


def test_ids_equal_the_library(library):
    texts = [*made_texts(8000), "x" * 30_000, "word " * 5000, "thequickbrownfox" * 300]
    encoder = PieceModel(read_model()).encoder()
    got = [x for ids, sizes in encoder.encode(texts) for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert [x.tolist() for x in got] == [library.encode(text or "") for text in texts]


def test_columns_round_trip_as_in_the_library(spark, library):
    texts = made_texts(300)
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids binary")
    tokens = encode_texts(docs, read_model())
    assert tokens.columns == ["doc_id", "text", "token_ids"]
    back = {r.doc_id: r.text for r in decode_texts(tokens.drop("text"), read_model()).collect()}
    assert back == {i: library.decode(library.encode(t or "")) for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), read_model()).count() == 0


def test_documents_keep_all_their_pieces(spark, data_root, library):
    base = f"{data_root}/sf0.001"
    got = {r.doc_id: r.n_tokens for r in document_piece_round_trips(spark, base).collect()}
    rows = read_table(spark, base, "documents").select("doc_id", "text").collect()
    assert got == {r.doc_id: len(library.encode(r.text or "")) for r in rows}


def test_other_kinds_of_models_are_refused():
    with pytest.raises(Exception):
        PieceModel(b"not a model")
