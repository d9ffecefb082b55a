"""Token encoders against the tokenizers library; packing and token files as round trips."""

import random
import zlib

import numpy as np
import pytest

from riverbed.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from riverbed.llm.chunks import byte_level_encoder, load_tokenizer, read_definition, word_level_encoder
from riverbed.llm.packing import best_fit_decreasing, pack_documents
from riverbed.llm.token_files import (CanonicalCode, limited_code_lengths, read_token_files, tokenise,
                                      write_token_files)

# Invented fragments that are hard to cut: white space runs, joining marks, special tokens.
FRAGMENTS = ["a", " ", "  ", "\n", "\t", " \n", "é", "ß", "<|endoftext|>", "<|startoftext|>", "12", "...", "\x1c",
             " ", "中文", "😀", "́", "aaaaaaa", "ing", "\x85", "<|endo", "'s", "İ", " Σ"]


def made_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n)]


def per_text(encoder, texts):
    for ids, sizes in encoder.encode(texts):
        yield from (x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1]))


@pytest.mark.parametrize("name, encoder", [
    ("byte_bpe_50k.json", byte_level_encoder),
    ("word_bpe_49k.json", word_level_encoder),
    ("byte_bpe_50k.json", lambda definition: BytePairs(definition).encoder())])
def test_chunked_encoding_equals_the_library(name, encoder):
    definition = read_definition(None, name)
    texts = made_texts(8000) + ["x" * 30_000, "word " * 5000]
    expected = [x.ids for x in load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)]
    made = encoder(definition)
    assert list(per_text(made, texts)) == expected
    made._limit = 100  # forget and learn again
    assert list(per_text(made, texts[:50])) + list(per_text(made, texts[50:90])) == expected[:90]


def test_decoding_returns_the_text(spark):
    definition = read_definition(None, "byte_bpe_50k.json")
    rows = [(i, text) for i, text in enumerate([None, "", *made_texts(200)])]
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in rows], "doc_id long, text string, token_ids binary")
    tokens = encode_texts(docs, definition)
    assert tokens.columns == ["doc_id", "text", "token_ids"]
    back = decode_texts(tokens.drop("text"), definition).select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in rows}
    assert encode_texts(docs.limit(0), definition).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 0, 34])
    free = limited_code_lengths(counts, 20)
    assert free.tolist() == [0, 8, 8, 7, 6, 5, 4, 3, 2, 0, 1]
    tight = limited_code_lengths(counts, 4)
    assert tight.max() == 4 and (2.0 ** -tight[counts > 0]).sum() <= 1
    assert limited_code_lengths(np.array([0, 7])).tolist() == [0, 1]
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(5, np.int64), 2)


def test_code_round_trip():
    rng = np.random.default_rng(5)
    sizes = np.array([0, 1, 5000, 0, 3, 2048])
    ids = (rng.pareto(1.0, sizes.sum()) * 20).astype(np.int64) % 3000
    code = CanonicalCode(limited_code_lengths(np.bincount(ids), 13))
    data, n_bytes, offsets = code.encode(ids, sizes)
    starts = (np.cumsum(n_bytes) - n_bytes) * 8
    assert code.decode(data, starts, sizes).tolist() == ids.tolist()
    # any id's offset is a place to start from
    assert code.decode(data, np.array([starts[2] + offsets[1 + 700]]), np.array([90])).tolist() == \
        ids[701:791].tolist()


def test_token_files_round_trip(spark, scratch):
    definition = read_definition(None, "word_bpe_49k.json")
    texts = [None, "", "\x01 odd", *made_texts(300), "same same", "same same", "long " * 4000]
    docs = spark.createDataFrame([(3 * i - 50, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokenise(docs.repartition(5), definition, 1).write.parquet(f"{scratch}/ids")
    write_token_files(spark.read.parquet(f"{scratch}/ids"), f"{scratch}/files", ids_per_file=1000)
    got = read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()
    library = load_tokenizer(definition)
    before = 0
    for i, (row, text) in enumerate(zip(got, texts, strict=True)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (3 * i - 50, before, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        before += len(ids)


def test_token_files_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, token_ids binary").write.parquet(f"{scratch}/ids")
    write_token_files(spark.read.parquet(f"{scratch}/ids"), f"{scratch}/files")
    assert read_token_files(spark, f"{scratch}/files").count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = np.array([6, 5, 4, 3, 2, 10])
    windows, offsets = best_fit_decreasing(lengths, 10)
    assert windows.tolist() == [1, 2, 1, 2, 2, 0] and offsets.tolist() == [0, 0, 6, 5, 8, 0]
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 1024, 3000)
    fast, _ = best_fit_decreasing(lengths, 1024)
    free = []
    for i in np.argsort(-lengths, kind="stable"):  # by trying every open window
        fits = [c for c in free if c >= lengths[i]]
        free.remove(min(fits)) if fits else None
        free.append((min(fits) if fits else 1024) - lengths[i])
    assert fast.max() + 1 == len(free)


def test_pieces_hold_each_id_once(spark, scratch):
    definition = read_definition(None, "byte_bpe_50k.json")
    texts = [None, "", *made_texts(400), "w " * 64, "w " * 63, "and so on " * 900]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = pack_documents(docs, definition, scratch, size=64, end_id=0, group_pieces=150).collect()
    library = load_tokenizer(definition)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    padding = 0
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64 and all(p.padded_length == (at if at & (at - 1) == 0 else 64) for p in members)
        padding += members[0].padded_length - at
    assert padding < 4 * 64
