"""Byte-pair encoding and decoding in numpy.

The symbols of many words lie in one flat array.  In each round every word's
lowest-ranked pair, found by binary search over the sorted pair keys, is merged
wherever it occurs; words without a known pair leave the array.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.llm.chunks import (ChunkEncoder, binary_array, byte_letters, chunk_text, kept_by_worker,
                                 read_definition, small_batches, spaced_chunks, spans)
from riverbed.sources.tables import read_table

# How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int64).max


class BytePairs:
    """A byte-level vocabulary and how its symbols merge."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        vocabulary = content["model"]["vocab"]
        letters = byte_letters()
        self.specials = {x["content"]: x["id"] for x in content["added_tokens"]}
        self._size = max(*vocabulary.values(), *self.specials.values()) + 1
        self._byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._byte_ids[byte] = vocabulary[letter]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"]]
        keys = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in pairs], np.int64)
        ranks = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[ranks], ranks
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._words = regex.compile(WORD_PATTERN)
        self._special = regex.compile("(" + ("|".join(map(regex.escape, self.specials)) or "(?!)") + ")")

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The rank of each symbol with its successor in the same word."""
        ranks = np.full(len(symbols), NO_PAIR)
        keys = symbols[:-1] * self._size + symbols[1:]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = (self._keys[at] == keys) & (words[:-1] == words[1:])
        ranks[:-1][known] = self._ranks[at[known]]
        return ranks

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word; no word is empty."""
        done: list[np.ndarray] = [None] * len(words)
        symbols = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(x) for x in words])
        while len(symbols):
            ranks = self._pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(symbols))
            over = lowest == NO_PAIR
            for start, size in zip(starts[over].tolist(), sizes[over].tolist()):
                done[owner[start]] = symbols[start:start + size]
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != NO_PAIR))
            # in a run of one repeated symbol every second pair is merged
            run = np.diff(at, prepend=-2) != 1
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self._merged[ranks[at]]
            keep = np.repeat(~over, sizes)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return done

    def encode_chunks(self, chunks: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, and how many each has; distinct words are merged once."""
        # parts of chunks: special tokens first, then words in the order they appear
        numbers: dict = {(special,): i for i, special in enumerate(self.specials)}
        parts, per_chunk = array("q"), array("q")
        for chunk in map(chunk_text, chunks):
            before = len(parts)
            for i, piece in enumerate(self._special.split(chunk)):
                words = [(piece,)] if i % 2 else self._words.findall(piece)
                parts.extend([numbers.setdefault(word, len(numbers)) for word in words])
            per_chunk.append(len(parts) - before)
        merged = [np.array([i]) for i in self.specials.values()]
        merged += self.merge_words([word.encode() for word in islice(numbers, len(merged), None)])
        sizes = np.array([len(x) for x in merged], np.int64)
        order = np.array(parts, np.int64)
        ids = np.concatenate([*merged, np.empty(0, np.int64)])[spans((np.cumsum(sizes) - sizes)[order], sizes[order])]
        ends = np.concatenate([[0], np.cumsum(sizes[order])])[np.cumsum(np.array(per_chunk, np.int64))]
        return ids, np.diff(ends, prepend=0)

    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(spaced_chunks(list(self.specials)), self.encode_chunks)


@lru_cache(1)
def token_bytes(definition: str) -> list[bytes]:
    """What each id of a vocabulary stands for."""
    content, letters = json.loads(definition), byte_letters()
    specials = {x["id"]: x["content"].encode() for x in content["added_tokens"]}
    tokens = {number: bytes(map(letters.__getitem__, token)) for token, number in content["model"]["vocab"].items()
              if number not in specials} | specials
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decode(ids: np.ndarray, definition: str) -> str:
    """The text of some ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(token_bytes(definition).__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text as little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids.  Null and empty texts
    have no ids; a column named ``to`` is replaced.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_by_worker(("byte pairs", hash(definition)), lambda: BytePairs(definition).encoder())
        for texts in batches:
            parts = [binary_array(ids.astype("<u4"), sizes) for ids, sizes in encoder.encode(texts.to_pylist())]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
    return docs.withColumn(to, encode(text_col))


def decode_texts(tokens: DataFrame, definition: str, ids_col: str = "token_ids", to: str = "text") -> DataFrame:
    """``tokens`` with the text of each row's ids, special tokens included; null ids give an empty text."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([decode(np.frombuffer(row.as_py() or b"", "<u4"), definition) for row in rows], pa.string())
    return tokens.withColumn(to, texts(ids_col))


@F.arrow_udf(StringType())
def ids_sha256(rows: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids as decimal numbers joined by commas."""
    return pa.array([hashlib.sha256(",".join(map(str, np.frombuffer(x, "<u4").tolist())).encode()).hexdigest()
                     for x in (row.as_py() for row in rows)], pa.string())


def document_round_trips(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``: ids and decoded text as digests."""
    definition = read_definition(tokenizer_dir, "byte_bpe_50k.json")
    tokens = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), definition)
    return decode_texts(tokens.drop("text"), definition).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
