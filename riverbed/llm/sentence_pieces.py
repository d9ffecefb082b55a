"""SentencePiece encoding and decoding of byte-pair models in numpy.

The symbols of many words lie in one flat array.  In each round every word's pair
of lowest rank is merged wherever it occurs, leftmost first where occurrences
overlap, and the array is compacted, until no pair is left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.byte_pairs import ids_sha256
from riverbed.llm.chunks import ChunkEncoder, binary_array, kept_by_worker, small_batches, spans
from riverbed.sources.tables import read_table

SPACE = "\u2581"  # stands for a space in pieces
NO_PAIR = np.iinfo(np.int64).max
_SPACED = re.compile(" *[^ ]+| +")
# Text that a model must leave alone but for its spaces: a ligature, a full-width letter, runs of spaces.
_PROBE = "  \ufb01 \uff21\u00a0x  "


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, and how they merge.

    Models that rewrite characters, drop spaces, or have unused or user-defined
    pieces are refused.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = reader.get_piece_size()
        special = [reader.is_control(i) or reader.is_unknown(i) for i in range(size)]
        pieces = {reader.id_to_piece(i): i for i in range(size) if not special[i] and not reader.is_byte(i)}
        if (reader.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE) or any(map(reader.is_unused, range(size)))
                or sum(map(reader.is_byte, range(size))) != 256 or any(SPACE in x.lstrip(SPACE) for x in pieces)):
            raise ValueError("not a plain byte-pair model with byte fallback")
        self._size = size
        self._bytes = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        # pieces of higher scores are merged first
        by_score = sorted((x for x in pieces if len(x) > 1), key=lambda x: (-reader.get_score(pieces[x]), pieces[x]))
        pairs = [(pieces[x[:cut]] * size + pieces[x[cut:]], rank) for rank, x in enumerate(by_score)
                 for cut in range(1, len(x)) if x[:cut] in pieces and x[cut:] in pieces]
        self._keys, self._ranks = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self._merged = np.array([pieces[x] for x in by_score], np.int64)
        # a merge that makes an earlier pair possible must not take place everywhere at once
        own = np.full(size, -1)
        own[self._merged] = np.arange(len(self._merged))
        self._one_at_a_time = np.zeros(len(self._merged), bool)
        for part in (self._keys // size, self._keys % size):
            self._one_at_a_time[own[part[self._ranks < own[part]]]] = True
        self._of_letter = np.full(0x110000, -1, np.int32)
        for piece, number in pieces.items():
            if len(piece) == 1:
                self._of_letter[ord(piece)] = number
        # letters that stand side by side in no piece are never merged
        self._inner = np.unique([ord(a) << 21 | ord(b) for x in by_score for a, b in zip(x, x[1:])])

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The rank of each symbol with its successor in the same word."""
        ranks = np.full(len(symbols), NO_PAIR)
        keys = symbols[:-1] * self._size + symbols[1:]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = (self._keys[at] == keys) & (words[:-1] == words[1:])
        ranks[:-1][known] = self._ranks[at[known]]
        return ranks

    def merge_words(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words, and the word of each; ``owner`` numbers the words in ascending order."""
        done = []
        while len(symbols):
            ranks = self._pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(symbols))
            over = np.repeat(lowest == NO_PAIR, sizes)
            done.append((owner[over], symbols[over]))
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & ~over)
            # in a run of one repeated symbol every second pair is merged
            run = np.diff(at, prepend=-2) != 1
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            at = at[~self._one_at_a_time[ranks[at]] | (np.diff(owner[at], prepend=-1) != 0)]
            symbols[at] = self._merged[ranks[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners, pieces = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(owners, kind="stable")
        return pieces[order], owners[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has; a space comes before each."""
        letters = np.frombuffer("".join(SPACE + x.replace(" ", SPACE) for x in words).encode("utf-32-le"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(x) + 1 for x in words])
        symbols = self._of_letter[letters].astype(np.int64)
        apart = np.diff(word, prepend=-1) != 0
        if len(letters):
            apart[1:] |= ~np.isin(letters[:-1] << 21 | letters[1:], self._inner)
        parts = np.cumsum(apart) - 1
        known = symbols >= 0
        pieces, of_part = self.merge_words(symbols[known], parts[known])
        # letters without a piece are parts of their own and become their bytes
        unknown = np.flatnonzero(~known)
        spelled = [chr(x).encode() for x in letters[unknown].tolist()]
        pieces = np.concatenate([pieces, self._bytes[np.frombuffer(b"".join(spelled), np.uint8)]])
        of_part = np.concatenate([of_part, np.repeat(parts[unknown], [len(x) for x in spelled])]).astype(np.int64)
        order = np.argsort(of_part, kind="stable")
        return pieces[order], np.bincount(word[apart][of_part], minlength=len(words))

    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(spaced_words, self.encode_words, limit=150_000)


@lru_cache(1)
def piece_bytes(model: bytes) -> list[bytes]:
    """What each id of a model stands for; control ids stand for nothing."""
    import sentencepiece

    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [b"" if reader.is_control(i) or reader.is_unknown(i) else bytes([int(reader.id_to_piece(i)[1:-1], 16)])
            if reader.is_byte(i) else reader.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(reader.get_piece_size())]


def decode(ids: np.ndarray, model: bytes) -> str:
    """The text of some ids, without the space that encoding puts first."""
    text = b"".join(map(piece_bytes(model).__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def spaced_words(text: str) -> list[str]:
    """The words of a text, each without one space before it; more spaces stay with the word after them."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    if text[0] != " " and text[-1] != " " and "  " not in text:
        return text.split(" ")
    return [word[1:] for word in _SPACED.findall(" " + text)]


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; a column named ``to`` is replaced.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_by_worker(("sentence pieces", hash(model)), lambda: PieceModel(model).encoder())
        for texts in batches:
            parts = [binary_array(ids.astype("<u4"), sizes) for ids, sizes in encoder.encode(texts.to_pylist())]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
    return docs.withColumn(to, encode(text_col))


def decode_texts(tokens: DataFrame, model: bytes, ids_col: str = "token_ids", to: str = "text") -> DataFrame:
    """``tokens`` with the text of each row's ids; control ids give nothing, null ids an empty text."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([decode(np.frombuffer(row.as_py() or b"", "<u4"), model) for row in rows], pa.string())
    return tokens.withColumn(to, texts(ids_col))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_piece_round_trips(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``: ids and decoded text as digests."""
    model = read_model(tokenizer_dir)
    tokens = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return decode_texts(tokens.drop("text"), model).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
