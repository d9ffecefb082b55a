"""Tokenising whole texts by their distinct chunks.

A tokenizer that never joins characters across a space gives the same ids for
a text as for its space-separated chunks one after the other.  Most chunks of a
corpus repeat, so each distinct one is tokenised once per task and the ids of a
text are gathered with numpy.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import islice
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# A space before a visible character opens a new piece in byte-level
# pre-tokenisers, whatever stands before it.
_OPENING_SPACE = re.compile(r" (?=\S)")
# A word of Latin-1 letters and the ASCII signs after it, without apostrophes, which can join letters.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
CHARS_PER_ROUND = 1_000_000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges [start, start + length), one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - before, lengths)


class _Numbering(dict):
    """Gives each new chunk the next number and remembers the new ones."""

    def __init__(self, known=()):
        super().__init__(known)
        self.fresh = []

    def __missing__(self, chunk):
        number = self[chunk] = len(self)
        self.fresh.append(chunk)
        return number


class ChunkEncoder:
    """Ids of texts from the ids of their chunks.

    ``split`` cuts a text into hashable chunks; ``encode`` returns the ids of a
    list of chunks, one after the other, and how many each has.  When more than
    ``limit`` chunks are known, the later half is forgotten: common chunks come
    early, memory stays bounded, and no result changes.
    """

    def __init__(self, split: Callable[[str], list], encode: Callable[[list], tuple[np.ndarray, np.ndarray]],
                 limit: int = 400_000):
        self._split, self._encode, self._limit = split, encode, limit
        self._known, self._ids = _Numbering(), array("I")
        self._starts, self._lengths = array("q"), array("q")

    def _forget(self) -> None:
        kept = self._limit // 2
        self._known = _Numbering(islice(self._known.items(), kept))
        del self._ids[self._starts[kept]:], self._starts[kept:], self._lengths[kept:]

    def _learn(self) -> None:
        fresh, self._known.fresh = self._known.fresh, []
        if fresh:
            ids, lengths = self._encode(fresh)
            self._starts.frombytes((np.cumsum(lengths) - lengths + len(self._ids)).astype(np.int64).tobytes())
            self._lengths.frombytes(lengths.astype(np.int64).tobytes())
            self._ids.frombytes(ids.astype(np.uint32).tobytes())

    def _round(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > self._limit:
            self._forget()
        look_up, numbers, counts = self._known.__getitem__, array("q"), []
        for text in texts:
            chunks = self._split(text)
            numbers.extend(map(look_up, chunks))
            counts.append(len(chunks))
        self._learn()
        chosen = np.frombuffer(numbers, np.int64) if numbers else np.empty(0, np.int64)
        lengths = np.array(self._lengths, np.int64)[chosen]
        starts = np.array(self._starts, np.int64)[chosen]
        ids = np.array(self._ids, np.uint32)[spans(starts, lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return ids, np.diff(ends, prepend=0)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time, in order: all their ids, and how many each has."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= CHARS_PER_ROUND:
                yield self._round(some)
                some, size = [], 0
        if some:
            yield self._round(some)


def load_tokenizer(definition: str):
    """A tokenizer of the tokenizers library from its JSON, without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def read_definition(folder: str | None, name: str) -> str:
    """The text of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def spaced_chunks(specials: Sequence[str] = ()) -> Callable[[str], list]:
    """Splits for byte-level vocabularies, where a space belongs to the word after it.

    The first chunk has no space before it and is marked by a tuple.  A text
    that holds a special token stays whole: white space before such a token
    is cut differently.
    """
    def split(text: str) -> list:
        if any(special in text for special in specials):
            return [(text,)]
        chunks = _OPENING_SPACE.split(text)
        chunks[0] = (chunks[0],)
        return chunks
    return split


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def chunk_text(chunk: str | tuple[str]) -> str:
    return chunk[0] if isinstance(chunk, tuple) else " " + chunk


def library_chunks(tokenizer, text_of: Callable[[Any], str] = str, together: int = 32):
    """Encodes lists of chunks with a tokenizer of the tokenizers library.

    Its cost lies in the calls, so many chunks are passed as one text with a
    special token between them.
    """
    specials = {str(token.content): number for number, token in tokenizer.get_added_tokens_decoder().items()}
    mark, mark_id = next(iter(specials.items()))

    def encode(chunks: list) -> tuple[np.ndarray, np.ndarray]:
        texts = list(map(text_of, chunks))
        # chunks that hold a special token themselves are encoded alone
        odd = [i for i, text in enumerate(texts) if any(special in text for special in specials)]
        alone = {i: tokenizer.encode(texts[i], add_special_tokens=False).ids for i in odd}
        for i in odd:
            texts[i] = ""
        joined = [mark.join(texts[i:i + together]) + mark for i in range(0, len(texts), together)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(
            joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark_id)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if odd:
            firsts = np.cumsum(lengths) - lengths
            ids = np.insert(ids, np.repeat(firsts[odd], [len(alone[i]) for i in odd]),
                            [x for i in odd for x in alone[i]]).astype(np.uint32)
            lengths[odd] = [len(alone[i]) for i in odd]
        return ids, lengths
    return encode


def plain_words_first(tokenizer, others: Callable[[list], tuple[np.ndarray, np.ndarray]],
                      before: str = "", normal: Callable[[str], str] = str):
    """Encodes plain words with the tokenizer's model alone, at a fraction of the cost, and leaves ``others`` the rest.

    Such a word and the signs after it are the pieces that the model would be
    given.  ``before`` stands before each word; ``normal`` is what the
    tokenizer's normaliser does to its letters.
    """
    model, letters = tokenizer.model, {byte: letter for letter, byte in byte_letters().items()}
    before = before.translate(letters)

    def pieces(text: str) -> list[int]:
        return [token.id for token in model.tokenize(text)]
    pieces_of_signs = lru_cache(10_000)(pieces)

    def encode(chunks: list) -> tuple[np.ndarray, np.ndarray]:
        ids, ends, odd = array("I"), array("q", [0]), []
        for i, chunk in enumerate(chunks):
            found = _PLAIN_WORD.fullmatch(chunk) if isinstance(chunk, str) else None
            if found:
                word, signs = found.groups()
                word = normal(word)
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(letters)
                ids.extend(pieces(before + word))
                if signs:
                    ids.extend(pieces_of_signs(signs))
            else:
                odd.append(i)
            ends.append(len(ids))
        ids, lengths = np.array(ids, np.uint32), np.diff(np.array(ends, np.int64))
        if odd:
            more, sizes = others([chunks[i] for i in odd])
            ids = np.insert(ids, np.repeat((np.cumsum(lengths) - lengths)[odd], sizes), more)
            lengths[odd] = sizes
        return ids, lengths
    return encode


def kept_by_worker(key: Any, make: Callable[[], Any]) -> Any:
    """An object that a Python worker makes once and keeps for its later tasks.

    Only the last one is kept, so workers do not fill up with those of past jobs.
    """
    kept = sys.modules.setdefault("_object_of_this_worker", ModuleType("_object_of_this_worker")).__dict__
    if kept.get("key") != key:
        kept["made"] = None
        pa.default_memory_pool().release_unused()
        kept.update(key=key, made=make())
    return kept["made"]


def small_batches(spark: SparkSession) -> None:
    """Bound the texts that a Python worker holds at once; texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def byte_level_encoder(definition: str) -> ChunkEncoder:
    """Encodes as the given byte-level tokenizer does, special tokens in texts included."""
    def make() -> ChunkEncoder:
        tokenizer = load_tokenizer(definition)
        specials = [str(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        return ChunkEncoder(spaced_chunks(specials), plain_words_first(
            tokenizer, library_chunks(tokenizer, chunk_text), before=" "))
    return kept_by_worker(("byte level", hash(definition)), make)


def word_level_encoder(definition: str) -> ChunkEncoder:
    """Encodes as the given tokenizer does, which lowers letters and drops white space between words."""
    def words(text: str) -> list[str]:
        # fewer distinct chunks; special tokens and letters beyond ASCII are left to the tokenizer
        if text.isascii() and "<|" not in text:
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def make() -> ChunkEncoder:
        tokenizer = load_tokenizer(definition)
        return ChunkEncoder(words, plain_words_first(tokenizer, library_chunks(tokenizer), normal=str.lower))
    return kept_by_worker(("word level", hash(definition)), make)


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow array of binary values: the bytes of ``lengths[i]`` items each."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), data]).cast(pa.binary())
