"""Packing tokenised documents into sequences of a fixed size.

Documents longer than a window are first cut into full windows; what is left of
each document goes, longest first, into the open window it fits most tightly.
Remainders are dealt to groups of bounded size by a hash, and each group is
packed on its own, so no task sees more than one group and every group leaves
about one window partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.chunks import byte_level_encoder, read_definition, small_batches
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table

PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of the capacities in use."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._used = bytearray(2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, capacity: int, used: int) -> None:
        node = self._leaves + capacity
        self._used[node] = used
        while node > 1:
            node >>= 1
            either = self._used[2 * node] | self._used[2 * node + 1]
            if self._used[node] == either:
                break
            self._used[node] = either

    def put(self, window: int, capacity: int) -> None:
        self._windows[capacity].append(window)
        if len(self._windows[capacity]) == 1:
            self._mark(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``length``."""
        node, used = self._leaves + length, self._used
        if not used[node]:
            while node > 1 and (node & 1 or not used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if used[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        window = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._mark(capacity, 0)
        return window, capacity


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset there of each piece; no piece is longer than ``size``."""
    windows, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, free = 0, OpenWindows(size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take_tightest(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        window, capacity = found
        windows[i], offsets[i] = window, size - capacity
        if capacity > length:
            free.put(window, capacity - length)
    return windows, offsets


def token_pieces(definition: str, size: int, end_id: int):
    """A column function: a text's ids with the end id, cut into full windows and a rest."""
    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_level_encoder(definition)
        for texts in batches:
            starts, lengths, sums, counts = [], [], [], []
            for ids, sizes in encoder.encode(texts.to_pylist()):
                at = 0
                for n in sizes.tolist():
                    own = np.append(ids[at:at + n], np.uint32(end_id)).astype("<u4")
                    at += n
                    cuts = range(0, n + 1, size)
                    starts.extend(cuts)
                    lengths.extend(min(size, n + 1 - cut) for cut in cuts)
                    sums.extend(zlib.crc32(own[cut:cut + size]) for cut in cuts)
                    counts.append(len(cuts))
            offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (starts, lengths, sums)], ["start", "length", "ids_crc32"]))
    return pieces.asNondeterministic()


def pack_documents(docs: DataFrame, definition: str, run_dir: str, size: int = 1024, end_id: int = 0,
                   group_pieces: int = 100_000) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most ``size`` ids.

    Returns one row per piece: doc_id, start and length in its document,
    ids_crc32, doc_tokens, sequence_id, offset there, and padded_length of the
    sequence (``size``, or its own length where that is a power of two).  A
    null or empty text is its end id alone; every row is a document of its own,
    also where rows or ids repeat; other columns are ignored.  No rows give no
    sequences.  The pieces are kept under ``run_dir``, so texts are tokenised once.
    """
    spark = docs.sparkSession
    small_batches(spark)
    cut = docs.select("doc_id", token_pieces(definition, size, end_id)("text").alias("pieces"))
    cut.write.parquet(f"{run_dir}/pieces")
    cut = spark.read.parquet(f"{run_dir}/pieces").withColumn(
        "doc_tokens", F.expr("element_at(pieces, -1).start + element_at(pieces, -1).length"))
    rest = cut.where(f"doc_tokens % {size} != 0").count()
    groups = max(1, -(-rest // group_pieces))
    pieces = cut.select("doc_id", "doc_tokens", F.inline("pieces"))
    full = pieces.where(F.col("length") == size).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        # full windows need no packing; their numbers lie above those of the groups
        (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.lit(size).cast("long").alias("padded_length"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.reset_index(drop=True)
        windows, offsets = best_fit_decreasing(group["length"].to_numpy(), size)
        used = np.bincount(windows, weights=group["length"]).astype(np.int64)
        padded = np.where(used & (used - 1) == 0, used, size)
        group["sequence_id"] = group["group"].to_numpy() * np.int64(1 << 32) + windows
        group["offset"], group["padded_length"] = offsets, padded[windows]
        return group.drop(columns="group")

    left = pieces.where(F.col("length") < size).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "ids_crc32", "doc_tokens", F.monotonically_increasing_id()),
                        F.lit(groups)))
    return full.unionByName(left.groupBy("group").applyInPandas(pack, full.schema))


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 1024 ids from documents tokenised with the byte-level vocabulary."""
    return pack_documents(docs, read_definition(tokenizer_dir, "byte_bpe_50k.json"), new_run_dir(spark, "packing"))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table as packed training sequences, one row per piece."""
    return packed_documents(spark, read_table(spark, sf_dir, "documents"))
