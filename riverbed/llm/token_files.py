"""Token files: the ids of documents under one canonical Huffman code.

A folder of token files holds ``codes`` (each id's code length, from counts
over the whole corpus) and ``blocks``, Parquet files in ascending document
order.  A block is one document: its number of ids, the ids of all documents
before it, the packed code bits, and the bit offset of every 256th id, so that
a block, or a stretch of one, is decoded on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.chunks import binary_array, kept_by_worker, read_definition, small_batches, spans, word_level_encoder
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table

MAX_CODE_BITS = 17
STRETCH = 256
BATCH_IDS = 250_000
BLOCKS = "doc_id long, start long, n_tokens long, bits binary, offsets array<long>"


def limited_code_lengths(counts: np.ndarray, most: int = MAX_CODE_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``most`` bits, by package-merge.

    Ids that never occur get length 0.
    """
    lengths = np.zeros(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    if len(order) <= 1:
        lengths[order] = 1
        return lengths
    if len(order) > 1 << most:
        raise ValueError(f"{len(order)} ids do not fit codes of {most} bits")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(most - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        place = np.argsort(merged, kind="stable")
        level = merged[place]
        is_leaf.append(place < len(leaves))
    take = 2 * len(leaves) - 2
    for chosen in reversed(is_leaf):
        singles = int(chosen[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class CanonicalCode:
    """Encoding and decoding tables of a canonical code given by its lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        width = np.int64(1) << (self.bits - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(width) - width) >> (self.bits - lengths[order])
        rest = (1 << self.bits) - int(width.sum())
        # for each run of bits: the id that its first code stands for, and in the last 5 bits that code's length
        self._entries = np.pad(np.repeat(order << 5 | lengths[order], width), (0, rest), constant_values=1).astype(
            np.uint32)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all documents, bytes of each, and the bit offset of each id in its document."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        first = np.cumsum(sizes) - sizes
        own = np.repeat(ends[first], sizes)
        offsets = ends[:-1] - own
        n_bytes = (ends[first + sizes] - ends[first] + 7) // 8
        at = offsets + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, sizes)
        words = np.zeros((int(n_bytes.sum()) + 3) // 4 + 2, np.uint64)
        if len(ids):
            value = self.codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
            word = at >> 5
            new = np.flatnonzero(np.diff(word, prepend=-1))
            both = np.bitwise_or.reduceat(value, new)
            words[word[new]] |= both >> np.uint64(32)
            words[word[new] + 1] |= both & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").view(np.uint8)[:int(n_bytes.sum())], n_bytes, offsets

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of stretches that start at the given bits; all stretches advance together."""
        padded = np.pad(data, (0, 8)).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-counts, kind="stable")
        at, most = starts[order].astype(np.int64), int(counts.max(initial=0))
        live = np.searchsorted(-counts[order], -np.arange(most), side="left")
        found = np.zeros((most, len(counts)), np.uint32)
        mask, shift = (1 << self.bits) - 1, 32 - self.bits
        for step, n in enumerate(live.tolist()):
            here = at[:n]
            bits = window.take(here >> 3) >> (shift - (here & 7))
            entries = self._entries.take(bits & mask)
            found[step, :n] = entries
            here += entries & 31
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return found.T[place][np.arange(most) < counts[:, None]] >> 5


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive documents of about BATCH_IDS ids together."""
    group = np.cumsum(sizes) // BATCH_IDS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield slice(a, b)


def _ids(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of an array of binary values, and how many each has."""
    rows = [x or b"" for x in array.to_pylist()]
    return np.frombuffer(b"".join(rows), "<u4"), np.array([len(x) // 4 for x in rows], np.int64)


def write_token_files(tokens: DataFrame, path: str, ids_per_file: int = 16_000_000) -> None:
    """Write documents (doc_id, token_ids: little-endian unsigned 32-bit integers) to ``path``.

    ``tokens`` is read three times, so it should be a stored table.  Null ids
    count as none; rows of equal doc_id stay apart, in the order of their length.
    """
    spark = tokens.sparkSession
    tokens = tokens.select("doc_id", "token_ids", F.coalesce(
        F.expr("octet_length(token_ids) div 4"), F.lit(0)).cast("long").alias("n_tokens"))

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = kept_by_worker("count of ids", lambda: np.zeros(0, np.int64))  # lets go of the encoder
        for batch in batches:
            own = np.bincount(_ids(batch.column(0))[0])
            total = np.zeros(max(len(own), len(counts)), np.int64)
            total[:len(counts)] = counts
            total[:len(own)] += own
            counts = total
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    # one row per id of the vocabulary
    counted = (tokens.select("token_ids").mapInArrow(count_ids, "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"]
    lengths = limited_code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id long, bits long").coalesce(
        1).write.parquet(f"{path}/codes")

    files = max(1, -(-int(counts.sum()) // ids_per_file))
    marks = tokens.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [1.0],
                                           max(10_000, 10 * files))).first()[0]
    borders = np.array(marks if files > 1 and marks else [], np.int64)

    @F.arrow_udf("int")
    def file_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, doc_ids.fill_null(-1 << 63).to_numpy()), pa.int32())

    @F.arrow_udf("struct<bits:binary,offsets:array<bigint>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code = kept_by_worker(("code", lengths.tobytes()), lambda: CanonicalCode(lengths))
        for batch in batches:
            bits, offsets = [], []
            sizes = pc.binary_length(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            for part in _slices(sizes):
                ids, n = _ids(batch[part.start:part.stop])
                data, n_bytes, at = code.encode(ids, n)
                bits.append(binary_array(data, n_bytes))
                kept = -(-n // STRETCH)
                first = np.repeat(np.cumsum(n) - n, kept) + spans(np.zeros(len(n), np.int64), kept) * STRETCH
                offsets.append(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()), pa.array(at[first], pa.int64())))
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays(bits) if bits else pa.array([], pa.binary()),
                 pa.concat_arrays(offsets) if offsets else pa.array([], pa.list_(pa.int64()))], ["bits", "offsets"])

    tokens = tokens.withColumn("file", file_of("doc_id"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first_ids = tokens.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("file").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    (tokens.withColumn("block", encode.asNondeterministic()("token_ids")).drop("token_ids")
     .withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
     .join(F.broadcast(first_ids), "file")  # one row per file
     .select("file", "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "block.*")
     .write.partitionBy("file").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens, token_ids."""
    codes = spark.read.schema("id long, bits long").parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.int64)
    lengths[codes["id"].to_numpy(np.int64)] = codes["bits"]

    @F.arrow_udf("binary")
    def decode(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        code = kept_by_worker(("code", lengths.tobytes()), lambda: CanonicalCode(lengths))
        for bits, offsets, n_tokens in batches:
            sizes, out = n_tokens.to_numpy().astype(np.int64), []
            for part in _slices(sizes):
                n, blocks = sizes[part], bits[part.start:part.stop].to_pylist()
                n_bytes = np.array([len(x) for x in blocks], np.int64)
                kept = -(-n // STRETCH)
                place = spans(np.zeros(len(n), np.int64), kept)
                starts = (offsets[part.start:part.stop].flatten().to_numpy()
                          + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, kept))
                counts = np.minimum(STRETCH, np.repeat(n, kept) - place * STRETCH)
                data = np.frombuffer(b"".join(blocks), np.uint8)
                out.append(binary_array(code.decode(data, starts, counts).astype("<u4"), n))
            yield pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select(
        "doc_id", "start", "n_tokens", decode("bits", "offsets", "n_tokens").alias("token_ids"))


def tokenise(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """doc_id and token_ids of each text (null: empty), with ``end_id`` after each document."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_level_encoder(definition)
        for texts in batches:
            parts = []
            for ids, sizes in encoder.encode(texts.to_pylist()):
                parts.append(binary_array(np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
    return docs.select("doc_id", encode("text").alias("token_ids"))


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and report each document read back from them."""
    run_dir = new_run_dir(spark, "token-files")
    definition = read_definition(tokenizer_dir, "word_bpe_49k.json")
    tokenise(read_table(spark, sf_dir, "documents"), definition, 1).write.option(
        "compression", "zstd").parquet(f"{run_dir}/ids")
    write_token_files(spark.read.parquet(f"{run_dir}/ids"), f"{run_dir}/files")
    return read_token_files(spark, f"{run_dir}/files").select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
