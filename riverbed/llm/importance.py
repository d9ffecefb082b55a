"""Importance resampling: draw documents whose words look like those of a target collection.

The words of some texts at a time make an Aho-Corasick dictionary.  Each word is
bounded by spaces in it and carries its CRC-32 and length; one scan of the texts
emits these, and the CRC-32 of two neighbouring words follows from theirs without
touching the text again.  Hashed words and word pairs are counted over the corpus
and over the target; a document's weight is the mean gain of its features, and
the draw adds reproducible noise to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.chunks import small_batches
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table

CHARS_PER_SCAN = 2_000_000
# Lower-cases A-Z and makes a space of every other ASCII character that is neither a letter nor a digit.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Stands between texts as a word of its own; no text holds it once its bytes are cleaned.
_END = "\n"


@lru_cache(4096)
def _shift_table(length: int) -> np.ndarray:
    """What ``length`` more bytes do to a CRC-32, by the CRC's four bytes."""
    zeros, table = bytes(length), np.zeros((4, 256), np.uint32)
    for bit in range(32):
        moved = zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros)
        row, low = table[bit // 8], 1 << bit % 8
        row[low:2 * low] = row[:low] ^ np.uint32(moved)
    return table


def joined_crc32(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each two byte strings in a row, from their own and the second one's length."""
    lengths, which = np.unique(second_length, return_inverse=True)
    tables = np.stack([_shift_table(int(x)) for x in lengths]) if len(lengths) else np.zeros((1, 4, 256), np.uint32)
    moved = second.copy()
    for byte in range(4):
        moved ^= tables[which, byte, first >> np.uint32(8 * byte) & np.uint32(255)]
    return moved


def _scan(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and byte length of every word of the texts, in order; each text ends with a length of zero."""
    cleaned = [text.encode().translate(_WORD_BYTES).decode("latin-1") for text in texts]
    flat = " " + "".join(f"{text} {_END} " for text in cleaned)
    dictionary = ahocorasick.Automaton()
    for word in set(flat.split(" ")) - {"", _END}:
        dictionary.add_word(f" {word} ", len(word) << 32 | zlib.crc32(word.encode("latin-1")))
    dictionary.add_word(f" {_END} ", 0)
    dictionary.make_automaton()
    payloads = np.fromiter(map(itemgetter(1), dictionary.iter(flat)), np.int64)
    return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32


def feature_buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and pairs of neighbouring words, text by text, and how many each text has."""
    crcs, lengths = _scan(texts)
    spaced = joined_crc32(crcs[:-1], np.full(len(crcs) - 1, zlib.crc32(b" "), np.uint32), np.ones(len(crcs) - 1, int))
    found = np.zeros((len(crcs), 2), np.uint32)
    found[:, 0] = crcs
    found[:-1, 1] = joined_crc32(spaced, crcs[1:], lengths[1:])
    word = lengths > 0
    there = np.stack([word, word & np.append(word[1:], False)], axis=1)
    ends = np.cumsum(there.sum(axis=1))[~word]
    return (found[there] % buckets).astype(np.uint16), np.diff(ends, prepend=0)


def with_features(docs: DataFrame, buckets: int, text_col: str = "text", to: str = "features") -> DataFrame:
    """``docs`` with the bucket of each feature as little-endian unsigned 16-bit integers.

    Features are all words and all pairs of neighbouring words, repeats included.
    Texts that are null or hold no word have none.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, some, size = [], [], 0
            texts = batch.to_pylist()
            for i, text in enumerate(texts):
                some.append(text or "")
                size += len(some[-1])
                if size >= CHARS_PER_SCAN or i + 1 == len(texts):
                    found, counts = feature_buckets(some, buckets)
                    out += [x.tobytes() for x in np.split(found.astype("<u2"), np.cumsum(counts)[:-1])]
                    some, size = [], 0
            yield pa.array(out, pa.binary())
    return docs.withColumn(to, features(text_col))


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; every task sends one row for each bucket that it saw."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in featured.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, floored."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: str = "doc_id") -> Column:
    """Reproducible Gumbel noise for each id, in thousandths; null ids share one value."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like(docs: DataFrame, target: DataFrame, run_dir: str, percent: int = 25, least_words: int = 20,
              buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document's doc_id, n_features, weight, score, and its rank among those drawn (else null).

    Both tables have a column text.  ``percent`` of the documents with at least
    ``least_words`` words are drawn, those of the highest scores; ties go to the
    smaller doc_id.  Without a feature the weight is zero.  Features are found
    once and kept in ``run_dir``.
    """
    with_features(docs.select("doc_id", "text"), buckets).drop("text").write.parquet(f"{run_dir}/features")
    featured = docs.sparkSession.read.parquet(f"{run_dir}/features")
    gains = bucket_gains(bucket_counts(featured, buckets),
                         bucket_counts(with_features(target.select("text"), buckets), buckets))

    @F.arrow_udf("long")
    def mean_gain(rows: pa.Array) -> pa.Array:
        found = (np.frombuffer(row.as_py(), "<u2") for row in rows)
        return pa.array([int(gains[x].sum()) // max(1, len(x)) for x in found], pa.int64())

    scored = featured.select("doc_id", F.expr("octet_length(features) div 2").alias("n_features"),
                             mean_gain("features").alias("weight")).withColumn("score", F.col("weight") + noise(seed))
    # w words make 2w - 1 features
    scored = scored.withColumn("eligible", F.col("n_features") >= 2 * least_words - 1)
    # scores are whole numbers within a fixed range, so there are few of them however many the documents
    sizes = scored.where("eligible").groupBy("score").agg(F.count("*").alias("size"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("score").alias("_score"), F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("before"),
                         F.floor(F.sum("size").over(Window.partitionBy()) * percent / 100).alias("quota"))
    among = F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    place = F.when(F.col("eligible"), F.col("before") + among)
    return scored.join(F.broadcast(sizes), F.col("score") == F.col("_score"), "left").withColumn(
        "place", place).select("doc_id", "n_features", "weight", "score",
                               F.when(F.col("place") <= F.col("quota"), F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of ``documents``, drawn to resemble the texts of ``benchmark``."""
    return draw_like(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                     new_run_dir(spark, "importance"))
