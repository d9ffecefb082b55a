"""Toxic texts by logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learning gives each weight its own rate and drives most of them to
exactly zero, so a model is a short list of weights.  A feature counts once per
text: one insult weighs the same in a short text and in a long one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.chunks import ChunkEncoder, kept_by_worker, small_batches
from riverbed.llm.samples import id_remainder, sample_per_class
from riverbed.sources.tables import read_table

HASH_BITS = 22
WORDS = regex.compile(r"[\p{L}\p{N}]+")
# Which later word joins a word in a feature (0: the word alone): words, pairs, and pairs that skip one.
REACHES = (0, 1, 2)
TOXIC_FROM = 0.3


def word_hasher() -> ChunkEncoder:
    """The hashes of a text's words in lower case."""
    def hashes(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [WORDS.findall(chunk.lower()) for chunk in chunks]
        return (np.array([zlib.crc32(word.encode()) for words in found for word in words], np.uint32),
                np.array([len(words) for words in found], np.int64))
    return ChunkEncoder(lambda text: text.replace("\n", " ").split(" "), hashes)


def features(words: np.ndarray, reach: int) -> np.ndarray:
    """The feature of each word with the word ``reach`` places later; the last ones have none."""
    mixed = words[:len(words) - reach].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    if reach:
        mixed = (mixed ^ words[reach:]) * np.uint64(0xC2B2AE3D27D4EB4F + 2 * reach)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


class Ftrl:
    """FTRL-proximal logistic regression with a bias in the last place."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == 1 << HASH_BITS, 0, self.l1)
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / (
            (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        rate = (np.sqrt(self.n[at] + gradient ** 2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - rate * w
        self.n[at] += gradient ** 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = 8000,
                 passes: int = 5) -> dict[int, float]:
    """Weights by feature (the bias under 2 ** HASH_BITS) from ``docs`` and ``labels`` (doc_id, toxic 0 or 1).

    Learns from the whole texts of up to ``texts_per_class`` labelled rows of
    each class; this bounded sample is one task's work.  Equal texts count once.
    Without texts of both classes there is nothing to learn and no weight.
    """
    small_batches(docs.sparkSession)
    chosen = sample_per_class(labels, "toxic", texts_per_class)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
              .select("text", "toxic", F.xxhash64("text").alias("hash")))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher, rows, seen = Ftrl(), word_hasher(), [], set()
        for batch in batches:
            at = 0
            texts, labels, hashes = (batch.column(i).to_pylist() for i in range(3))
            for ids, sizes in hasher.encode(texts):
                for words in np.split(ids, np.cumsum(sizes)[:-1]):
                    if hashes[at] not in seen:
                        seen.add(hashes[at])
                        own = np.unique(np.concatenate([features(words, reach) for reach in REACHES]))
                        rows.append((np.append(own, 1 << HASH_BITS).astype(np.int32), labels[at]))
                    at += 1
        for _ in range(passes if len({label for _, label in rows}) > 1 else 0):
            for own, label in rows:
                model.learn(own, label)
        weights = model.weights(np.arange(len(model.z)))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])

    found = sample.repartition(1).sortWithinPartitions("hash").mapInArrow(train, "feature long, weight double")
    return {row.feature: row.weight for row in found.collect()}


def toxicity(weights: dict[int, float]):
    """A column function: how likely each text is toxic, from 0 to 1; null and empty texts get the bias alone."""
    key, bias = uuid.uuid4().hex, weights.get(1 << HASH_BITS, 0.0)

    def prepared() -> tuple[ChunkEncoder, np.ndarray]:
        dense = np.zeros(1 << HASH_BITS, np.float32)
        for feature, weight in weights.items():
            dense[feature:feature + 1] = weight
        return word_hasher(), dense

    @F.arrow_udf("double")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, dense = kept_by_worker(("toxicity", key), prepared)
        for texts in batches:
            scores = [np.empty(0)]
            for words, sizes in hasher.encode(texts.to_pylist()):
                owner, hits = np.repeat(np.arange(len(sizes)), sizes), []
                for reach in REACHES:
                    found = features(words, reach)
                    at = np.flatnonzero(dense[found])
                    at = at[owner[at] == owner[at + reach]]
                    hits.append((owner[at] << HASH_BITS) | found[at])
                hits = np.unique(np.concatenate(hits))
                total = np.bincount(hits >> HASH_BITS, dense[hits & ((1 << HASH_BITS) - 1)], len(sizes))
                scores.append(1 / (1 + np.exp(-np.clip(total + bias, -30, 30))))
            yield pa.array(np.concatenate(scores))
    return column.asNondeterministic()


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text of ``documents``; the labels of a quarter of the rows are never learned."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(4) == 2
    weights = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(weights)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` (doc_id, toxic) does not find toxic.

    All rows stay where the labels do not name texts of both classes: nothing tells toxic ones then.
    """
    weights = fit_toxicity(docs, labels)
    if not weights:
        return docs
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    return docs.select(row, toxicity(weights)("text").alias("score")).where(
        F.col("score") < TOXIC_FROM).select("row.*")
