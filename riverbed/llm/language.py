"""The language of a text by character language models.

Each language has an interpolated Kneser-Ney model of the letters in its words.
All languages share one sorted array of n-gram hashes per order, with a column
of probabilities for each language, so one binary search serves them all.  The
language with the lowest cross-entropy per letter wins; a text that fits even
that one worse than known texts do is rejected.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.chunks import ChunkEncoder, kept_by_worker, small_batches
from riverbed.llm.samples import id_remainder, sample_per_class
from riverbed.sources.tables import read_table

UNKNOWN = "und"
ORDER = 4
# Letters of all scripts, for the probability of one never seen.
ALPHABET = 100_000
# Texts shorter than this many letters may stray further from a model.
STEADY_LETTERS = 300
# The share of known texts that sets the limit for rejection, and the nats a
# letter beyond it; the other texts may be junk under a language's label.
USUAL_SHARE = 0.95
MARGIN = 1.0
LETTERS = regex.compile(r"\p{L}+")


def gram_hashes(words: list[str], order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each letter or word end, and of their contexts.

    Both lists go by the length of the n-gram, from 0 to ``order``; a context is
    the n-gram without its last letter.  N-grams reach back into boundary marks
    before the word.  Also returns the letters of each word with its end.
    """
    pad = "\0" * (order - 1)
    codes = np.frombuffer("".join(pad + word + "\0" for word in words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(word) + 1 for word in words], np.int64)
    last = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(words) + 1) * (order - 1), sizes)

    def joined(hashes: list[np.ndarray], back: int) -> np.ndarray:
        mixed = (hashes[-1] ^ (codes[last - back].astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(29))

    grams, contexts = [np.zeros(len(last), np.uint64)], [np.zeros(len(last), np.uint64)] * 2
    for back in range(order):
        grams.append(joined(grams, back))
    for back in range(1, order):
        contexts.append(joined(contexts, back))
    return grams, contexts, sizes


class LetterModels:
    """Kneser-Ney models of several languages from their word counts (lang, word, n)."""

    def __init__(self, counts: pd.DataFrame, order: int = ORDER):
        self.order, self.languages = order, sorted(counts["lang"].unique())
        tables = [self._one_language(own["word"].tolist(), own["n"].to_numpy(np.float64), order)
                  for _, own in counts.groupby("lang", sort=True)]
        # by order: sorted hashes and a column for each language, of n-grams and of contexts
        self._grams = [self._merge([t[0][k] for t in tables], 0.0) for k in range(order)]
        self._contexts = [self._merge([t[1][k] for t in tables], 1.0) for k in range(order)]

    @staticmethod
    def _one_language(words: list[str], n: np.ndarray, order: int):
        grams, contexts, sizes = gram_hashes(words, order)
        weight = np.repeat(n, sizes)
        probabilities, backoffs = [], []
        for k in range(order, 0, -1):
            keys, first, place = np.unique(grams[k], return_index=True, return_inverse=True)
            if k == order:
                count = np.bincount(place, weight)
            else:  # how many different letters stand before the n-gram
                longer = np.unique(grams[k + 1], return_index=True)[1]
                count = np.bincount(place[longer], minlength=len(keys)).astype(np.float64)
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            before, group = np.unique(contexts[k][first], return_inverse=True)
            total, kinds = np.bincount(group, count), np.bincount(group)
            probabilities.append((keys, np.maximum(count - discount, 0) / total[group]))
            backoffs.append((before, discount * kinds / total))
        return probabilities[::-1], backoffs[::-1]

    @staticmethod
    def _merge(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([t[0] for t in tables])) if tables else np.empty(0, np.uint64)
        values = np.full((len(keys) + 1, len(tables)), missing, np.float32)  # the last row: not found
        for column, (own, value) in enumerate(tables):
            values[np.searchsorted(keys, own), column] = value
        return keys, values

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(table[0], keys)
        at[(at < len(table[0])) & (table[0][np.minimum(at, len(table[0]) - 1)] != keys)] = len(table[0])
        return table[1][at]

    def word_costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats of each word in each language, and its letters with the word end."""
        grams, contexts, sizes = gram_hashes(words, self.order)
        p = np.full((len(grams[0]), len(self.languages)), 1 / ALPHABET, np.float32)
        for k in range(1, self.order + 1):
            p = self._look_up(self._grams[k - 1], grams[k]) + self._look_up(self._contexts[k - 1], contexts[k]) * p
        return np.add.reduceat(-np.log(p), np.cumsum(sizes) - sizes, axis=0), sizes

    def encoder(self) -> ChunkEncoder:
        """Costs of the words in each chunk, as the bits of float32 numbers: letters, then each language."""
        width = len(self.languages) + 1

        def costs(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [LETTERS.findall(chunk.lower()) for chunk in chunks]
            numbers: dict[str, int] = {}
            order = [numbers.setdefault(word, len(numbers)) for words in found for word in words]
            out = np.zeros((len(chunks), width), np.float32)
            if order:
                nats, letters = self.word_costs(list(numbers))
                owner = np.repeat(np.arange(len(chunks)), [len(words) for words in found])
                np.add.at(out, owner, np.column_stack([letters, nats]).astype(np.float32)[order])
            return out.view(np.uint32).ravel(), np.full(len(chunks), width)
        return ChunkEncoder(lambda text: text.replace("\n", " ").split(" "), costs)


def text_costs(models: LetterModels, key: str):
    """A column function: letters of each text, and its cross-entropy per letter in each language."""
    width = len(models.languages) + 1

    @F.arrow_udf("struct<letters:double,entropies:array<double>>")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_by_worker(("languages", key), models.encoder)
        for texts in batches:
            sums = [np.empty((0, width))]
            for bits, sizes in encoder.encode(texts.to_pylist()):
                # every text has a chunk, if an empty one
                sums.append(np.add.reduceat(bits.view(np.float32).reshape(-1, width).astype(np.float64),
                                            (np.cumsum(sizes) - sizes) // width, axis=0))
            sums = np.concatenate(sums)
            each = sums[:, 1:] / np.maximum(sums[:, :1], 1)
            offsets = pa.array(np.arange(len(sums) + 1) * (width - 1), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(sums[:, 0]), pa.ListArray.from_arrays(offsets, pa.array(each.ravel()))],
                ["letters", "entropies"])
    return column.asNondeterministic()


def fit_languages(labelled: DataFrame, docs_per_language: int = 1000) -> tuple[LetterModels, dict[str, float]]:
    """Models, and how far texts of each language stray from its usual entropy.

    Learns from the whole texts of up to ``docs_per_language`` rows of
    ``labelled`` (doc_id, text, lang) in each language; one in five of them
    only sets the limits for rejection.
    """
    small_batches(labelled.sparkSession)
    chosen = sample_per_class(labelled, "lang", docs_per_language)
    sample = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    held = id_remainder(1000) % 5 == 1
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = (sample.where(~held).select("lang", words.alias("word")).groupBy("lang", "word")
              .agg(F.count("*").alias("n")).toPandas())
    models = LetterModels(counts)
    if not models.languages:
        return models, {}
    costs = sample.where(held).select("lang", text_costs(models, uuid.uuid4().hex)("text").alias("c")).select(
        "lang", "c.*").where("letters > 0").toPandas()
    usual = {}
    for i, language in enumerate(models.languages):
        own = costs[costs["lang"] == language]
        entropy = np.array([x[i] for x in own["entropies"]])
        if not len(own):
            usual[language] = math.inf, MARGIN
            continue
        middle = float(np.median(entropy))
        strays = (entropy - middle) * np.minimum(1, np.sqrt(own["letters"].to_numpy() / STEADY_LETTERS))
        usual[language] = middle, max(0.0, float(np.quantile(strays, USUAL_SHARE))) + MARGIN
    return models, usual


def detect_languages(docs: DataFrame, fitted: tuple[LetterModels, dict], text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: lang_pred, score (0 to 1), accepted.

    Texts that are null or have no letter are ``und`` with score 0 and not
    accepted, as is everything when no language was learned.  Ties go to the
    first language in alphabetical order.  A column ``language`` is replaced.
    """
    models, usual = fitted
    if not models.languages:
        return docs.withColumn("language", F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                                    F.lit(False).alias("accepted")))
    names = F.array(*(F.lit(x) for x in models.languages))
    middles, strays = (F.array(*(F.lit(float(usual[x][i])) for x in models.languages)) for i in (0, 1))
    cost, best = F.col("language.entropies"), F.array_min("language.entropies")
    at = F.array_position(cost, best).cast("int")
    # the odds of ten letters between languages
    score = 1 / F.aggregate(cost, F.lit(0.0), lambda total, x: total + F.exp(10 * (F.array_min(cost) - x)))
    steady = F.least(F.lit(1.0), F.sqrt(F.col("language.letters") / STEADY_LETTERS))
    fits = (best - F.element_at(middles, at)) * steady <= F.element_at(strays, at)
    known = F.col("language.letters") > 0
    return docs.withColumn("language", text_costs(models, uuid.uuid4().hex)(text_col)).withColumn(
        "language", F.struct(F.when(known, F.element_at(names, at)).otherwise(UNKNOWN).alias("lang_pred"),
                             F.when(known, score).otherwise(0.0).alias("score"),
                             (known & fits).alias("accepted")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every text in ``documents``; one fifth of the rows is never learned from."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder(5) == 0
    return detect_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "language.*")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages named in its ``lang`` column.

    All rows stay where no text has a language: there is nothing to tell them by then.
    """
    fitted = fit_languages(docs)
    if not fitted[0].languages:
        return docs
    found = detect_languages(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text"),
                             fitted)
    return found.where("language.accepted").select("row.*")
