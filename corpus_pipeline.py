"""A training corpus from raw documents, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm import exact_dedup, language, packing, simhash, toxicity
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the corpus' languages."""
    return language.drop_unknown_languages(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels does not find toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, new_run_dir(spark, "exact-dedup"))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, new_run_dir(spark, "simhash"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' ids in training sequences."""
    return packing.packed_documents(spark, docs)


STAGES = [("languages", known_languages), ("toxicity", not_toxic), ("exact duplicates", distinct_texts),
          ("near duplicates", no_near_copies), ("packing", sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs, run_dir = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{number}")
        docs = spark.read.parquet(f"{run_dir}/{number}")
    return docs
