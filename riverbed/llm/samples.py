"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` distinct ids of each class (doc_id, ``label``), picked by a hash of the id.

    Rows with a null id or label are left out; an id with several labels keeps
    the least.  Hashes spread evenly, so the share of a class that is about
    twice the sample holds it, and only that share is sorted.
    """
    rows = rows.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.min(label).alias(label))
    sizes = rows.groupBy(label).agg(F.count("*").alias("size"))
    order = Window.partitionBy(label).orderBy("hash", "doc_id")
    share = F.col("hash") / float(1 << 64) + 0.5
    return (rows.withColumn("hash", F.xxhash64("doc_id")).join(F.broadcast(sizes), label)  # a row for each class
            .where(share * F.col("size") <= 2 * most + 100)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
            .select("doc_id", label))


def id_remainder(divisor: int):
    """The remainder of the CRC-32 of a row's doc_id as text, which splits rows into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % divisor
