"""Exact duplicates: of equal texts, one row stays.

Texts are equal when they are identical without white space.  A Misra-Gries
sketch finds the digests that may hold many rows; their exact winners, at most
``HEAVY`` rows, are broadcast and settle those groups where the rows lie.  All
other groups are small and meet in an ordinary shuffle.  Everything here is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
# The sketch tracks TRACKED digests, so one that is missed has a vanishing share
# of the rows; the HEAVY most frequent ones are broadcast.
HEAVY, TRACKED = 1000, 65_536


def without_white_space(text: Column) -> Column:
    """The text (null: empty) without spaces, tabs and line ends."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _digested(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the digest of the normalised text and the code points of the original."""
    return docs.withColumns({
        "text_sha256": F.sha2(without_white_space(F.col(text_col)), 256),
        "text_chars": F.coalesce(F.char_length(text_col), F.lit(0)).cast("long")})


def _stored_winners(rows: DataFrame, run_dir: str) -> DataFrame:
    """keep_row, keep_id and group_size of the digests with the most rows.

    ``rows`` (row, doc_id, text_sha256, text_chars) is a stored table.  The
    sketch only proposes digests; sizes and winners are counted exactly.
    """
    frequent = rows.agg(F.expr(f"approx_top_k(text_sha256, {HEAVY}, {TRACKED})").alias("top")).select(
        F.inline("top")).where("count > 1").select(F.col("item").alias("text_sha256"))
    best = F.min(F.struct((-F.col("text_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                          "doc_id", "row"))
    (rows.join(F.broadcast(frequent), "text_sha256")
     .groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("size"))
     .select("text_sha256", F.col("best.row").alias("heavy_row"), F.col("best.doc_id").alias("heavy_id"),
             F.col("best.shorter").alias("heavy_shorter"), F.col("size").alias("heavy_size"))
     .write.parquet(f"{run_dir}/winners"))
    return F.broadcast(rows.sparkSession.read.parquet(f"{run_dir}/winners"))


def _store_digests(docs: DataFrame, text_col: str, run_dir: str) -> DataFrame:
    (_digested(docs.select("doc_id", text_col), text_col)
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_sha256", "text_chars")
     .write.parquet(f"{run_dir}/digests"))
    return docs.sparkSession.read.parquet(f"{run_dir}/digests")


def _best_first() -> tuple[Column, Column]:
    """Of equal texts the longest original stays, then the smallest id; a null id is the largest."""
    return F.desc("text_chars"), F.asc_nulls_last("doc_id")


def exact_duplicates(docs: DataFrame, run_dir: str, text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Null, empty and blank texts are equal to each other.  Exactly one row of a
    group has ``kept``, also where whole rows repeat.  Other columns are
    ignored; no rows give no rows.
    """
    rows = _store_digests(docs, text_col, run_dir)
    joined = rows.join(_stored_winners(rows, run_dir), "text_sha256", "left")
    heavy = joined.where("heavy_row is not null").select(
        "doc_id", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size"),
        (F.col("row") == F.col("heavy_row")).alias("kept"), "text_sha256")
    group = Window.partitionBy("text_sha256")
    ordered = group.orderBy(*_best_first(), "row")
    light = joined.where("heavy_row is null").select(
        "doc_id", F.first("doc_id").over(ordered).alias("keep_id"), F.count("*").over(group).alias("group_size"),
        (F.row_number().over(ordered) == 1).alias("kept"), "text_sha256")
    return heavy.unionByName(light)


def drop_exact_duplicates(docs: DataFrame, run_dir: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows of frequent texts that cannot win are dropped before the shuffle.
    """
    winners = _stored_winners(_store_digests(docs, text_col, run_dir), run_dir)
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("kept_row")
    rows = _digested(docs.select(row, "doc_id", F.col(text_col).alias("text")), "text").drop("text")
    may_win = F.expr("heavy_row is null or (text_chars = -heavy_shorter and doc_id <=> heavy_id)")
    ordered = Window.partitionBy("text_sha256").orderBy(*_best_first())
    return (rows.join(winners, "text_sha256", "left").where(may_win)
            .withColumn("place", F.row_number().over(ordered)).where("place = 1").select("kept_row.*"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which rows of the whole ``documents`` table repeat a text, and which row of each group stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"), new_run_dir(spark, "exact-dedup"))


# The same result in DuckDB.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept,
       text_sha256
FROM t
WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
