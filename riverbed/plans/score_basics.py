"""Row-by-row work on the student score stream: labels, filters, pairs, time text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.timefmt import (epoch_ms_to_wall_text, next_local_midnight_ms,
                                        wall_text_to_epoch_ms)
from riverbed.sources.tables import read_table

# The record fields of a score row (seq and proc_ts are stream metadata).
RECORD_FIELDS = ("name", "id", "subject", "score", "clazz", "tuition", "event_ms", "time_date")


def scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_feed")


def label_math(df: DataFrame) -> DataFrame:
    """Add ``label``: 'math' for the exact subject text 'math', else 'other'."""
    return df.withColumn("label", F.when(F.col("subject") == "math", F.lit("math")).otherwise(F.lit("other")))


def select_branch(labelled: DataFrame, label: str) -> DataFrame:
    return labelled.where(F.col("label") == label)


def score_split_math(spark: SparkSession, base: str) -> DataFrame:
    """Each score row labelled maths or non-maths; a label selects its branch."""
    return label_math(scores(spark, base)).select("seq", "label")


SCORE_SPLIT_MATH_SQL = """
SELECT seq, CASE WHEN subject = 'math' THEN 'math' ELSE 'other' END AS label FROM score_feed
"""


def scores_for_subject(spark: SparkSession, base: str, subject: str = "math") -> DataFrame:
    """Score rows of one subject, by exact text equality (null never matches)."""
    return scores(spark, base).where(F.col("subject") == F.lit(subject))


SCORES_FOR_SUBJECT_SQL = "SELECT * FROM score_feed WHERE subject = 'math'"


def subject_pairs(df: DataFrame) -> DataFrame:
    """One ``(subject, 1)`` pair per row."""
    return df.select("subject", F.lit(1).alias("one"))


def subject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the (subject, 1) pairs per subject; null subjects form one group."""
    return subject_pairs(scores(spark, base)).groupBy("subject").agg(F.sum("one").cast("bigint").alias("rows"))


SUBJECT_COUNTS_SQL = "SELECT subject, count(*) AS rows FROM score_feed GROUP BY subject"


def score_field_names(spark: SparkSession, base: str) -> DataFrame:
    """One row per non-null record field of each score row."""
    names = F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in RECORD_FIELDS])
    present = F.filter(names, lambda x: x.isNotNull())
    return scores(spark, base).select("seq", F.explode(present).alias("field_name"))


SCORE_FIELD_NAMES_SQL = " UNION ALL ".join(
    f"SELECT seq, '{c}' AS field_name FROM score_feed WHERE {c} IS NOT NULL" for c in RECORD_FIELDS)


def score_time_text_check(spark: SparkSession, base: str) -> DataFrame:
    """Event times rendered as UTC+8 text, text times parsed back, and their agreement."""
    ms = F.col("event_ms")
    parsed = wall_text_to_epoch_ms(F.col("time_date"))
    whole_second = ms - F.pmod(ms, F.lit(1000))
    return scores(spark, base).select(
        "seq", epoch_ms_to_wall_text(ms).alias("event_text"), parsed.alias("parsed_ms"),
        F.coalesce(parsed == whole_second, F.lit(False)).alias("consistent"))


SCORE_TIME_TEXT_CHECK_SQL = """
WITH p AS (
  SELECT seq, event_ms,
         strftime(make_timestamp((event_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS event_text,
         CASE WHEN regexp_full_match(time_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_ms(try_strptime(time_date, '%Y-%m-%d %H:%M:%S')) - 28800000 END AS parsed_ms
  FROM score_feed
)
SELECT seq, event_text, parsed_ms,
       coalesce(parsed_ms = event_ms - ((event_ms % 1000) + 1000) % 1000, false) AS consistent
FROM p
"""


def score_next_midnight(spark: SparkSession, base: str) -> DataFrame:
    """For each event time, the first UTC+8 midnight strictly after it (epoch ms)."""
    df = scores(spark, base).where(F.col("event_ms").isNotNull())
    return df.select("seq", next_local_midnight_ms(F.col("event_ms")).alias("next_midnight_ms"))


SCORE_NEXT_MIDNIGHT_SQL = """
SELECT seq, event_ms - (((event_ms + 28800000) % 86400000) + 86400000) % 86400000 + 86400000 AS next_midnight_ms
FROM score_feed WHERE event_ms IS NOT NULL
"""
