"""Landing the order topic: the raw (ODS) layer, its rejects and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.records import is_blank, is_non_blank
from riverbed.sources.tables import read_table
from riverbed.sources.topic import MESSAGE_KEY, distinct_messages, with_order_fields


def order_rejects_from(messages: DataFrame) -> DataFrame:
    """Messages that are not ten quoted fields, with their position and a reason."""
    parsed = with_order_fields(messages).where(~F.col("order_ok"))
    reason = F.when(is_blank(F.col("value")), F.lit("empty")).otherwise(F.lit("malformed"))
    return parsed.select("kafka_partition", "kafka_offset", "kafka_ts", "value",
                         reason.alias("reason"))


def orders_ods_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of order messages that cannot be split into ten fields."""
    return distinct_messages(order_rejects_from(read_table(spark, base, "order_feed")))


ORDERS_ODS_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM order_feed)
SELECT kafka_partition, kafka_offset, kafka_ts, value,
       CASE WHEN value IS NULL OR regexp_full_match(value, '[ \\t\\r\\n]*') THEN 'empty' ELSE 'malformed' END AS reason
FROM m
WHERE value IS NULL OR length(value) < 2 OR NOT starts_with(value, '"') OR NOT ends_with(value, '"')
   OR len(string_split(substr(value, 2, length(value) - 2), '","')) <> 10
"""


def order_lines_non_blank(spark: SparkSession, base: str) -> DataFrame:
    """Order messages whose value holds something besides white space (row by row)."""
    return read_table(spark, base, "order_feed").where(is_non_blank(F.col("value")))


ORDER_LINES_NON_BLANK_SQL = """
SELECT * FROM order_feed WHERE value IS NOT NULL AND regexp_matches(value, '[^ \\t\\r\\n]')
"""


def resume_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: where a restarted consumer resumes, with repeat and gap counts.

    Distinct offsets are counted exactly: the messages are de-duplicated on the
    message key first (partial aggregation per task), then summed per partition.
    """
    per_message = messages.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.max("kafka_ts").alias("ts"))
    g = per_message.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("rows").alias("rows"),
        F.max("ts").alias("last_kafka_ts"))
    return g.select(
        "kafka_partition", "first_offset", "last_offset",
        (F.col("last_offset") + 1).alias("next_offset"), "messages",
        (F.col("rows") - F.col("messages")).alias("copies"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "last_kafka_ts")


def order_feed_resume_offsets(spark: SparkSession, base: str) -> DataFrame:
    return resume_offsets(read_table(spark, base, "order_feed"))


ORDER_FEED_RESUME_OFFSETS_SQL = """
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) + 1 AS next_offset, count(DISTINCT kafka_offset) AS messages,
       count(*) - count(DISTINCT kafka_offset) AS copies,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       max(kafka_ts) AS last_kafka_ts
FROM order_feed GROUP BY kafka_partition
"""
