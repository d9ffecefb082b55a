"""Explicit schemas and loaders for the warehouse tables.

Every reader takes a schema; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import use_utc

# Landed message topics keep Kafka's partition, offset and arrival timestamp.
TOPIC_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
                "value STRING")

SCHEMAS = {
    "order_feed": TOPIC_SCHEMA,
    "app_log": TOPIC_SCHEMA,
    "user_dim": ("user_id STRING, user_name STRING, phone STRING, addr STRING, "
                 "email STRING, grade STRING, updated_at TIMESTAMP"),
    "commodity_dim": ("commodity_no STRING, commodity_name STRING, "
                      "category STRING, list_price DOUBLE"),
    "city_dim": "city_id STRING, city_name STRING, updated_at TIMESTAMP",
    "site_dim": "site_id INT, site_name STRING, city_id BIGINT, city_name STRING",
    "site_history": ("site_id BIGINT, site_name STRING, city_id BIGINT, city_name STRING, closed BOOLEAN, "
                     "updated_at TIMESTAMP"),
    "score_feed": ("seq BIGINT, proc_ts TIMESTAMP, name STRING, id STRING, "
                   "subject STRING, score INT, clazz STRING, tuition DOUBLE, "
                   "event_ms BIGINT, time_date STRING"),
    "user_amount": "seq BIGINT, user_id STRING, amount DOUBLE, ts TIMESTAMP",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the warehouse folder ``base`` with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream.

    A table may be a single parquet file or a folder of part files.  The file
    source needs a folder or a glob, so the path is given as a glob that
    matches exactly the table's own name (the last letter as a one-character
    class); it works for both layouts.
    """
    use_utc(spark)
    path = table_path(base, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
