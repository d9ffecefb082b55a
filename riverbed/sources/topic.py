"""Landed message topics: message identity, arrival order and order lines.

A landed topic row is ``(kafka_partition, kafka_offset, kafka_ts, value)``.
Landing is at-least-once, so one message may appear several times as
identical rows; ``(kafka_partition, kafka_offset)`` identifies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverbed.functions import records
from riverbed.sources.tables import read_table, read_table_stream

MESSAGE_KEY = ("kafka_partition", "kafka_offset")
# Arrival order of messages across partitions: time, then partition, then offset.
ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")


def arrival_key() -> Column:
    """A sortable struct giving the arrival order of a message."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep each message once.  Copies are identical rows, so any copy will do.

    Project and filter before calling this so only the needed columns travel
    through the shuffle on the message key.
    """
    return df.dropDuplicates(list(MESSAGE_KEY))


def with_order_fields(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``order_ok`` and the ten order fields (null when the line is invalid)."""
    value = F.col(value_col)
    parts = records.split_quoted_fields(value)
    ok = records.quoted_record_ok(value, parts, len(records.ORDER_FIELDS))
    out = messages.withColumn("_order_parts", F.when(ok, parts)).withColumn("order_ok", ok)
    out = out.withColumns({name: F.col("_order_parts")[i]
                           for i, name in enumerate(records.ORDER_FIELDS)})
    return out.drop("_order_parts")


def order_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_feed")


def valid_orders(spark: SparkSession, base: str, fields=records.ORDER_FIELDS,
                 extra: tuple[str, ...] = ("kafka_ts",)) -> DataFrame:
    """One row per distinct valid order message with the chosen fields.

    Parsing and the validity filter run before de-duplication, so only the
    requested fields are shuffled.
    """
    parsed = with_order_fields(order_messages(spark, base)).where("order_ok")
    cols = list(MESSAGE_KEY) + [c for c in extra if c not in MESSAGE_KEY] + list(fields)
    return distinct_messages(parsed.select(*cols))


def valid_orders_from(messages: DataFrame, fields=records.ORDER_FIELDS,
                      extra: tuple[str, ...] = ("kafka_ts",)) -> DataFrame:
    """``valid_orders`` for an already loaded (batch or streaming) topic frame."""
    parsed = with_order_fields(messages).where("order_ok")
    cols = list(MESSAGE_KEY) + [c for c in extra if c not in MESSAGE_KEY] + list(fields)
    return parsed.select(*cols)


def order_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, base, "order_feed", max_files_per_trigger)


def distinct_messages_stream(df: DataFrame) -> DataFrame:
    """Streaming form of ``distinct_messages``.

    The partition and offset of every message are remembered in the state
    store, so a message counts once however late it or a copy of it arrives.
    """
    return df.dropDuplicates(list(MESSAGE_KEY))
