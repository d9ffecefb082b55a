"""The app analytics topic: tolerant JSON parsing of landed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions import jsonfields as J
from riverbed.sources.tables import read_table
from riverbed.sources.topic import distinct_messages

# Parsed app fields: output name, JSON key, getter.
APP_FIELDS = (
    ("app_key", "appKey", J.string_field),
    ("uid", "uid", J.string_field),
    ("event", "event", J.string_field),
    ("event_ms", "ts", J.integer_field),
    ("site_id", "site_id", J.int32_field),
    ("member", "member", J.boolean_field),
    ("city_id", "city_id", J.integer_field),
    ("user_name", "user_name", J.string_field),
    ("items", "items", J.string_field),
)


def parse_app_messages(messages: DataFrame, keep_value: bool = False,
                       fields: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``is_object`` and the typed app fields; malformed JSON gives nulls."""
    doc = J.parse_tolerant(F.col("value"))
    staged = messages.withColumn("_doc", doc)
    wanted = [f for f in APP_FIELDS if fields is None or f[0] in fields]
    cols = [F.col("kafka_partition"), F.col("kafka_offset"), F.col("kafka_ts"),
            J.is_object(F.col("_doc")).alias("is_object")]
    cols += [getter(F.col("_doc"), key).alias(name) for name, key, getter in wanted]
    if keep_value:
        cols.append(F.col("value"))
    return staged.select(*cols)


def app_events(spark: SparkSession, base: str, fields: tuple[str, ...] | None = None,
               keep_value: bool = False) -> DataFrame:
    """Distinct app messages, parsed.  Parsing runs before de-duplication."""
    return distinct_messages(parse_app_messages(read_table(spark, base, "app_log"), keep_value, fields))
