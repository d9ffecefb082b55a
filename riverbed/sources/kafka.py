"""Reading message topics from Kafka.

Only the message value is used by the jobs, but the partition, offset and
timestamp are kept: they identify a message and give its arrival order.
The Kafka connector package must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def decode_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows -> ``(kafka_partition, kafka_offset, kafka_ts, value)``."""
    return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").cast("long").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """A topic as landed-message rows, streaming by default.

    ``max_offsets_per_trigger`` bounds a micro-batch, which also bounds how
    much of one hot key a single writer task sees per batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_messages(reader.load())
