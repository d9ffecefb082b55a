"""The three order pipelines as streaming jobs, plus the current-orders table and replay.

* raw (ODS) layer: valid order lines to LZ4 ORC partitioned by product;
* enriched (DW) layer: the same lines with the buyer's current profile;
* live totals: per product, the latest 5-minute arrival window in a key-value store.

Each job function starts its query, waits until it has caught up with the
input, and returns what the sink holds.  Checkpoints and outputs live under
``spark.checkpoint.dir``; running again with the same folders resumes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.numbers import is_decimal_text, sum_decimal_text
from riverbed.functions.records import ORDER_FIELDS
from riverbed.operators.lookup import sized_for_broadcast
from riverbed.plans.order_landing import order_rejects_from
from riverbed.plans.sql_common import ORDERS_CTE
from riverbed.plans.users import USER_DIM_CURRENT_SQL, current_profiles
from riverbed.session import new_run_dir
from riverbed.sources.replay import replay
from riverbed.sources.tables import TOPIC_SCHEMA, read_table
from riverbed.sources.topic import (ARRIVAL_ORDER, MESSAGE_KEY, arrival_key, distinct_messages,
                                    distinct_messages_stream, order_stream, valid_orders_from,
                                    with_order_fields)
from riverbed.streaming.processors import running_window_totals_stream
from riverbed.streaming.runs import append_parquet, read_output, run_until_caught_up
from riverbed.streaming.sinks import (BatchTable, FileKeyValueStore, orc_sink, upsert_partitions,
                                      with_field_bucket)
from riverbed.functions.jsonfields import to_sorted_json

ODS_SCHEMA = ", ".join(f"{c} STRING" for c in ORDER_FIELDS) + ", pp STRING"
PROFILE_FIELDS = ("user_name", "user_id", "phone", "email", "grade")
DW_SCHEMA = ", ".join(f"{c} STRING" for c in ORDER_FIELDS + PROFILE_FIELDS) + ", pp STRING"
LIVE_WINDOW = "5 minutes"


def _valid_stream(spark: SparkSession, base: str, fields=ORDER_FIELDS) -> DataFrame:
    stream = order_stream(spark, base)
    return distinct_messages_stream(valid_orders_from(stream, fields=fields))


def start_rejects(spark: SparkSession, base: str, path: str, checkpoint: str):
    """Quarantine stream: lines that are not ten quoted fields, with a reason."""
    rejects = order_rejects_from(order_stream(spark, base))
    rejects = distinct_messages_stream(rejects)
    return (rejects.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint))


def orders_ods_load(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Land valid order lines as ten text columns in LZ4 ORC, folders ``pp=<commodity_id>``.

    Invalid lines go to a separate quarantine stream.  Returns the landed table.
    """
    run = run_dir or new_run_dir(spark, "orders_ods")
    valid = _valid_stream(spark, base)
    rows = with_field_bucket(valid.select(*ORDER_FIELDS), "commodity_id")
    run_until_caught_up(orc_sink(rows, f"{run}/ods", f"{run}/ods_ckpt", ["pp"]))
    run_until_caught_up(start_rejects(spark, base, f"{run}/rejects", f"{run}/rejects_ckpt"))
    # an empty product's folder name reads back as null
    return spark.read.schema(ODS_SCHEMA).orc(f"{run}/ods").withColumn("pp", F.col("commodity_id"))


def orders_dw_load(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Land valid order lines enriched with the buyer's current profile, partitioned by product.

    The user table is loaded (and its size checked for broadcasting) before
    the first batch; a miss keeps the order with empty profile fields.
    """
    run = run_dir or new_run_dir(spark, "orders_dw")
    # Each start takes a new profile snapshot, before its first batch, and keeps it
    # as a table; micro-batches join against it instead of re-aggregating users.
    snapshot = f"{run}/user_profiles/{uuid.uuid4().hex}"
    current_profiles(read_table(spark, base, "user_dim")).select(*PROFILE_FIELDS).write.parquet(snapshot)
    profiles = sized_for_broadcast(spark.read.parquet(snapshot))
    valid = _valid_stream(spark, base)
    enriched = valid.join(profiles, valid.usercode == profiles.user_id, "left")
    rows = with_field_bucket(enriched.select(*ORDER_FIELDS, *PROFILE_FIELDS), "commodity_id")
    run_until_caught_up(orc_sink(rows, f"{run}/dw", f"{run}/dw_ckpt", ["pp"]))
    run_until_caught_up(start_rejects(spark, base, f"{run}/rejects", f"{run}/rejects_ckpt"))
    return spark.read.schema(DW_SCHEMA).orc(f"{run}/dw").withColumn("pp", F.col("commodity_id"))


def live_totals_stream(stream: DataFrame) -> DataFrame:
    """Streaming per-product totals of 5-minute arrival windows (update mode); late orders count too."""
    valid = valid_orders_from(stream, fields=("commodity_id", "amount", "create_time"))
    priced = valid.where(is_decimal_text(F.col("amount")))
    priced = distinct_messages_stream(priced)
    w = F.window("kafka_ts", LIVE_WINDOW)
    agg = priced.groupBy("commodity_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"),
        sum_decimal_text(F.col("amount")).alias("amount_sum"),
        F.max_by("create_time", arrival_key()).alias("last_create_time"))
    return agg.select("commodity_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "order_count", "amount_sum", "last_create_time")


def store_value(df: DataFrame) -> DataFrame:
    """The store's value: the totals as JSON, keys sorted, nulls omitted."""
    fields = ["order_count", "amount_sum", "last_create_time", "start_ms", "end_ms"]
    staged = df.withColumn("start_ms", F.unix_millis("window_start")).withColumn("end_ms", F.unix_millis("window_end"))
    return staged.withColumn("value", to_sorted_json(*fields)).drop("start_ms", "end_ms")


def live_product_totals(spark: SparkSession, base: str, run_dir: str | None = None,
                        client_factory=None, checkpoint_every: str = "5 seconds",
                        continuous: bool = False) -> DataFrame:
    """Keep per product the totals of its latest 5-minute arrival window in a key-value store.

    Each micro-batch upserts one JSON value per product it touched (the
    product's newest window in that batch).  A file-backed store records every
    batch's upserts; ``client_factory`` may add a real store client, written
    from the executors with the merged state of the products touched, so an
    order that is late never replaces a newer window.  Lines that cannot be
    counted go to a rejects stream.  With ``continuous`` the query keeps running with a
    ``checkpoint_every`` trigger and is returned; otherwise it catches up with
    the input and the store's final state is returned.
    """
    run = run_dir or new_run_dir(spark, "live_totals")
    store = FileKeyValueStore(f"{run}/store", "window_start")
    send = upsert_partitions(client_factory, "commodity_id", "value") if client_factory else None

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("commodity_id").agg(
            F.max_by(F.struct(*[c for c in batch.columns if c != "commodity_id"]), "window_start").alias("t"))
        values = store_value(newest.select("commodity_id", "t.*"))
        values = values.persist()
        try:
            store.write_batch(values, batch_id)
            if send:
                send(store.state(spark, "commodity_id").join(values.select("commodity_id"), "commodity_id", "left_semi"))
        finally:
            values.unpersist()

    totals = live_totals_stream(order_stream(spark, base))
    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{run}/totals_ckpt"))
    rejects = (distinct_messages_stream(order_stream(spark, base).transform(valid_or_rejected))
               .writeStream.format("parquet").option("path", f"{run}/rejects")
               .option("checkpointLocation", f"{run}/rejects_ckpt"))
    if continuous:
        rejects.trigger(processingTime=checkpoint_every).start()
        return writer.trigger(processingTime=checkpoint_every).start()
    run_until_caught_up(writer)
    run_until_caught_up(rejects)
    state = store.state(spark, "commodity_id")
    return state.select("commodity_id", "window_start", "window_end", "order_count", "amount_sum",
                        "last_create_time")


def valid_or_rejected(stream: DataFrame) -> DataFrame:
    """Rejects of the live job: lines that are not ten fields, or whose amount is not a number."""
    parsed = with_order_fields(stream)
    bad_amount = F.col("order_ok") & ~is_decimal_text(F.col("amount"))
    reason = F.when(~F.col("order_ok"), F.lit("malformed")).when(bad_amount, F.lit("bad_amount"))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")


def latest_state_partial(batch: DataFrame) -> DataFrame:
    """One batch of valid order messages reduced to current-orders rows."""
    return batch.groupBy("id").agg(
        F.max_by(F.struct(*ORDER_FIELDS), arrival_key()).alias("last"), F.max(arrival_key()).alias("_last_key"),
        F.min("kafka_ts").alias("first_kafka_ts"), F.max("kafka_ts").alias("last_kafka_ts"),
        F.count(F.lit(1)).alias("messages"))


def latest_state_combine(rows: DataFrame) -> DataFrame:
    """Merge the current-orders rows of all batches."""
    return rows.groupBy("id").agg(
        F.max_by("last", "_last_key").alias("last"), F.max("_last_key").alias("_last_key"),
        F.min("first_kafka_ts").alias("first_kafka_ts"), F.max("last_kafka_ts").alias("last_kafka_ts"),
        F.sum("messages").alias("messages"))


def orders_latest_state(spark: SparkSession, base: str, run_dir: str | None = None,
                        rows_per_batch: int | None = None) -> DataFrame:
    """Maintain a current-orders table (latest message per order id), merged batch by batch.

    Each batch writes the latest state of its own orders to a folder of its own,
    which a retried batch rewrites.  With ``rows_per_batch`` the topic is replayed
    in arrival order in batches of that size.
    """
    run = run_dir or new_run_dir(spark, "orders_latest")
    table = BatchTable(f"{run}/current", latest_state_partial, latest_state_combine)

    def maintain(stream: DataFrame):
        valid = distinct_messages_stream(valid_orders_from(stream))
        return valid.writeStream.foreachBatch(table.write_batch).option("checkpointLocation", f"{run}/ckpt")

    if rows_per_batch:
        msgs = distinct_messages(read_table(spark, base, "order_feed"))
        replay(msgs, list(ARRIVAL_ORDER), rows_per_batch, f"{run}/replay", maintain)
    else:
        run_until_caught_up(maintain(order_stream(spark, base)))
    return table.read(spark).select("id", *[F.col("last." + c).alias(c) for c in ORDER_FIELDS if c != "id"],
                       "first_kafka_ts", "last_kafka_ts", "messages")


def order_feed_replay(spark: SparkSession, base: str, run_dir: str | None = None,
                      rows_per_batch: int | None = None) -> DataFrame:
    """Replay the landed topic as a stream in arrival order, each message once.

    Returns every delivered message with the micro-batch that released it
    dropped; ``replay_batches`` keeps the batch ids.
    """
    return replay_batches(spark, base, run_dir, rows_per_batch).drop("batch_id")


def replay_batches(spark: SparkSession, base: str, run_dir: str | None = None,
                   rows_per_batch: int | None = None) -> DataFrame:
    """The replayed messages with the id of the micro-batch that released each.

    Running again with the same ``run_dir`` delivers the messages that came since.
    """
    run = run_dir or new_run_dir(spark, "replay")
    msgs = distinct_messages(read_table(spark, base, "order_feed"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{run}/delivered/batch={batch_id:012d}")

    replay(msgs, list(ARRIVAL_ORDER), rows_per_batch, f"{run}/replay",
           lambda stream: stream.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{run}/ckpt"))
    return read_output(spark, f"{run}/delivered", TOPIC_SCHEMA + ", batch_id LONG").drop("batch")


ORDERS_ODS_LOAD_SQL = f"""
WITH {ORDERS_CTE}
SELECT {', '.join(ORDER_FIELDS)}, commodity_id AS pp FROM orders
"""

ORDERS_DW_LOAD_SQL = f"""
WITH {ORDERS_CTE},
cur AS ({USER_DIM_CURRENT_SQL})
SELECT {', '.join('o.' + c for c in ORDER_FIELDS)}, cur.user_name, cur.user_id, cur.phone, cur.email,
       cur.grade, o.commodity_id AS pp
FROM orders o LEFT JOIN cur ON o.usercode = cur.user_id
"""

ORDERS_LATEST_STATE_SQL = f"""
WITH {ORDERS_CTE}
SELECT id, {', '.join(f'first({c} ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS {c}' for c in ORDER_FIELDS if c != 'id')},
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts, count(*) AS messages
FROM orders GROUP BY id
"""

ORDER_FEED_REPLAY_SQL = "SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM order_feed"


def live_product_running_totals_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                       rows_per_batch: int | None = None) -> DataFrame:
    """Fire on every order: its product window's running count and amount, from keyed state.

    The topic is replayed in arrival order; equals
    ``order_totals.live_product_running_totals`` at any batch size.
    """
    run = run_dir or new_run_dir(spark, "running_totals_stream")
    msgs = distinct_messages(read_table(spark, base, "order_feed"))

    def fire(stream: DataFrame):
        priced = valid_orders_from(stream, fields=("commodity_id", "amount")).where(is_decimal_text(F.col("amount")))
        fired = running_window_totals_stream(priced.select(
            "commodity_id", F.unix_millis("kafka_ts").alias("t"), "kafka_partition", "kafka_offset",
            F.col("amount").cast("double").alias("amount")), 300_000)
        return append_parquet(fired, run)

    replay(msgs, list(ARRIVAL_ORDER), rows_per_batch, f"{run}/replay", fire)
    out = read_output(spark, f"{run}/out", "kafka_partition INT, kafka_offset BIGINT, commodity_id STRING, "
                                           "window_start_ms BIGINT, running_count BIGINT, running_amount DOUBLE")
    return out.select("kafka_partition", "kafka_offset", "commodity_id",
                      F.timestamp_millis("window_start_ms").alias("window_start"), "running_count", "running_amount")
