"""The order warehouse as one streaming job: four outputs from one read, and an account of every message."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.numbers import decimal_text_to_double, decimal_text_to_money, is_decimal_text
from riverbed.functions.records import ORDER_FIELDS
from riverbed.operators.lookup import sized_for_broadcast
from riverbed.plans.order_landing import order_rejects_from
from riverbed.plans.order_pipelines import DW_SCHEMA, LIVE_WINDOW, ODS_SCHEMA, PROFILE_FIELDS, store_value
from riverbed.plans.sql_common import ORDERS_CTE
from riverbed.plans.users import USER_DIM_CURRENT_SQL, current_profiles
from riverbed.session import new_run_dir
from riverbed.sources.tables import TOPIC_SCHEMA, read_table, table_path
from riverbed.sources.topic import arrival_key, order_stream, with_order_fields
from riverbed.streaming.deliveries import first_deliveries
from riverbed.streaming.runs import (file_system, finished_folders, partitions_for, read_output,
                                     run_until_caught_up)
from riverbed.streaming.sinks import BATCH_ID, batch_output_path, upsert_partitions, write_spread_folders

ACCOUNT = ("kafka_partition INT, last_offset BIGINT, messages BIGINT, ods_rows BIGINT, quarantined BIGINT, "
           "dw_rows BIGINT, unmatched_users BIGINT, bad_amounts BIGINT")
TOTALS = ("commodity_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, order_count BIGINT, "
          "money DECIMAL(38,10), large_money DOUBLE, last_create_time STRING, "
          "last_key STRUCT<kafka_ts: TIMESTAMP, kafka_partition: INT, kafka_offset: BIGINT>")


def latest_windows(rows: DataFrame) -> DataFrame:
    """Each product's latest window among rows of TOTALS, merged where several rows have it."""
    newest = rows.groupBy("commodity_id", "window_start", "window_end").agg(
        F.sum("order_count").alias("order_count"), F.sum("money").cast("decimal(38,10)").alias("money"),
        F.sum("large_money").alias("large_money"), F.max_by("last_create_time", "last_key").alias("last_create_time"),
        F.max("last_key").alias("last_key"))
    others = [c for c in newest.columns if c != "commodity_id"]
    return newest.groupBy("commodity_id").agg(F.max_by(F.struct(*others), "window_start").alias("w")).select(
        "commodity_id", "w.*")


class ProductStore:
    """Each product's latest five-minute window, kept as one small table that every batch writes anew.

    A batch costs its own rows and the number of products, however long the job
    runs.  A retried batch starts from the table before it.
    """

    def __init__(self, root: str, client_factory: Callable | None = None):
        self.root, self._written = root, []
        self._send = upsert_partitions(client_factory, "commodity_id", "value") if client_factory else None

    def _before(self, spark: SparkSession, batch_id: int) -> int | None:
        """The last batch before ``batch_id`` whose table is there."""
        kept = (int(folder.rpartition("=")[2]) for folder in finished_folders(spark, self.root))
        return max((n for n in kept if n < batch_id), default=None)

    def write_batch(self, orders: DataFrame, batch_id: int) -> None:
        spark, window = orders.sparkSession, F.window("kafka_ts", LIVE_WINDOW)
        money = decimal_text_to_money(F.col("amount"))
        new = latest_windows(orders.where(is_decimal_text(F.col("amount"))).select(
            "commodity_id", window["start"].alias("window_start"), window["end"].alias("window_end"),
            F.lit(1).alias("order_count"), money.alias("money"),
            F.when(money.isNull(), decimal_text_to_double(F.col("amount"))).alias("large_money"),
            F.col("create_time").alias("last_create_time"), arrival_key().alias("last_key")))
        before = self._before(spark, batch_id)
        if before is not None:
            new = latest_windows(new.unionByName(
                spark.read.schema(TOTALS).parquet(batch_output_path(self.root, before))))
        path = batch_output_path(self.root, batch_id)
        new.write.mode("overwrite").parquet(path)
        if self._send:
            touched = orders.select("commodity_id").distinct()
            self._send(store_value(self._totals(spark.read.schema(TOTALS).parquet(path)).join(
                touched, "commodity_id", "left_semi")))
        self._forget(spark, path)

    def _forget(self, spark: SparkSession, path: str) -> None:
        """Remove tables that this object wrote, but for the last two."""
        self._written = [p for p in self._written if p != path] + [path]
        while len(self._written) > 2:
            files, to_path = file_system(spark, self._written[0])
            files.delete(to_path(self._written.pop(0)), True)

    @staticmethod
    def _totals(rows: DataFrame) -> DataFrame:
        exact, larger = F.col("money").cast("double"), F.col("large_money")
        return rows.select("commodity_id", "window_start", "window_end", "order_count",
                           F.coalesce(exact + larger, exact, larger).alias("amount_sum"), "last_create_time")

    def read(self, spark: SparkSession) -> DataFrame:
        last = self._before(spark, 1 << 62)
        return self._totals(read_output(spark, batch_output_path(self.root, last or 0), TOTALS))


class OrderWarehouse:
    """The warehouse's outputs under ``root``, each written by batch id so that a retry replaces its own rows:
    ods and dw (LZ4 ORC in folders by product), quarantine, store, and the accounts."""

    def __init__(self, root: str, profiles: DataFrame, client_factory: Callable | None = None):
        self.root, self.profiles = root, profiles
        self.store = ProductStore(f"{root}/store", client_factory)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        parsed = with_order_fields(batch)
        rows = parsed.join(self.profiles, parsed.usercode == self.profiles.user_id, "left").persist()
        try:
            orders = rows.where("order_ok").withColumn("pp", F.col("commodity_id"))
            paths = {name: batch_output_path(f"{self.root}/{name}", batch_id)
                     for name in ("ods", "dw", "quarantine", "accounts")}
            write_spread_folders(orders.select(*ORDER_FIELDS, "pp"), "pp", paths["ods"])
            order_rejects_from(batch).write.mode("overwrite").parquet(paths["quarantine"])
            write_spread_folders(orders.select(*ORDER_FIELDS, *PROFILE_FIELDS, "pp"), "pp", paths["dw"])
            self.store.write_batch(orders, batch_id)
            account(rows).write.mode("overwrite").parquet(paths["accounts"])
            expected = read_output(spark, paths["accounts"], ACCOUNT).agg(
                *[F.coalesce(F.sum(c), F.lit(0)) for c in ("ods_rows", "dw_rows", "quarantined")]).first()
            written = (read_output(spark, paths["ods"], ODS_SCHEMA, "orc").count(),
                       read_output(spark, paths["dw"], DW_SCHEMA, "orc").count(),
                       read_output(spark, paths["quarantine"], TOPIC_SCHEMA).count())
            if tuple(expected) != written:
                raise RuntimeError(f"batch {batch_id}: outputs hold {written} rows, messages give {tuple(expected)}")
        finally:
            rows.unpersist()
            batch.unpersist()

    def _read(self, spark: SparkSession, name: str, schema: str, fmt: str = "parquet") -> DataFrame:
        return read_output(spark, f"{self.root}/{name}", schema, fmt).drop(BATCH_ID)

    def ods(self, spark: SparkSession) -> DataFrame:
        # an empty product's folder name reads back as null
        return self._read(spark, "ods", ODS_SCHEMA, "orc").withColumn("pp", F.col("commodity_id"))

    def dw(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "dw", DW_SCHEMA, "orc").withColumn("pp", F.col("commodity_id"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "quarantine", TOPIC_SCHEMA + ", reason STRING")

    def accounts(self, spark: SparkSession) -> DataFrame:
        """What became of all messages so far, by topic partition."""
        counts = [c.split()[0] for c in ACCOUNT.split(", ")[2:]]
        return self._read(spark, "accounts", ACCOUNT).groupBy("kafka_partition").agg(
            F.max("last_offset").alias("last_offset"), *[F.sum(c).alias(c) for c in counts])


def account(rows: DataFrame) -> DataFrame:
    """What becomes of a batch of parsed messages joined with profiles, by topic partition."""
    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))
    ok = F.col("order_ok")
    return rows.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("last_offset"), F.count("*").alias("messages"), number(ok).alias("ods_rows"),
        number(~ok).alias("quarantined"), number(ok).alias("dw_rows"),
        number(ok & F.col("user_id").isNull()).alias("unmatched_users"),
        number(ok & ~is_decimal_text(F.col("amount"))).alias("bad_amounts"))


def order_warehouse_run(spark: SparkSession, base: str, run_dir: str | None = None, messages: DataFrame | None = None,
                        client_factory: Callable | None = None, continuous: bool = False,
                        checkpoint_every: str = "5 seconds") -> DataFrame | StreamingQuery:
    """Land, enrich, quarantine and total every order message in one job, and account for all of them.

    Reads ``messages``, a live topic for example, or the landed table.  The user
    table is loaded before the first batch.  A message counts once, however often
    and however late it is delivered; running again with the same ``run_dir``
    goes on with what came since.  Fails when the outputs of a batch do not hold
    all its messages.  With ``continuous`` the running query is returned, else
    one row for each topic partition once all input is processed.
    """
    run = run_dir or new_run_dir(spark, "order_warehouse")
    snapshot = f"{run}/user_profiles/{uuid.uuid4().hex}"
    current_profiles(read_table(spark, base, "user_dim")).select(*PROFILE_FIELDS).write.parquet(snapshot)
    warehouse = OrderWarehouse(run, sized_for_broadcast(spark.read.parquet(snapshot)), client_factory)
    stream = first_deliveries(order_stream(spark, base) if messages is None else messages)
    writer = stream.writeStream.foreachBatch(warehouse.write_batch).option("checkpointLocation", f"{run}/ckpt")
    if continuous:
        return writer.trigger(processingTime=checkpoint_every).start()
    # a landed table comes in one batch, however large it is
    partitions = partitions_for(spark, table_path(base, "order_feed")) if messages is None else None
    run_until_caught_up(writer, state_partitions=partitions)
    return warehouse.accounts(spark)


ORDER_WAREHOUSE_RUN_SQL = f"""
WITH {ORDERS_CTE},
cur AS ({USER_DIM_CURRENT_SQL}),
valid AS (
  SELECT o.kafka_partition, o.kafka_offset, cur.user_id IS NULL AS unmatched,
         NOT regexp_full_match(o.amount, '-?[0-9]+(\\.[0-9]+)?') AS bad_amount
  FROM orders o LEFT JOIN cur ON o.usercode = cur.user_id
)
SELECT m.kafka_partition, max(m.kafka_offset) AS last_offset, count(*) AS messages, count(v.kafka_offset) AS ods_rows,
       count(*) - count(v.kafka_offset) AS quarantined, count(v.kafka_offset) AS dw_rows,
       count(CASE WHEN v.unmatched THEN 1 END) AS unmatched_users,
       count(CASE WHEN v.bad_amount THEN 1 END) AS bad_amounts
FROM order_msg m LEFT JOIN valid v USING (kafka_partition, kafka_offset)
GROUP BY m.kafka_partition
"""
