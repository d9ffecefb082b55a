"""One fact row per order with the time of each step, kept up to date by a job that is run again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.timefmt import local_date
from riverbed.operators.lookup import sized_for_broadcast
from riverbed.plans.sql_common import ORDERS_CTE, local_day
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table
from riverbed.sources.topic import arrival_key, order_stream, valid_orders_from
from riverbed.streaming.runs import file_system, finished_folders, run_until_caught_up
from riverbed.streaming.sinks import BATCH_ID, batch_output_path

# Statuses with a time of their own in the fact row.
STEPS = {"created_at": "00", "paid_at": "01", "shipped_at": "02", "cancelled_at": "05", "refunded_at": "06"}
ARRIVAL = "STRUCT<kafka_ts: TIMESTAMP, kafka_partition: INT, kafka_offset: BIGINT>"
FACTS = ("id STRING, commodity_id STRING, usercode STRING, last_status STRING, "
         + ", ".join(f"{step} TIMESTAMP" for step in STEPS)
         + f", first_key {ARRIVAL}, last_key {ARRIVAL}, category STRING, moved BOOLEAN, ordered_day DATE")


def message_facts(orders: DataFrame) -> DataFrame:
    """Each valid message as the fact row of an order of which nothing else is known."""
    return orders.select(
        "id", "commodity_id", "usercode", F.col("status").alias("last_status"),
        *[F.when(F.col("status") == status, F.col("kafka_ts")).alias(step) for step, status in STEPS.items()],
        arrival_key().alias("first_key"), arrival_key().alias("last_key"))


def merged_facts(rows: DataFrame) -> DataFrame:
    """One row per order.  Only minima and maxima are taken, so a message that counts twice changes nothing."""
    return rows.groupBy("id").agg(
        F.min_by(F.struct("commodity_id", "usercode"), "first_key").alias("first"),
        F.max_by("last_status", "last_key").alias("last_status"), *[F.min(step).alias(step) for step in STEPS],
        F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key")).select(
        "id", "first.*", "last_status", *STEPS, "first_key", "last_key")


class OrderFacts:
    """The fact table under ``root``: ``batch_id=N/ordered_day=D`` holds all orders of a day as of run N.

    A run writes the days it changes anew, and they show together once it has
    finished; a reader takes each day from the last run that wrote it.  Folders
    that a later run replaced stay until the owner of the table removes them.
    """

    def __init__(self, root: str, products: DataFrame):
        self.root, self.products = root, products

    def _folders(self, spark: SparkSession, before: int) -> dict[str, str]:
        """The folder that counts for each day, from runs before ``before``."""
        newest = {}
        files, to_path = file_system(spark, self.root)
        for run in finished_folders(spark, self.root):
            if int(run.rpartition("=")[2]) < before:
                for day in files.globStatus(to_path(f"{run}/ordered_day=*")) or []:
                    newest[day.getPath().getName()] = str(day.getPath())
        return newest

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], FACTS)
        return spark.read.schema(FACTS).option("basePath", self.root).parquet(*folders).drop(BATCH_ID)

    def write_batch(self, orders: DataFrame, batch_id: int) -> None:
        """Merge new messages into the rows of their orders, and write the days of these orders anew.

        An order moves to an earlier day when a message from before its first one
        arrives late.  The row left in the later day is then marked as moved, so
        that a day that lost all its orders is written as well.
        """
        spark, folders = orders.sparkSession, self._folders(orders.sparkSession, batch_id)
        new = merged_facts(message_facts(orders)).persist()
        table = self._rows(spark, list(folders.values()))
        old = table.where("not moved").join(new.select("id"), "id", "left_semi").persist()
        try:
            merged = merged_facts(new.unionByName(old.select(*new.columns))).withColumns(
                {"ordered_day": local_date(F.col("first_key.kafka_ts")), "moved": F.lit(False)})
            merged = merged.join(self.products, merged.commodity_id == self.products.commodity_no, "left").drop(
                "commodity_no")
            moved = old.join(merged.select("id", F.col("ordered_day").alias("_day")), "id").where(
                "_day < ordered_day").drop("_day").withColumn("moved", F.lit(True))
            # as many rows as the calendar has days
            days = {f"ordered_day={r[0]}" for r in
                    merged.select("ordered_day").union(old.select("ordered_day")).distinct().collect()}
            kept = self._rows(spark, [path for day, path in folders.items() if day in days])
            kept = kept.join(new.select("id", F.lit(False).alias("moved")), ["id", "moved"], "left_anti")
            (merged.unionByName(moved).unionByName(kept).repartition("ordered_day", F.pmod(F.xxhash64("id"), F.lit(64)))
             .write.mode("overwrite").partitionBy("ordered_day").parquet(batch_output_path(self.root, batch_id)))
        finally:
            new.unpersist()
            old.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, list(self._folders(spark, 1 << 62).values())).where("not moved").select(
            "id", "commodity_id", "category", "usercode", "ordered_day", "last_status", *STEPS)


def order_lifecycle_facts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """When each order was first created, paid, shipped, cancelled and refunded, in a table by day of order.

    Running again with the same ``run_dir`` reads only the messages that came
    since and updates the rows of their orders.  The category is that of the
    product when the order last changed.
    """
    run = run_dir or new_run_dir(spark, "order_lifecycle")
    products = sized_for_broadcast(read_table(spark, base, "commodity_dim").select("commodity_no", "category"))
    facts = OrderFacts(f"{run}/facts", products)
    orders = valid_orders_from(order_stream(spark, base), fields=("id", "commodity_id", "usercode", "status"))
    run_until_caught_up(orders.writeStream.foreachBatch(facts.write_batch).option("checkpointLocation", f"{run}/ckpt"))
    return facts.read(spark)


ORDER_LIFECYCLE_FACTS_SQL = f"""
WITH {ORDERS_CTE},
f AS (
  SELECT id, first(commodity_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS commodity_id,
         first(usercode ORDER BY kafka_ts, kafka_partition, kafka_offset) AS usercode,
         {local_day('min(ts_ms)')} AS ordered_day,
         last(status ORDER BY kafka_ts, kafka_partition, kafka_offset) AS last_status,
         min(kafka_ts) FILTER (WHERE status = '00') AS created_at,
         min(kafka_ts) FILTER (WHERE status = '01') AS paid_at,
         min(kafka_ts) FILTER (WHERE status = '02') AS shipped_at,
         min(kafka_ts) FILTER (WHERE status = '05') AS cancelled_at,
         min(kafka_ts) FILTER (WHERE status = '06') AS refunded_at
  FROM orders GROUP BY id
)
SELECT f.id, f.commodity_id, c.category, f.usercode, f.ordered_day, f.last_status, f.created_at, f.paid_at,
       f.shipped_at, f.cancelled_at, f.refunded_at
FROM f LEFT JOIN commodity_dim c ON c.commodity_no = f.commodity_id
"""
