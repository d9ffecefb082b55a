"""Direct payment amounts into a partitioned catalog table, and when partitions appear."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.operators.scan import RunningMax, keyed_scan
from riverbed.session import new_run_dir
from riverbed.sources.replay import replay
from riverbed.sources.tables import read_table
from riverbed.streaming.catalog import PartitionCommitter, create_partitioned_table

MINUTE_MS = 60_000
TABLE_COLUMNS = "user_id STRING, order_amount DOUBLE, dt STRING, h STRING, m STRING"

# The insert over the stream view: columns go by position into
# (user_id, order_amount) and the partition columns (dt, h, m).
INSERT_SELECT = """
SELECT user_id, amount, date_format(ts, 'yyyy-MM-dd'), date_format(ts, 'HH'), date_format(ts, 'mm'),
       unix_millis(ts) AS _event_ms, unix_millis(date_trunc('minute', ts)) AS _part_start
FROM {view}
"""


def user_amount_catalog_insert(spark: SparkSession, base: str, run_dir: str | None = None,
                               table: str | None = None, rows_per_batch: int | None = None,
                               commit_delay_ms: int = 0) -> DataFrame:
    """Stream payments, in seq order, into an external ORC table partitioned by (dt, h, m).

    The stream is registered as a view and selected with SQL; columns match
    the table by position.  Each partition is added to the catalog once the
    watermark (largest event time so far) passes its start plus the delay.
    Returns the table as the catalog shows it; with the ``run_dir`` of an
    earlier run, payments that came since are added.
    """
    run = run_dir or new_run_dir(spark, "user_amount_fs")
    name = table or f"user_amount_fs_{uuid.uuid4().hex[:8]}"
    location = f"{run}/table"
    create_partitioned_table(spark, name, "user_id STRING, order_amount DOUBLE, dt STRING, h STRING, m STRING",
                             ["dt", "h", "m"], location)
    committer = PartitionCommitter(name, location, f"{run}/commits", ["dt", "h", "m"], "_event_ms",
                                   "_part_start", commit_delay_ms)
    view = f"user_amount_stream_{uuid.uuid4().hex[:8]}"

    def insert(stream: DataFrame):
        stream.createOrReplaceTempView(view)
        positional = spark.sql(INSERT_SELECT.format(view=view)).toDF(
            "user_id", "order_amount", "dt", "h", "m", "_event_ms", "_part_start")
        return positional.writeStream.foreachBatch(committer).option("checkpointLocation", f"{run}/ckpt")

    replay(read_table(spark, base, "user_amount"), ["seq"], rows_per_batch, f"{run}/replay", insert)
    committer.publish(spark)
    spark.catalog.refreshTable(name)
    return spark.table(name)


USER_AMOUNT_CATALOG_INSERT_SQL = """
SELECT user_id, amount AS order_amount, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
       strftime(ts AT TIME ZONE 'UTC', '%H') AS h, strftime(ts AT TIME ZONE 'UTC', '%M') AS m
FROM user_amount
"""


def user_amount_partition_commits(spark: SparkSession, base: str) -> DataFrame:
    """When each minute partition becomes visible, and how many rows land after that.

    The watermark after a row is the largest event time among rows up to it
    in seq order (zero delay).  A partition commits at the first row, at or
    after its own first row, whose watermark is past the partition's start.
    The first row whose watermark passes a minute is found without a range
    join: each row where the watermark rises covers the minutes between the
    previous and the new watermark, so those minutes are enumerated (their
    total is the time span in minutes) and joined by equality.
    """
    pay = read_table(spark, base, "user_amount").select("seq", "ts")
    pay = pay.withColumn("_ms", F.unix_millis("ts"))
    scanned = keyed_scan(pay, [], ["seq"], [RunningMax("_ms", "_wm", inclusive=True),
                                            RunningMax("_ms", "_wm_before", inclusive=False)])
    scanned = scanned.withColumn("dt", F.date_format("ts", "yyyy-MM-dd")).withColumn(
        "h", F.date_format("ts", "HH")).withColumn("m", F.date_format("ts", "mm")).withColumn(
        "_part_start", F.unix_millis(F.date_trunc("minute", "ts")))
    parts = scanned.groupBy("dt", "h", "m", "_part_start").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"))
    low = parts.agg(F.min("_part_start")).first()[0]
    rises = scanned.where(F.col("_wm_before").isNull() | (F.col("_wm") > F.col("_wm_before")))
    lower = F.coalesce(F.col("_wm_before"), F.lit(low - 1 if low is not None else 0)).cast("bigint")
    first_minute = lower - F.pmod(lower, F.lit(MINUTE_MS)) + F.lit(MINUTE_MS)
    first_minute = F.when(F.pmod(lower, F.lit(MINUTE_MS)) == 0, lower).otherwise(first_minute)
    last_minute = (F.col("_wm").cast("bigint") - 1)
    minutes = F.when(first_minute <= last_minute, F.sequence(first_minute, last_minute, F.lit(MINUTE_MS).cast("bigint")))
    crossings = rises.select("seq", F.explode_outer(minutes).alias("_minute")).where(F.col("_minute").isNotNull())
    crossings = crossings.groupBy("_minute").agg(F.min("seq").alias("_cross_seq"))
    with_commit = parts.join(crossings, parts._part_start == crossings._minute, "left").withColumn(
        "commit_seq", F.when(F.col("_cross_seq").isNotNull(), F.greatest("first_seq", "_cross_seq")))
    per_row = scanned.select("seq", "dt", "h", "m").join(
        with_commit.select("dt", "h", "m", "commit_seq"), ["dt", "h", "m"])
    after = per_row.groupBy("dt", "h", "m").agg(
        F.count(F.when(F.col("seq") > F.col("commit_seq"), 1)).alias("rows_after_commit"))
    return with_commit.join(after, ["dt", "h", "m"]).select(
        "dt", "h", "m", "rows", "first_seq", "commit_seq", "rows_after_commit")


USER_AMOUNT_PARTITION_COMMITS_SQL = """
WITH w AS (
  SELECT seq, ts, max(epoch_ms(ts)) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS wm,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, strftime(ts AT TIME ZONE 'UTC', '%H') AS h,
         strftime(ts AT TIME ZONE 'UTC', '%M') AS m,
         epoch_ms(ts) - ((epoch_ms(ts) % 60000) + 60000) % 60000 AS part_start
  FROM user_amount
),
p AS (
  SELECT dt, h, m, part_start, count(*) AS rows, min(seq) AS first_seq FROM w GROUP BY ALL
),
c AS (
  SELECT p.*, (SELECT min(w.seq) FROM w WHERE w.seq >= p.first_seq AND w.wm > p.part_start) AS commit_seq FROM p
)
SELECT c.dt, c.h, c.m, c.rows, c.first_seq, c.commit_seq,
       (SELECT count(*) FROM w WHERE w.dt = c.dt AND w.h = c.h AND w.m = c.m AND w.seq > c.commit_seq) AS rows_after_commit
FROM c
"""
