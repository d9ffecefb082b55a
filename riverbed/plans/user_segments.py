"""Marketing segments: how recently, how often and for how much each user ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.numbers import decimal_text_to_money
from riverbed.operators.scan import RunningSum, keyed_scan
from riverbed.plans.order_reports import first_message_per_order
from riverbed.plans.sql_common import ORDERS_CTE
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table


def with_fifth(rows: DataFrame, value: str, to: str) -> DataFrame:
    """Add ``to``: 1 + floor(5 * b / n), with b of the n rows having a smaller ``value``.

    Rows are counted by value before they are put in order, and the running
    counts come from an ordered scan over many tasks, so neither equal values nor
    a long table meet in one task.
    """
    counts = rows.groupBy(value).agg(F.count("*").alias("_rows"))
    running = keyed_scan(counts, [], [value], [RunningSum("_rows", "_upto")])
    total = rows.count()
    fifth = (1 + F.floor(5 * (F.col("_upto") - F.col("_rows")) / F.lit(max(total, 1)))).cast("int")
    return rows.join(running.select(value, fifth.alias(to)), value)


def user_value_segments(spark: SparkSession, base: str) -> DataFrame:
    """Score every known user who ordered from 1 to 5 by latest order, number of orders and exact amount."""
    orders = first_message_per_order(spark, base, ("usercode", "amount"))
    users = read_table(spark, base, "user_dim").select("user_id").distinct()
    per_user = orders.groupBy(F.col("usercode").alias("user_id")).agg(
        F.unix_micros(F.max("kafka_ts")).alias("last_us"), F.count("*").alias("orders"),
        F.coalesce(F.sum(decimal_text_to_money(F.col("amount"))), F.lit(0)).cast("decimal(38,10)").alias("money"))
    # read four times below
    path = f"{new_run_dir(spark, 'user-segments')}/users"
    per_user.join(users, "user_id", "left_semi").write.parquet(path)
    scored = spark.read.parquet(path)
    for value, to in (("last_us", "recency"), ("orders", "frequency"), ("money", "monetary")):
        scored = with_fifth(scored, value, to)
    return scored.select("user_id", F.timestamp_micros("last_us").alias("last_order_at"), "orders",
                         F.col("money").cast("double").alias("amount_sum"), "recency", "frequency", "monetary")


USER_VALUE_SEGMENTS_SQL = f"""
WITH {ORDERS_CTE},
firsts AS (
  SELECT id, first(usercode ORDER BY kafka_ts, kafka_partition, kafka_offset) AS usercode,
         first(amount ORDER BY kafka_ts, kafka_partition, kafka_offset) AS amount, min(kafka_ts) AS kafka_ts
  FROM orders GROUP BY id
),
u AS (
  SELECT usercode AS user_id, max(kafka_ts) AS last_order_at, count(*) AS orders,
         coalesce(sum(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?')
                           THEN CAST(amount AS DECIMAL(30,10)) END), 0) AS money
  FROM firsts WHERE usercode IN (SELECT user_id FROM user_dim) GROUP BY usercode
)
SELECT user_id, last_order_at, orders, CAST(money AS DOUBLE) AS amount_sum,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY money) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM u
"""
