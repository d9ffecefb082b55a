"""Order dashboards: sales with every subtotal, and how many orders wait in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.functions.numbers import decimal_text_to_double, decimal_text_to_money
from riverbed.operators.lookup import lookup
from riverbed.plans.order_reports import first_message_per_order
from riverbed.plans.sql_common import ORDERS_CTE, local_day
from riverbed.plans.users import USER_DIM_CURRENT_SQL, current_profiles
from riverbed.sources.tables import read_table
from riverbed.sources.topic import arrival_key, order_messages, valid_orders_from

CUBE = ("day", "category", "grade")


def sales_report_cube(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers and exact amount for every subset of UTC+8 day, product category and buyer's grade.

    ``by_day``, ``by_category`` and ``by_grade`` tell a total from a group whose
    category or grade is unknown.  Orders are added up by buyer first, so that
    the eight groupings multiply buyers, not orders.
    """
    orders = first_message_per_order(spark, base, ("commodity_id", "usercode", "amount"))
    products = read_table(spark, base, "commodity_dim").select("commodity_no", "category")
    grades = current_profiles(read_table(spark, base, "user_dim")).select("user_id", "grade")
    orders = lookup(orders, products, orders.commodity_id == products.commodity_no)
    orders = lookup(orders, grades, orders.usercode == grades.user_id)
    money = decimal_text_to_money(F.col("amount"))
    buyers = orders.groupBy(*CUBE, "usercode").agg(
        F.count("*").alias("orders"), F.sum(money).cast("decimal(38,10)").alias("money"),
        F.sum(F.when(money.isNull(), decimal_text_to_double(F.col("amount")))).alias("larger"))
    exact, larger = F.sum("money").cast("double"), F.sum("larger")
    return buyers.cube(*CUBE).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in CUBE], F.sum("orders").alias("orders"),
        F.count_distinct("usercode").alias("buyers"), F.coalesce(exact + larger, exact, larger).alias("amount_sum")
    ).select(*[f"by_{c}" for c in CUBE], *CUBE, "orders", "buyers", "amount_sum")


SALES_REPORT_CUBE_SQL = f"""
WITH {ORDERS_CTE},
cur AS ({USER_DIM_CURRENT_SQL}),
f AS (SELECT * FROM orders
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
o AS (
  SELECT {local_day('f.ts_ms')} AS day, c.category, cur.grade, f.usercode,
         CASE WHEN regexp_full_match(f.amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(f.amount AS DECIMAL(30,10)) END AS m
  FROM f LEFT JOIN commodity_dim c ON c.commodity_no = f.commodity_id LEFT JOIN cur ON cur.user_id = f.usercode
)
SELECT grouping(day) = 0 AS by_day, grouping(category) = 0 AS by_category, grouping(grade) = 0 AS by_grade,
       day, category, grade, count(*) AS orders, count(DISTINCT usercode) AS buyers, CAST(sum(m) AS DOUBLE) AS amount_sum
FROM o GROUP BY CUBE (day, category, grade)
"""


def order_backlog_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Orders in each status at the end of every hour with messages, and how many entered and left it.

    Each order is reduced to its last status of each hour before the shuffle.
    Only changes between these are counted, and a status keeps its number until
    its next change; orders are never listed hour by hour.
    """
    orders = valid_orders_from(order_messages(spark, base), fields=("id", "status"))
    hourly = orders.groupBy("id", F.date_trunc("hour", "kafka_ts").alias("hour")).agg(
        F.max_by("status", arrival_key()).alias("status"))
    # an order has at most one row for each hour
    before = F.lag("status").over(Window.partitionBy("id").orderBy("hour"))
    changes = hourly.withColumn("before", before).where("before is null or before <> status")
    moves = changes.select("hour", F.explode(F.array(
        F.struct("status", F.lit(1).alias("entered"), F.lit(0).alias("departed")),
        F.struct(F.col("before").alias("status"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))).alias("m"))
    moves = moves.select("hour", "m.*").where("status is not null").groupBy("status", "hour").agg(
        F.sum("entered").alias("entered"), F.sum("departed").alias("departed"))
    # from here on, tables are as long as the calendar
    hours = hourly.select("hour").distinct().select(
        "hour", F.row_number().over(Window.orderBy("hour")).alias("n"),
        F.count("*").over(Window.partitionBy(F.lit(0))).cast("int").alias("last"))
    by_hour = Window.partitionBy("status").orderBy("n")
    spans = moves.join(hours, "hour").select(
        "status", "n", "entered", "departed", F.sum(F.col("entered") - F.col("departed")).over(by_hour).alias("orders"),
        F.coalesce(F.lead("n").over(by_hour) - 1, "last").alias("until"))
    filled = spans.select("status", "orders", F.col("n").alias("changed"), "entered", "departed",
                          F.explode(F.sequence("n", "until")).alias("n"))
    now = F.col("n") == F.col("changed")
    return filled.join(hours.select("n", "hour"), "n").select(
        (F.col("hour") + F.expr("interval 1 hour")).alias("hour_end"), "status", "orders",
        F.when(now, F.col("entered")).otherwise(0).alias("entered"),
        F.when(now, F.col("departed")).otherwise(0).alias("departed")).where("orders > 0 or departed > 0")


ORDER_BACKLOG_HOURLY_SQL = f"""
WITH {ORDERS_CTE},
h AS (SELECT DISTINCT date_trunc('hour', kafka_ts) AS hour FROM orders),
ids AS (SELECT DISTINCT id FROM orders),
ends AS (SELECT id, date_trunc('hour', kafka_ts) AS hour,
                last(status ORDER BY kafka_ts, kafka_partition, kafka_offset) AS status FROM orders GROUP BY ALL),
grid AS (
  SELECT h.hour, i.id, last_value(e.status IGNORE NULLS) OVER (PARTITION BY i.id ORDER BY h.hour) AS status
  FROM h CROSS JOIN ids i LEFT JOIN ends e ON e.id = i.id AND e.hour = h.hour
),
s AS (SELECT hour, status, lag(status) OVER (PARTITION BY id ORDER BY hour) AS before FROM grid),
c AS (
  SELECT hour, status, 1 AS orders, CASE WHEN before IS DISTINCT FROM status THEN 1 ELSE 0 END AS entered, 0 AS departed
  FROM s WHERE status IS NOT NULL
  UNION ALL
  SELECT hour, before, 0, 0, 1 FROM s WHERE before IS NOT NULL AND before <> status
)
SELECT hour + INTERVAL 1 HOUR AS hour_end, status, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(entered) AS BIGINT) AS entered, CAST(sum(departed) AS BIGINT) AS departed
FROM c GROUP BY hour, status
"""
