"""Reports over order messages: daily sales, grades, status flows, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.numbers import (decimal_text_to_double, is_decimal_text, is_unsigned_int_text,
                                        sum_decimal_text, sum_money)
from riverbed.functions.timefmt import local_date
from riverbed.operators.lookup import lookup
from riverbed.operators.scan import Lag, keyed_scan
from riverbed.operators.sets import union_all
from riverbed.operators.sessions import session_end, with_session_start
from riverbed.plans.sql_common import ORDERS_CTE, local_day
from riverbed.plans.users import USER_DIM_CURRENT_SQL, current_profiles
from riverbed.sources.tables import read_table
from riverbed.sources.topic import ARRIVAL_ORDER, arrival_key, valid_orders

SESSION_GAP_MS = 30 * 60 * 1000


def first_message_per_order(spark: SparkSession, base: str, fields: tuple[str, ...]) -> DataFrame:
    """Each distinct order id, described by its first valid message in arrival order.

    ``min_by`` is combined map-side, so an id repeated many times is reduced
    before the shuffle.
    """
    orders = valid_orders(spark, base, fields=("id",) + fields)
    first = orders.groupBy("id").agg(
        F.min_by(F.struct("kafka_ts", *fields), arrival_key()).alias("f"))
    return first.select("id", "f.*").withColumn("day", local_date(F.col("kafka_ts")))


def product_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, units and amount per product and UTC+8 day, each order id counted once."""
    orders = first_message_per_order(spark, base, ("commodity_id", "order_num", "amount"))
    good = is_decimal_text(F.col("amount"))
    units = F.when(is_unsigned_int_text(F.col("order_num")), F.col("order_num").try_cast("bigint"))
    return orders.groupBy("commodity_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(units).cast("bigint").alias("units"),
        sum_decimal_text(F.col("amount")).alias("amount_sum"),
        F.count(F.when(~good, F.lit(1))).alias("bad_amounts"))


_FIRST_ORDERS_CTE = f"""
WITH {ORDERS_CTE},
first_orders AS (
  SELECT * FROM orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
),
fo AS (
  SELECT *, {local_day('ts_ms')} AS day,
         regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') AS good,
         CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DECIMAL(30,10)) END AS amount_m
  FROM first_orders
)"""

PRODUCT_DAILY_SALES_SQL = _FIRST_ORDERS_CTE + """
SELECT commodity_id, day, count(*) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(order_num, '[0-9]+') THEN TRY_CAST(order_num AS BIGINT) END) AS BIGINT) AS units,
       CAST(sum(amount_m) AS DOUBLE) AS amount_sum,
       count(*) FILTER (WHERE NOT good) AS bad_amounts
FROM fo GROUP BY commodity_id, day
"""


def grade_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, distinct buyers and amount per user grade and UTC+8 day."""
    orders = first_message_per_order(spark, base, ("usercode", "amount"))
    profiles = current_profiles(read_table(spark, base, "user_dim")).select("user_id", "grade")
    joined = lookup(orders, profiles, orders.usercode == profiles.user_id, "left")
    return joined.groupBy("grade", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("usercode").alias("buyers"),
        sum_decimal_text(F.col("amount")).alias("amount_sum"))


GRADE_DAILY_SALES_SQL = _FIRST_ORDERS_CTE + f""",
cur AS ({USER_DIM_CURRENT_SQL})
SELECT cur.grade, fo.day, count(*) AS orders, count(DISTINCT fo.usercode) AS buyers,
       CAST(sum(fo.amount_m) AS DOUBLE) AS amount_sum
FROM fo LEFT JOIN cur ON fo.usercode = cur.user_id
GROUP BY cur.grade, fo.day
"""


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How orders move between statuses, from consecutive messages of one id.

    The previous status comes from an ordered scan per id, which stays
    parallel even when one id (say the empty one) is very frequent.
    """
    orders = valid_orders(spark, base, fields=("id", "status"))
    scanned = keyed_scan(orders, ["id"], list(ARRIVAL_ORDER), [Lag("status", "from_status")])
    pairs = scanned.where(F.col("from_status").isNotNull())
    return pairs.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("orders"))


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {ORDERS_CTE},
p AS (
  SELECT id, lag(status) OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM orders
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS orders
FROM p WHERE rn > 1 GROUP BY from_status, to_status
"""


def user_order_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each user's orders, split by 30 minutes without orders."""
    orders = valid_orders(spark, base, fields=("usercode", "amount"))
    sess = with_session_start(orders, ["usercode"], "kafka_ts", SESSION_GAP_MS,
                              tiebreak=["kafka_partition", "kafka_offset"])
    return sess.groupBy("usercode", "session_start").agg(
        session_end("kafka_ts", SESSION_GAP_MS).alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        sum_decimal_text(F.col("amount")).alias("amount_sum"))


USER_ORDER_SESSIONS_SQL = f"""
WITH {ORDERS_CTE},
g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS is_start
  FROM orders WINDOW w AS (PARTITION BY usercode ORDER BY ts_ms, kafka_partition, kafka_offset)
),
s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY usercode ORDER BY ts_ms, kafka_partition, kafka_offset
                                 ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT usercode, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 1800000) * 1000) AS session_end, count(*) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DECIMAL(30,10)) END) AS DOUBLE) AS amount_sum
FROM s GROUP BY usercode, sid
"""


def user_orders_json_array(spark: SparkSession, base: str) -> DataFrame:
    """Per user and UTC+8 day, the user's order messages as a JSON array in arrival order.

    Lists are built with partial ``collect_list`` aggregates; the final array
    of one (user, day) is necessarily one value.
    """
    orders = valid_orders(spark, base, fields=("usercode", "amount", "commodity_id", "id"))
    orders = orders.withColumn("day", local_date(F.col("kafka_ts")))
    item = F.struct(arrival_key().alias("o"), F.struct("amount", "commodity_id", "id").alias("v"))
    g = orders.groupBy("usercode", "day").agg(F.count(F.lit(1)).alias("orders"),
                                              F.array_sort(F.collect_list(item)).alias("items"))
    return g.select("usercode", "day", "orders",
                    F.to_json(F.transform("items", lambda x: x["v"])).alias("orders_json"))


USER_ORDERS_JSON_ARRAY_SQL = f"""
WITH {ORDERS_CTE}
SELECT usercode, {local_day('ts_ms')} AS day, count(*) AS orders,
       CAST(to_json(list({{'amount': amount, 'commodity_id': commodity_id, 'id': id}}
                         ORDER BY kafka_ts, kafka_partition, kafka_offset)) AS VARCHAR) AS orders_json
FROM orders GROUP BY ALL
"""


def user_spend_events_from(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union of order spend and direct payments; duplicates kept, nothing matched."""
    order_side = orders.select(F.col("usercode").alias("user_id"),
                               decimal_text_to_double(F.col("amount")).alias("amount"),
                               F.col("kafka_ts").alias("ts"), F.lit("order").alias("source"))
    pay_side = payments.select("user_id", "amount", "ts", F.lit("payment").alias("source"))
    return union_all(order_side, pay_side)


def user_spend_events(spark: SparkSession, base: str) -> DataFrame:
    """Order amounts and direct payments merged into one stream of spend events."""
    orders = valid_orders(spark, base, fields=("usercode", "amount"))
    return user_spend_events_from(orders, read_table(spark, base, "user_amount"))


USER_SPEND_EVENTS_SQL = f"""
WITH {ORDERS_CTE}
SELECT usercode AS user_id,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS amount,
       kafka_ts AS ts, 'order' AS source
FROM orders
UNION ALL
SELECT user_id, amount, ts, 'payment' AS source FROM user_amount
"""


def user_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Per user and UTC+8 day, order spend and direct payments side by side."""
    ev = user_spend_events(spark, base).withColumn("day", local_date(F.col("ts")))
    return ev.groupBy("user_id", "day").agg(
        sum_money(F.when(F.col("source") == "order", F.col("amount"))).alias("order_amount"),
        sum_money(F.when(F.col("source") == "payment", F.col("amount"))).alias("payment_amount"),
        F.count(F.lit(1)).alias("events"))


USER_DAILY_SPEND_SQL = f"""
WITH e AS ({USER_SPEND_EVENTS_SQL})
SELECT user_id, {local_day('epoch_ms(ts)')} AS day,
       CAST(sum(CASE WHEN source = 'order' THEN CAST(amount AS DECIMAL(30,10)) END) AS DOUBLE) AS order_amount,
       CAST(sum(CASE WHEN source = 'payment' THEN CAST(amount AS DECIMAL(30,10)) END) AS DOUBLE) AS payment_amount,
       count(*) AS events
FROM e GROUP BY ALL
"""
