"""Per-product order totals: the live totals job and its building blocks.

The live job keys valid order lines by product, counts them in five-minute
arrival windows and keeps only the latest window per product in a key-value
store.  The batch forms here compute the same values over the landed topic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.functions.numbers import (decimal_text_to_double, decimal_text_to_money, is_decimal_text,
                                        sum_decimal_text)
from riverbed.functions.timefmt import wall_text_to_instant
from riverbed.operators.accumulators import RelativeQuantiles, accumulate
from riverbed.operators.aggregates import distinct_counts
from riverbed.operators.lateness import is_late, with_record_watermark
from riverbed.operators.scan import RowNumber, RunningSum, keyed_scan
from riverbed.operators.windows import tumbling, tumbling_ms
from riverbed.plans.sql_common import ORDERS_CTE, ts_from_ms
from riverbed.sources.topic import ARRIVAL_ORDER, arrival_key, valid_orders

WINDOW = "5 minutes"
WINDOW_MS = 300_000
WATERMARK_DELAY_MS = 3_000


def priced_orders(spark: SparkSession, base: str, fields=("commodity_id", "amount", "create_time")) -> DataFrame:
    """Distinct valid order messages whose amount is plain decimal text."""
    orders = valid_orders(spark, base, fields=fields)
    return orders.where(is_decimal_text(F.col("amount")))


def window_totals(priced: DataFrame) -> DataFrame:
    """Count, exact amount sum and last create_time per product and arrival window."""
    w = tumbling("kafka_ts", WINDOW)
    grouped = priced.groupBy("commodity_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"),
        sum_decimal_text(F.col("amount")).alias("amount_sum"),
        F.max_by("create_time", arrival_key()).alias("last_create_time"),
    )
    return grouped.select("commodity_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "order_count", "amount_sum",
                          "last_create_time")


def product_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order count, amount and last order time per product and 5-minute arrival window."""
    return window_totals(priced_orders(spark, base))


PRODUCT_WINDOW_TOTALS_SQL = f"""
WITH {ORDERS_CTE}
SELECT commodity_id,
       {ts_from_ms('ts_ms - ts_ms % 300000')} AS window_start,
       {ts_from_ms('ts_ms - ts_ms % 300000 + 300000')} AS window_end,
       count(*) AS order_count,
       CAST(sum(amount_m) AS DOUBLE) AS amount_sum,
       first(create_time ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS last_create_time
FROM priced
GROUP BY ALL
"""


def latest_window_per_product(totals: DataFrame) -> DataFrame:
    """The store's final state: each product's most recent window."""
    latest = totals.groupBy("commodity_id").agg(
        F.max_by(F.struct(*[c for c in totals.columns if c != "commodity_id"]),
                 F.col("window_start")).alias("t"))
    return latest.select("commodity_id", "t.*")


def live_product_totals_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the live totals store (latest window per product)."""
    return latest_window_per_product(product_window_totals(spark, base))


LIVE_PRODUCT_TOTALS_SQL = f"""
WITH t AS ({PRODUCT_WINDOW_TOTALS_SQL})
SELECT commodity_id, window_start, window_end, order_count, amount_sum, last_create_time
FROM t QUALIFY row_number() OVER (PARTITION BY commodity_id ORDER BY window_start DESC) = 1
"""


def live_product_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each message with its product window's running count and amount (fire on every element).

    The running values come from an ordered scan keyed by (product, window),
    so even a hot product inside one window is spread over several tasks.
    Whole units and fractions are summed apart, both as whole numbers, so the
    last running amount of a window equals its total.
    """
    priced = priced_orders(spark, base, fields=("commodity_id", "amount"))
    rows = (priced.withColumn("window_start", tumbling("kafka_ts", WINDOW).start)
            .withColumn("_money", decimal_text_to_money(F.col("amount")))
            .withColumn("_units", F.floor("_money"))
            .select("kafka_partition", "kafka_offset", "kafka_ts", "commodity_id", "window_start",
                    F.col("_units").cast("double").alias("_units"),
                    ((F.col("_money") - F.col("_units")).cast("decimal(11,10)") * 10 ** 10).cast("double")
                    .alias("_fraction"),
                    F.when(F.col("_money").isNull(), decimal_text_to_double(F.col("amount"))).alias("_larger")))
    scanned = keyed_scan(rows, ["commodity_id", "window_start"], list(ARRIVAL_ORDER),
                         [RowNumber("running_count"), RunningSum("_units", "_all_units"),
                          RunningSum("_fraction", "_all_fractions"), RunningSum("_larger", "_all_larger")])
    exact = (F.col("_all_units").cast("decimal(26,0)")
             + F.col("_all_fractions").cast("decimal(20,0)") * F.lit(Decimal("0.0000000001")))
    return scanned.select("kafka_partition", "kafka_offset", "commodity_id", "window_start",
                          "running_count", (exact.cast("double") + F.col("_all_larger")).alias("running_amount"))


LIVE_PRODUCT_RUNNING_TOTALS_SQL = f"""
WITH {ORDERS_CTE}
SELECT kafka_partition, kafka_offset, commodity_id,
       {ts_from_ms('ts_ms - ts_ms % 300000')} AS window_start,
       count(*) OVER w AS running_count,
       CAST(sum(amount_m) OVER w AS DOUBLE) AS running_amount
FROM priced
WINDOW w AS (PARTITION BY commodity_id, ts_ms - ts_ms % 300000
             ORDER BY kafka_ts, kafka_partition, kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def order_amount_tuples(spark: SparkSession, base: str) -> DataFrame:
    """(product, numeric amount, order time) per valid message, as keyed by the live job."""
    priced = priced_orders(spark, base)
    return priced.select("kafka_partition", "kafka_offset", "commodity_id",
                         decimal_text_to_double(F.col("amount")).alias("amount"), "create_time")


ORDER_AMOUNT_TUPLES_SQL = f"""
WITH {ORDERS_CTE}
SELECT kafka_partition, kafka_offset, commodity_id, amount_d AS amount, create_time FROM priced
"""


def order_amount_cast_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Valid order lines whose amount is not a plain decimal number."""
    orders = valid_orders(spark, base, fields=("id", "amount"))
    return orders.where(~is_decimal_text(F.col("amount"))).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "id", F.col("amount").alias("amount_text"))


ORDER_AMOUNT_CAST_REJECTS_SQL = f"""
WITH {ORDERS_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, id, amount AS amount_text
FROM orders WHERE NOT regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?')
"""


def _event_time_orders(spark: SparkSession, base: str) -> DataFrame:
    """Priced orders with a real create_time, their event time, window and watermark."""
    priced = priced_orders(spark, base)
    # milliseconds, as the ordered scan holds no timestamps of far years
    ev = priced.withColumn("event_ms", F.unix_millis(wall_text_to_instant(F.col("create_time")))).where(
        F.col("event_ms").isNotNull())
    start, end = tumbling_ms(F.col("event_ms"), WINDOW_MS)
    ev = ev.withColumn("window_start_ms", start).withColumn("window_end_ms", end)
    ev = with_record_watermark(ev, "event_ms", list(ARRIVAL_ORDER), WATERMARK_DELAY_MS)
    return ev.withColumn("is_late", is_late(F.col("window_end_ms"), F.col("watermark_ms")))


def product_event_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per product, 5-minute windows of order creation time; late orders dropped."""
    ev = _event_time_orders(spark, base).where(~F.col("is_late"))
    g = ev.groupBy("commodity_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("order_count"),
        sum_decimal_text(F.col("amount")).alias("amount_sum"))
    return g.select("commodity_id",
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
                    "order_count", "amount_sum")


def product_late_orders(spark: SparkSession, base: str) -> DataFrame:
    """Side output: order messages whose event-time window had already closed."""
    ev = _event_time_orders(spark, base).where(F.col("is_late"))
    return ev.select("kafka_partition", "kafka_offset", "commodity_id",
                     F.timestamp_millis("event_ms").alias("event_ts"),
                     F.timestamp_millis("window_start_ms").alias("window_start"),
                     F.timestamp_millis("watermark_ms").alias("watermark"))


_EVENT_TIME_CTE = f"""
WITH {ORDERS_CTE},
ev AS (
  SELECT *, epoch_ms(CAST(create_time AS TIMESTAMP)) - 28800000 AS event_ms
  FROM priced
  WHERE regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
    AND TRY_CAST(create_time AS TIMESTAMP) IS NOT NULL
),
wm AS (
  SELECT *, event_ms - event_ms % 300000 AS ws,
         max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM ev
),
flagged AS (
  SELECT *, coalesce(ws + 300000 - 1 <= watermark_ms, false) AS is_late FROM wm
)"""

PRODUCT_EVENT_TIME_WINDOWS_SQL = _EVENT_TIME_CTE + f"""
SELECT commodity_id, {ts_from_ms('ws')} AS window_start, {ts_from_ms('ws + 300000')} AS window_end,
       count(*) AS order_count, CAST(sum(amount_m) AS DOUBLE) AS amount_sum
FROM flagged WHERE NOT is_late GROUP BY commodity_id, ws
"""

PRODUCT_LATE_ORDERS_SQL = _EVENT_TIME_CTE + f"""
SELECT kafka_partition, kafka_offset, commodity_id, {ts_from_ms('event_ms')} AS event_ts,
       {ts_from_ms('ws')} AS window_start, {ts_from_ms('watermark_ms')} AS watermark
FROM flagged WHERE is_late
"""


def top_products_per_hour(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by order amount in each arrival hour.

    Totals per (hour, product) are aggregated first (map-side partial sums),
    so the ranking window only sees one row per product and hour.
    """
    priced = priced_orders(spark, base, fields=("commodity_id", "amount"))
    hourly = priced.groupBy(F.window("kafka_ts", "1 hour").start.alias("hour_start"), "commodity_id").agg(
        sum_decimal_text(F.col("amount")).alias("amount_sum"),
        F.count(F.lit(1)).alias("orders"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(
        F.col("amount_sum").desc(), F.col("commodity_id").asc()))
    ranked = hourly.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("hour_start", "rank", "commodity_id", "amount_sum", "orders")


TOP_PRODUCTS_PER_HOUR_SQL = f"""
WITH {ORDERS_CTE},
hourly AS (
  SELECT ts_ms - ts_ms % 3600000 AS h, commodity_id,
         CAST(sum(amount_m) AS DOUBLE) AS amount_sum, count(*) AS orders
  FROM priced GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY amount_sum DESC, commodity_id) AS INTEGER) AS rank
  FROM hourly
)
SELECT {ts_from_ms('h')} AS hour_start, rank, commodity_id, amount_sum, orders
FROM ranked WHERE rank <= 10
"""


def product_amount_quantiles_approx(spark: SparkSession, base: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amount per product, exact count.

    ``percentile_approx`` keeps a mergeable sketch per product, so a hot
    product is summarised map-side instead of being gathered in one task.
    Relative rank error is about 1/accuracy.
    """
    priced = priced_orders(spark, base, fields=("commodity_id", "amount"))
    amount = decimal_text_to_double(F.col("amount"))
    q = F.percentile_approx(amount, [0.5, 0.95], accuracy)
    return priced.groupBy("commodity_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "commodity_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def product_hourly_amount_spread(spark: SparkSession, base: str) -> DataFrame:
    """Median, 95th and 99th percentile of amount per product and arrival hour, each within 1% of an exact one.

    Unlike ``product_amount_quantiles_approx``, whose error is one of rank, this
    stays close to the amount itself where few orders are far larger than the rest.
    """
    priced = priced_orders(spark, base, fields=("commodity_id", "amount")).select(
        "commodity_id", F.date_trunc("hour", "kafka_ts").alias("hour"),
        decimal_text_to_double(F.col("amount")).alias("amount"))
    return accumulate(priced, ["commodity_id", "hour"], RelativeQuantiles("amount", (0.5, 0.95, 0.99)),
                      "orders BIGINT, p50 DOUBLE, p95 DOUBLE, p99 DOUBLE")


def product_distinct_buyers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers (exact usercode text) per product, with the exact order count.

    The answer must stay within 5% of the exact count for every product, small
    ones included, and must not depend on how the input is split; counting
    de-duplicated (product, buyer) pairs meets both at the cost of one extra
    shuffle of distinct pairs.
    """
    orders = valid_orders(spark, base, fields=("commodity_id", "usercode"))
    counts = orders.groupBy("commodity_id").agg(F.count(F.lit(1)).alias("orders"))
    buyers = distinct_counts(orders, ["commodity_id"], "usercode", "approx_buyers")
    return counts.join(buyers, "commodity_id", "left").select(
        "commodity_id", "orders", F.coalesce("approx_buyers", F.lit(0.0)).alias("approx_buyers"))
