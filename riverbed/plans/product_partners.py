"""Which products are bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.operators.cooccurrence import common_members
from riverbed.plans.sql_common import ORDERS_CTE
from riverbed.sources.tables import read_table
from riverbed.sources.topic import order_messages, valid_orders_from

PARTNERS = 10


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """For each product, the ten others that most of its known buyers also bought; ties go by product number.

    Repeated messages add no buyer, so they need no removal first.
    """
    bought = valid_orders_from(order_messages(spark, base), fields=("usercode", "commodity_id"))
    users = read_table(spark, base, "user_dim").select(F.col("user_id").alias("usercode")).distinct()
    pairs = common_members(bought.select("usercode", "commodity_id").distinct().join(users, "usercode", "left_semi"),
                           "usercode", "commodity_id", most=PARTNERS)
    best = Window.partitionBy("item").orderBy(F.desc("common"), "other")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PARTNERS).select(
        F.col("item").alias("commodity_id"), "rank", F.col("other").alias("other_id"),
        F.col("common").alias("common_buyers"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {ORDERS_CTE},
b AS (SELECT DISTINCT usercode, commodity_id FROM orders WHERE usercode IN (SELECT user_id FROM user_dim)),
p AS (SELECT x.commodity_id, y.commodity_id AS other_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.usercode = y.usercode AND x.commodity_id <> y.commodity_id GROUP BY ALL)
SELECT commodity_id, CAST(row_number() OVER (PARTITION BY commodity_id ORDER BY common_buyers DESC, other_id) AS INTEGER)
         AS rank, other_id, common_buyers
FROM p QUALIFY rank <= 10
"""
