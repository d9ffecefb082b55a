"""User profiles: the current-profile lookup, a type-2 history and as-of enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.operators.lookup import lookup
from riverbed.sources.tables import read_table
from riverbed.plans.sql_common import ORDERS_CTE
from riverbed.sources.topic import valid_orders

# Among rows of one user and time, the greatest by these texts wins (nulls lowest).
PROFILE_TIEBREAK = ("user_name", "phone", "email", "grade", "addr")


def profile_versions(users: DataFrame) -> DataFrame:
    """One row per (user_id, updated_at): the version's values by the tie rule."""
    best = users.groupBy("user_id", "updated_at").agg(
        F.max(F.struct(*[F.col(c) for c in PROFILE_TIEBREAK])).alias("v"))
    return best.select("user_id", "updated_at", *[F.col("v." + c).alias(c) for c in PROFILE_TIEBREAK])


def current_profiles(users: DataFrame) -> DataFrame:
    """Latest version per user_id, plus how many versions the user has."""
    versions = profile_versions(users)
    cur = versions.groupBy("user_id").agg(
        F.max_by(F.struct(*PROFILE_TIEBREAK, "updated_at"), F.col("updated_at")).alias("c"),
        F.count(F.lit(1)).alias("versions"))
    return cur.select("user_id", "c.user_name", "c.phone", "c.addr", "c.email", "c.grade",
                      "c.updated_at", "versions")


def user_dim_current(spark: SparkSession, base: str) -> DataFrame:
    """Current profile per user id, as the enrichment lookup loads it.

    A missing or unreadable user table raises instead of yielding an empty lookup.
    """
    return current_profiles(read_table(spark, base, "user_dim"))


USER_DIM_CURRENT_SQL = """
WITH v AS (
  SELECT user_id, updated_at,
         max((user_name, phone, email, grade, addr)) AS best
  FROM (SELECT DISTINCT * FROM user_dim) GROUP BY user_id, updated_at
), r AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS versions,
         row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn
  FROM v
)
SELECT user_id, best[1] AS user_name, best[2] AS phone, best[5] AS addr, best[3] AS email,
       best[4] AS grade, updated_at, versions
FROM r WHERE rn = 1
"""


def user_dim_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history: one row per profile version with its validity interval."""
    versions = profile_versions(read_table(spark, base, "user_dim"))
    nxt = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    hist = versions.withColumn("valid_to", nxt)
    return hist.select("user_id", "user_name", "phone", "addr", "email", "grade",
                       F.col("updated_at").alias("valid_from"), "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))


USER_DIM_HISTORY_SQL = """
WITH v AS (
  SELECT user_id, updated_at, max((user_name, phone, email, grade, addr)) AS best
  FROM user_dim GROUP BY user_id, updated_at
)
SELECT user_id, best[1] AS user_name, best[2] AS phone, best[5] AS addr, best[3] AS email,
       best[4] AS grade, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""


def orders_dw_asof_user(spark: SparkSession, base: str) -> DataFrame:
    """Each valid order with the profile version in effect when it arrived.

    The history gives each version a validity interval, so the as-of match is
    an equi-join on the user id with a range condition; at most one version
    matches a message.
    """
    orders = valid_orders(spark, base, fields=("id", "usercode"))
    hist = user_dim_history(spark, base).select(
        "user_id", "user_name", "grade", "valid_from", "valid_to")
    cond = ((orders.usercode == hist.user_id) & (hist.valid_from <= orders.kafka_ts)
            & (hist.valid_to.isNull() | (orders.kafka_ts < hist.valid_to)))
    joined = lookup(orders, hist, cond, "left")
    return joined.select("kafka_partition", "kafka_offset", "id", "usercode", "user_name", "grade",
                         F.col("valid_from").alias("profile_from"))



ORDERS_DW_ASOF_USER_SQL = f"""
WITH {ORDERS_CTE},
h AS ({USER_DIM_HISTORY_SQL})
SELECT o.kafka_partition, o.kafka_offset, o.id, o.usercode, h.user_name, h.grade,
       h.valid_from AS profile_from
FROM orders o LEFT JOIN h
  ON o.usercode = h.user_id AND h.valid_from <= o.kafka_ts
 AND (h.valid_to IS NULL OR o.kafka_ts < h.valid_to)
"""
