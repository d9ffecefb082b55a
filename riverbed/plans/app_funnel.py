"""How far the devices of an app get in a day: launch, then view, then order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.timefmt import local_date
from riverbed.plans.sql_common import APP_CTE, local_day
from riverbed.sources.applog import parse_app_messages
from riverbed.sources.tables import read_table
from riverbed.sources.topic import arrival_key

STEPS = ("launch", "view", "order")


def ordered_steps(events: DataFrame, keys: list[str], event: str, at: str, steps: tuple[str, ...]) -> DataFrame:
    """Per ``keys``, when each step was first reached after the one before it (null: never).

    Only a step's earliest time matters to the next one, so every step is a
    minimum that is combined before the shuffle, and a join with one row per
    key; no sequence of events is ever gathered.  Columns are named after steps.
    """
    reached = events.groupBy(*keys).agg(F.min(F.when(F.col(event) == steps[0], F.col(at))).alias(steps[0]))
    for before, step in zip(steps, steps[1:]):
        later = events.where(F.col(event) == step).join(reached.select(*keys, before), keys).where(
            F.col(at) > F.col(before)).groupBy(*keys).agg(F.min(at).alias(step))
        reached = reached.join(later, keys, "left")
    return reached


def app_order_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per app and UTC+8 day: devices seen, and those that launched, then viewed, then ordered.

    Repeated messages change no minimum, so they need no removal first.
    """
    parsed = parse_app_messages(read_table(spark, base, "app_log"), fields=("app_key", "uid", "event"))
    events = parsed.where("app_key is not null and uid is not null").select(
        "app_key", "uid", "event", local_date(F.col("kafka_ts")).alias("day"), arrival_key().alias("at"))
    devices = ordered_steps(events, ["app_key", "day", "uid"], "event", "at", STEPS)
    return devices.groupBy("app_key", "day").agg(
        F.count("*").alias("devices"), F.count("launch").alias("launched"), F.count("view").alias("viewed"),
        F.count("order").alias("ordered"))


APP_ORDER_FUNNEL_SQL = f"""
WITH {APP_CTE},
e AS (SELECT app_key, uid, event, {local_day('ts_ms')} AS day,
             row_number() OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset) AS pos
      FROM apps WHERE app_key IS NOT NULL AND uid IS NOT NULL),
l AS (SELECT app_key, day, uid, min(pos) FILTER (WHERE event = 'launch') AS pos FROM e GROUP BY ALL),
v AS (SELECT e.app_key, e.day, e.uid, min(e.pos) AS pos FROM e JOIN l USING (app_key, day, uid)
      WHERE e.event = 'view' AND e.pos > l.pos GROUP BY ALL),
o AS (SELECT DISTINCT e.app_key, e.day, e.uid, 1 AS pos FROM e JOIN v USING (app_key, day, uid)
      WHERE e.event = 'order' AND e.pos > v.pos)
SELECT l.app_key, l.day, count(*) AS devices, count(l.pos) AS launched, count(v.pos) AS viewed, count(o.pos) AS ordered
FROM l LEFT JOIN v USING (app_key, day, uid) LEFT JOIN o USING (app_key, day, uid)
GROUP BY l.app_key, l.day
"""
