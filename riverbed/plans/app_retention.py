"""How many of a day's new devices come back on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.functions.timefmt import local_date
from riverbed.plans.sql_common import APP_CTE, local_day
from riverbed.sources.applog import parse_app_messages
from riverbed.sources.tables import read_table


def app_device_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per app and first UTC+8 day of use: the devices that started then, and how many were seen each later day.

    A device is reduced to its set of days before the shuffle, which repeated
    messages do not change; the set is no longer than the calendar.
    """
    parsed = parse_app_messages(read_table(spark, base, "app_log"), fields=("app_key", "uid"))
    devices = parsed.where("app_key is not null and uid is not null").groupBy("app_key", "uid").agg(
        F.collect_set(local_date(F.col("kafka_ts"))).alias("days"))
    seen = devices.select("app_key", F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    returned = seen.groupBy("app_key", "cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count("*").alias("returned"))
    cohort = Window.partitionBy("app_key", "cohort_day")
    return returned.select("app_key", "cohort_day", "days_later",
                           F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(cohort).alias("cohort_size"),
                           "returned")


APP_DEVICE_RETENTION_SQL = f"""
WITH {APP_CTE},
d AS (SELECT DISTINCT app_key, uid, {local_day('ts_ms')} AS day FROM apps
      WHERE app_key IS NOT NULL AND uid IS NOT NULL),
c AS (SELECT app_key, uid, min(day) AS cohort_day FROM d GROUP BY ALL),
s AS (SELECT app_key, cohort_day, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT s.app_key, s.cohort_day, CAST(d.day - s.cohort_day AS INTEGER) AS days_later, s.cohort_size,
       count(*) AS returned
FROM d JOIN c USING (app_key, uid) JOIN s ON s.app_key = c.app_key AND s.cohort_day = c.cohort_day
GROUP BY ALL
"""
