"""App analytics: parsing, quarantine, daily metrics, windows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.functions import jsonfields as J
from riverbed.functions.timefmt import local_date, next_local_midnight_ms
from riverbed.operators.aggregates import distinct_counts
from riverbed.operators.sessions import session_end, with_session_start
from riverbed.operators.windows import tumbling_ms
from riverbed.plans.sql_common import APP_CTE, local_day, ts_from_ms
from riverbed.sources.applog import app_events, parse_app_messages
from riverbed.sources.tables import read_table
from riverbed.sources.topic import arrival_key, distinct_messages

SESSION_GAP_MS = 30 * 60 * 1000
WINDOW_MS = 2000


def app_log_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every app message with its typed fields; malformed documents give nulls."""
    return app_events(spark, base)


APP_LOG_PARSE_SQL = f"""
WITH {APP_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, is_object, app_key, uid, event, event_ms,
       site_id, member, city_id, user_name, items
FROM apps
"""


def app_log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages that are not JSON objects, or objects without a string appKey."""
    parsed = distinct_messages(parse_app_messages(read_table(spark, base, "app_log"),
                                                  keep_value=True, fields=("app_key",)))
    reason = F.when(~F.col("is_object"), F.lit("not_object")).when(
        F.col("app_key").isNull(), F.lit("no_app_key"))
    return parsed.select("kafka_partition", "kafka_offset", "kafka_ts", "value",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


APP_LOG_QUARANTINE_SQL = f"""
WITH {APP_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, value,
       CASE WHEN NOT is_object THEN 'not_object' ELSE 'no_app_key' END AS reason
FROM apps WHERE NOT is_object OR app_key IS NULL
"""


def app_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per app and UTC+8 day: active, new and member users, registrations, launches.

    Two aggregation levels (app, day, device) then (app, day) replace several
    distinct counts.  Between them a device's days are ordered by its first
    arrival in each, so the log is read once.
    """
    ev = app_events(spark, base, fields=("app_key", "uid", "event", "member")).where(
        F.col("app_key").isNotNull()).withColumn("day", local_date(F.col("kafka_ts")))
    per_device = ev.groupBy("app_key", "day", "uid").agg(
        F.max(F.coalesce(F.col("member"), F.lit(False))).alias("is_member"),
        F.count(F.when(F.col("event") == "register", 1)).alias("regs"),
        F.count(F.when(F.col("event") == "launch", 1)).alias("launches"),
        F.min(arrival_key()).alias("arrival"))
    days = Window.partitionBy("app_key", "uid").orderBy("arrival")
    return per_device.withColumn("is_new", F.row_number().over(days) == 1).groupBy("app_key", "day").agg(
        F.count("uid").alias("active_users"),
        F.count(F.when(F.col("uid").isNotNull() & F.col("is_new"), 1)).alias("new_users"),
        F.count(F.when(F.col("uid").isNotNull() & F.col("is_member"), 1)).alias("member_users"),
        F.sum("regs").alias("registrations"),
        F.sum("launches").alias("launches"))


APP_DAILY_METRICS_SQL = f"""
WITH {APP_CTE},
e AS (SELECT *, {local_day('ts_ms')} AS day FROM apps WHERE app_key IS NOT NULL),
firsts AS (
  SELECT app_key, day, count(*) AS new_users FROM (
    SELECT app_key, uid, first(day ORDER BY kafka_ts, kafka_partition, kafka_offset) AS day
    FROM e WHERE uid IS NOT NULL GROUP BY app_key, uid) GROUP BY app_key, day
),
d AS (
  SELECT app_key, day, count(DISTINCT uid) AS active_users,
         count(DISTINCT uid) FILTER (WHERE member) AS member_users,
         count(*) FILTER (WHERE event = 'register') AS registrations,
         count(*) FILTER (WHERE event = 'launch') AS launches
  FROM e GROUP BY app_key, day
)
SELECT d.app_key, d.day, d.active_users, coalesce(f.new_users, 0) AS new_users, d.member_users,
       d.registrations, d.launches
FROM d LEFT JOIN firsts f USING (app_key, day)
"""


def app_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """App events per key in 2-second arrival windows, also rendered as JSON."""
    ev = app_events(spark, base, fields=("app_key",)).where(F.col("app_key").isNotNull())
    _, end = tumbling_ms(F.unix_millis("kafka_ts"), WINDOW_MS)
    g = ev.groupBy("app_key", end.alias("window_end_ms")).agg(F.count(F.lit(1)).alias("event_count"))
    js = F.to_json(F.struct(F.col("event_count").alias("count"), F.col("window_end_ms").alias("end"),
                            F.col("app_key").alias("key")))
    return g.select("app_key", "window_end_ms", "event_count", js.alias("json"))


APP_WINDOW_COUNTS_SQL = f"""
WITH {APP_CTE},
g AS (SELECT app_key, ts_ms - ts_ms % 2000 + 2000 AS window_end_ms, count(*) AS event_count
      FROM apps WHERE app_key IS NOT NULL GROUP BY ALL)
SELECT app_key, window_end_ms, event_count,
       '{{"count":' || event_count || ',"end":' || window_end_ms || ',"key":' || to_json(app_key) || '}}' AS json
FROM g
"""


def app_last_field_name(spark: SparkSession, base: str) -> DataFrame:
    """The last top-level key, in document order, of each JSON object message."""
    msgs = read_table(spark, base, "app_log")
    keyed = msgs.select("kafka_partition", "kafka_offset",
                        J.is_object(J.parse_tolerant(F.col("value"))).alias("is_object"),
                        J.last_top_level_key(F.col("value")).alias("last_key"))
    return distinct_messages(keyed.where(F.col("is_object") & F.col("last_key").isNotNull())
                             ).select("kafka_partition", "kafka_offset", "last_key")


APP_LAST_FIELD_NAME_SQL = f"""
WITH {APP_CTE}
SELECT kafka_partition, kafka_offset, json_keys(value)[-1] AS last_key
FROM apps WHERE is_object AND len(json_keys(value)) > 0
"""


def app_distinct_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct devices per app and UTC+8 day within 5%, with the exact message count.

    Distinct (app, day, device) triples are counted, which holds the bound
    for small groups as well (see ``distinct_counts``).
    """
    ev = app_events(spark, base, fields=("app_key", "uid")).where(F.col("app_key").isNotNull())
    ev = ev.withColumn("day", local_date(F.col("kafka_ts")))
    counts = ev.groupBy("app_key", "day").agg(F.count(F.lit(1)).alias("messages"))
    users = distinct_counts(ev, ["app_key", "day"], "uid", "approx_users")
    return counts.join(users, ["app_key", "day"], "left").select(
        "app_key", "day", "messages", F.coalesce("approx_users", F.lit(0.0)).alias("approx_users"))


def app_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each device's app events grouped into sessions split by 30 idle minutes."""
    ev = app_events(spark, base, fields=("uid", "app_key")).where(F.col("uid").isNotNull())
    sess = with_session_start(ev, ["uid"], "kafka_ts", SESSION_GAP_MS,
                              tiebreak=["kafka_partition", "kafka_offset"])
    return sess.groupBy("uid", "session_start").agg(
        session_end("kafka_ts", SESSION_GAP_MS).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("app_key").alias("apps"))


APP_USER_SESSIONS_SQL = f"""
WITH {APP_CTE},
g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS is_start
  FROM apps WHERE uid IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY ts_ms, kafka_partition, kafka_offset)
),
s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY uid ORDER BY ts_ms, kafka_partition, kafka_offset
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT uid, {ts_from_ms('min(ts_ms)')} AS session_start, {ts_from_ms('max(ts_ms) + 1800000')} AS session_end,
       count(*) AS events, count(DISTINCT app_key) AS apps
FROM s GROUP BY uid, sid
"""


def app_day_trigger_firings(spark: SparkSession, base: str) -> DataFrame:
    """Firings of a day-aware trigger on each app key's 2-second arrival windows.

    Within a key and window, rows go in arrival order and are counted.  From
    the second row on, every row fires the running count.  The first row is
    checked against bounds taken from its arrival: when its device time is at
    or past the next UTC+8 midnight, or at or past the window's last
    millisecond, it fires alone ('reset') and is cleared from the count,
    though it still counts towards reaching the second row.  A window whose
    only row is ordinary fires nothing.
    """
    ev = app_events(spark, base, fields=("app_key", "event_ms")).where(F.col("app_key").isNotNull())
    arrival_ms = F.unix_millis("kafka_ts")
    start, end = tumbling_ms(arrival_ms, WINDOW_MS)
    ev = ev.withColumn("window_start_ms", start).withColumn("_end", end).withColumn("_arr", arrival_ms)
    w = Window.partitionBy("app_key", "window_start_ms").orderBy("kafka_ts", "kafka_partition", "kafka_offset")
    ev = ev.withColumn("_rn", F.row_number().over(w))
    first_reset = (F.col("_rn") == 1) & F.coalesce(
        (F.col("event_ms") >= next_local_midnight_ms(F.col("_arr"))) | (F.col("event_ms") >= F.col("_end") - 1),
        F.lit(False))
    ev = ev.withColumn("_reset", first_reset)
    reset_in_window = F.max(F.col("_reset").cast("int")).over(
        Window.partitionBy("app_key", "window_start_ms"))
    ev = ev.withColumn("pane_count", F.when(F.col("_reset"), F.lit(1)).otherwise(
        F.col("_rn") - reset_in_window).cast("bigint"))
    fired = ev.where(F.col("_reset") | (F.col("_rn") >= 2))
    return fired.select("app_key", F.timestamp_millis("window_start_ms").alias("window_start"),
                        "kafka_partition", "kafka_offset",
                        F.when(F.col("_reset"), F.lit("reset")).otherwise(F.lit("element")).alias("fire_kind"),
                        "pane_count")
