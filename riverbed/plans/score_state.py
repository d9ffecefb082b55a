"""Per-student state on the score stream: run tracking, timers, alerts, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.operators.aggregates import first_in_order, last_in_order
from riverbed.operators.sessions import session_end, with_session_start
from riverbed.operators.scan import Lag, keyed_scan
from riverbed.operators.state import value_at_deadlines, with_runs
from riverbed.plans.score_basics import scores
from riverbed.plans.sql_common import ts_from_ms

ALERT_DELAY_MS = 11_000
SESSION_GAP_MS = 10_000


def _runs(spark: SparkSession, base: str) -> DataFrame:
    df = scores(spark, base).where(F.col("score").isNotNull()).select(
        "name", "proc_ts", "seq", "score", "event_ms")
    return with_runs(df, "name", "score", "proc_ts", "seq")


def _order():
    return F.struct("_t", "seq")


def student_score_state(spark: SparkSession, base: str) -> DataFrame:
    """Per student: first event time, latest score, last rise time, runs and rows."""
    runs = _runs(spark, base)
    g = runs.groupBy("name").agg(
        first_in_order(F.struct("event_ms"), _order()).alias("first"),
        last_in_order("score", _order()).alias("latest_score"),
        F.max("run_start_ms").alias("_last_rise_ms"),
        F.count(F.when(F.col("run_start"), 1)).alias("runs"),
        F.count(F.lit(1)).alias("rows"))
    return g.select("name", F.col("first.event_ms").alias("first_event_ms"), "latest_score",
                    F.timestamp_millis("_last_rise_ms").alias("last_rise_ts"), "runs", "rows")


_RUNS_CTE = """
WITH u AS (SELECT *, epoch_ms(proc_ts) AS t FROM score_feed WHERE score IS NOT NULL),
l AS (SELECT *, lag(score) OVER (PARTITION BY name ORDER BY proc_ts, seq) AS prev FROM u),
s AS (SELECT *, prev IS NULL OR score > prev AS is_start FROM l),
r AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY proc_ts, seq
                                                                ROWS UNBOUNDED PRECEDING) AS run_no FROM s),
runs AS (SELECT name, run_no, min(t) AS start_t, min(t) + 11000 AS deadline FROM r GROUP BY name, run_no),
firsts AS (SELECT name, first(event_ms ORDER BY proc_ts, seq) AS first_event_ms FROM u GROUP BY name)"""

STUDENT_SCORE_STATE_SQL = _RUNS_CTE + f"""
SELECT r.name, f.first_event_ms, first(r.score ORDER BY r.proc_ts DESC, r.seq DESC) AS latest_score,
       {ts_from_ms('max(CASE WHEN r.is_start THEN r.t END)')} AS last_rise_ts,
       count(*) FILTER (WHERE r.is_start) AS runs, count(*) AS rows
FROM r JOIN firsts f USING (name) GROUP BY r.name, f.first_event_ms
"""


def _deadlines(runs: DataFrame) -> DataFrame:
    # runs may start in the same millisecond; the row that starts one tells them apart
    starts = runs.where("run_start").select("name", "run_start_ms", F.col("seq").alias("_deadline_id"))
    return starts.withColumn("deadline_ms", F.col("run_start_ms") + ALERT_DELAY_MS)


def score_timer_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Timer alerts: an alert 11 s after each run start and for every later row of the run.

    Timers are never cancelled.  A run's alert carries the student's latest
    score at its deadline; rows of the run arriving after the deadline alert
    at once with their own score.  Every alert reports the student's first
    event time.
    """
    runs = _runs(spark, base)
    firsts = runs.groupBy("name").agg(first_in_order(F.struct("event_ms"), _order()).alias("f")).select(
        "name", F.col("f.event_ms").alias("first_event_ms"))
    deadlines = _deadlines(runs)
    at_deadline = value_at_deadlines(runs, deadlines, "name", "score", "seq")
    timer_alerts = deadlines.join(at_deadline, ["name", "_deadline_id"]).select(
        "name", F.col("deadline_ms").alias("alert_ms"), F.col("value_at").alias("score"))
    late_rows = runs.where(F.col("_t") > F.col("run_start_ms") + ALERT_DELAY_MS).select(
        "name", F.col("_t").alias("alert_ms"), "score")
    alerts = timer_alerts.unionByName(late_rows).join(firsts, "name")
    return alerts.select("name", F.timestamp_millis("alert_ms").alias("alert_ts"), "score", "first_event_ms")


SCORE_TIMER_ALERTS_SQL = _RUNS_CTE + f"""
SELECT ru.name, {ts_from_ms('ru.deadline')} AS alert_ts,
       (SELECT first(x.score ORDER BY x.proc_ts DESC, x.seq DESC) FROM u x
         WHERE x.name = ru.name AND x.t <= ru.deadline) AS score,
       f.first_event_ms
FROM runs ru JOIN firsts f USING (name)
UNION ALL
SELECT r.name, {ts_from_ms('r.t')} AS alert_ts, r.score, f.first_event_ms
FROM r JOIN runs ru USING (name, run_no) JOIN firsts f USING (name)
WHERE r.t > ru.deadline
"""


def score_decline_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert per run whose score fell and was not followed by a new run within 11 s."""
    runs = _runs(spark, base)
    deadline = F.col("run_start_ms") + ALERT_DELAY_MS
    fell = F.col("prev_value").isNotNull() & (F.col("score") < F.col("prev_value")) & ~F.col("run_start")
    per_run = runs.groupBy("name", "run_start_ms").agg(
        F.max(F.when(fell & (F.col("_t") <= deadline), 1)).alias("_fell"),
        last_in_order(F.when(F.col("_t") <= deadline, F.struct("score")), F.when(
            F.col("_t") <= deadline, _order())).alias("_last"))
    # The next run's start is the previous row when runs are scanned latest
    # first; the ordered scan keeps a student with very many runs parallel.
    per_run = keyed_scan(per_run.withColumn("_desc", -F.col("run_start_ms")), ["name"], ["_desc"],
                         [Lag("run_start_ms", "_next_start")])
    due = per_run.where((F.col("_fell") == 1) & (F.col("_next_start").isNull()
                                                 | (F.col("_next_start") > F.col("run_start_ms") + ALERT_DELAY_MS)))
    return due.select("name", F.timestamp_millis(F.col("run_start_ms") + ALERT_DELAY_MS).alias("alert_ts"),
                      F.col("_last.score").alias("score"))


SCORE_DECLINE_ALERTS_SQL = _RUNS_CTE + f""",
nx AS (SELECT *, lead(start_t) OVER (PARTITION BY name ORDER BY start_t) AS next_start FROM runs)
SELECT nx.name, {ts_from_ms('nx.deadline')} AS alert_ts,
       (SELECT first(x.score ORDER BY x.proc_ts DESC, x.seq DESC) FROM u x
         WHERE x.name = nx.name AND x.t <= nx.deadline) AS score
FROM nx
WHERE (nx.next_start IS NULL OR nx.next_start > nx.deadline)
  AND EXISTS (SELECT 1 FROM r WHERE r.name = nx.name AND r.run_no = nx.run_no
              AND NOT r.is_start AND r.score < r.prev AND r.t <= nx.deadline)
"""


def student_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each student's score rows grouped into sessions split by 10 idle seconds."""
    df = scores(spark, base).select("name", "proc_ts", "seq", "score")
    sess = with_session_start(df, ["name"], "proc_ts", SESSION_GAP_MS, tiebreak=["seq"])
    return sess.groupBy("name", "session_start").agg(
        session_end("proc_ts", SESSION_GAP_MS).alias("session_end"),
        F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


STUDENT_SESSIONS_SQL = f"""
WITH g AS (
  SELECT *, epoch_ms(proc_ts) AS t,
         CASE WHEN epoch_ms(proc_ts) - lag(epoch_ms(proc_ts)) OVER w <= 10000 THEN 0 ELSE 1 END AS is_start
  FROM score_feed WINDOW w AS (PARTITION BY name ORDER BY proc_ts, seq)
),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY name ORDER BY proc_ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT name, {ts_from_ms('min(t)')} AS session_start, {ts_from_ms('max(t) + 10000')} AS session_end,
       count(*) AS rows, sum(score) AS score_sum, min(score) AS min_score, max(score) AS max_score
FROM s GROUP BY name, sid
"""
