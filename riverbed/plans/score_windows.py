"""Windowed work on the score stream: arrival-time windows, triggers, event-time lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riverbed.functions.numbers import sum_money
from riverbed.operators.aggregates import concat_in_order, first_in_order, last_in_order
from riverbed.operators.lateness import is_late, with_record_watermark
from riverbed.operators.scan import RunningSum, keyed_scan
from riverbed.operators.triggers import count_or_timeout_partitions, running_frame, threshold_panes
from riverbed.operators.windows import count_windows, gapped_sliding, tumbling, tumbling_ms
from riverbed.plans.score_basics import scores
from riverbed.plans.sql_common import ts_from_ms

ARRIVAL = ("proc_ts", "seq")
FIVE_SECONDS = "5 seconds"


def _arrival_key():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _bucket(col_ms: str, size_ms: int) -> str:
    return f"({col_ms} - (({col_ms} % {size_ms}) + {size_ms}) % {size_ms})"


_PROC_MS = "epoch_ms(proc_ts)"


def subject_window_sum_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """Score sum per subject and 5-second arrival window; other fields from the first row."""
    df = scores(spark, base).where(F.col("subject").isNotNull())
    w = tumbling("proc_ts", FIVE_SECONDS)
    rest = F.struct(F.col("seq").alias("first_seq"), "name", "id", "clazz", "tuition", "event_ms", "time_date")
    g = df.groupBy("subject", w.alias("w")).agg(F.sum("score").alias("score_sum"),
                                                 first_in_order(rest, _arrival_key()).alias("f"))
    return g.select("subject", F.col("w.start").alias("window_start"), "score_sum", "f.*")


SUBJECT_WINDOW_SUM_KEEP_FIRST_SQL = f"""
SELECT subject, {ts_from_ms(_bucket(_PROC_MS, 5000))} AS window_start, sum(score) AS score_sum,
       first(seq ORDER BY proc_ts, seq) AS first_seq, first(name ORDER BY proc_ts, seq) AS name,
       first(id ORDER BY proc_ts, seq) AS id, first(clazz ORDER BY proc_ts, seq) AS clazz,
       first(tuition ORDER BY proc_ts, seq) AS tuition, first(event_ms ORDER BY proc_ts, seq) AS event_ms,
       first(time_date ORDER BY proc_ts, seq) AS time_date
FROM score_feed WHERE subject IS NOT NULL GROUP BY subject, {_bucket(_PROC_MS, 5000)}
"""


def subject_window_reduce_concat(spark: SparkSession, base: str) -> DataFrame:
    """Reduce each subject's 5-second window: sum tuition and score, join subjects with ---."""
    df = scores(spark, base).where(F.col("subject").isNotNull())
    w = tumbling("proc_ts", FIVE_SECONDS)
    g = df.groupBy("subject", w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum"),
        sum_money(F.col("tuition")).alias("tuition_sum"),
        concat_in_order("subject", _arrival_key(), "---").alias("subjects"))
    return g.select("subject", F.col("w.start").alias("window_start"), "rows", "score_sum",
                    "tuition_sum", "subjects")


SUBJECT_WINDOW_REDUCE_CONCAT_SQL = f"""
SELECT subject, {ts_from_ms(_bucket(_PROC_MS, 5000))} AS window_start, count(*) AS rows,
       sum(score) AS score_sum, CAST(sum(CAST(tuition AS DECIMAL(30,10))) AS DOUBLE) AS tuition_sum,
       string_agg(subject, '---' ORDER BY proc_ts, seq) AS subjects
FROM score_feed WHERE subject IS NOT NULL GROUP BY subject, {_bucket(_PROC_MS, 5000)}
"""


def score_window_count_sum_last(spark: SparkSession, base: str) -> DataFrame:
    """Per score value and 5-second arrival window: count, sum and last subject."""
    df = scores(spark, base).where(F.col("score").isNotNull())
    w = tumbling("proc_ts", FIVE_SECONDS)
    g = df.groupBy("score", w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum"),
        last_in_order(F.struct("subject"), _arrival_key()).alias("last"))
    return g.select("score", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rows", "score_sum", F.col("last.subject").alias("last_subject"))


SCORE_WINDOW_COUNT_SUM_LAST_SQL = f"""
SELECT score, {ts_from_ms(_bucket(_PROC_MS, 5000))} AS window_start,
       {ts_from_ms(_bucket(_PROC_MS, 5000) + ' + 5000')} AS window_end,
       count(*) AS rows, sum(score) AS score_sum,
       first(subject ORDER BY proc_ts DESC, seq DESC) AS last_subject
FROM score_feed WHERE score IS NOT NULL GROUP BY score, {_bucket(_PROC_MS, 5000)}
"""


def subject_window_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per subject and 5-second arrival window: bounds (epoch ms), total score and rows."""
    df = scores(spark, base).where(F.col("subject").isNotNull())
    start, end = tumbling_ms(F.unix_millis("proc_ts"), 5000)
    g = df.groupBy("subject", start.alias("window_start_ms")).agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.count(F.lit(1)).alias("rows"))
    return g.select("subject", "window_start_ms", (F.col("window_start_ms") + 5000).alias("window_end_ms"),
                    "total_score", "rows")


SUBJECT_WINDOW_BOUNDS_SQL = f"""
SELECT subject, {_bucket(_PROC_MS, 5000)} AS window_start_ms, {_bucket(_PROC_MS, 5000)} + 5000 AS window_end_ms,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score, count(*) AS rows
FROM score_feed WHERE subject IS NOT NULL GROUP BY ALL
"""


def score_cumulative_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per score value, each 5-second window's sum and the running total over its windows.

    Window sums are aggregated first; the running total over a key's windows
    is an ordered scan, so a key with very many windows is still split.
    """
    df = scores(spark, base).where(F.col("score").isNotNull())
    w = tumbling("proc_ts", FIVE_SECONDS)
    sums = df.groupBy("score", w.start.alias("window_start")).agg(F.sum("score").alias("window_sum"))
    scanned = keyed_scan(sums, ["score"], ["window_start"], [RunningSum("window_sum", "_run")])
    return scanned.select("score", "window_start", "window_sum", F.col("_run").cast("bigint").alias("running_sum"))


SCORE_CUMULATIVE_WINDOWS_SQL = f"""
WITH s AS (SELECT score, {_bucket(_PROC_MS, 5000)} AS ws, sum(score) AS window_sum
           FROM score_feed WHERE score IS NOT NULL GROUP BY ALL)
SELECT score, {ts_from_ms('ws')} AS window_start, window_sum,
       CAST(sum(window_sum) OVER (PARTITION BY score ORDER BY ws ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM s
"""


def score_window_all(spark: SparkSession, base: str) -> DataFrame:
    """Total score over all students in each 2-second arrival window (no key)."""
    w = tumbling("proc_ts", "2 seconds")
    g = scores(spark, base).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("rows"),
                                                      F.sum("score").alias("score_sum"))
    return g.select(F.col("w.start").alias("window_start"), "rows", "score_sum")


SCORE_WINDOW_ALL_SQL = f"""
SELECT {ts_from_ms(_bucket(_PROC_MS, 2000))} AS window_start, count(*) AS rows, sum(score) AS score_sum
FROM score_feed GROUP BY {_bucket(_PROC_MS, 2000)}
"""


def subject_sliding_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per subject, 1-second windows every 2 seconds of arrival; gap rows belong to none."""
    df = gapped_sliding(scores(spark, base).where(F.col("subject").isNotNull()), "proc_ts", 1000, 2000)
    return df.groupBy("subject", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum"))


SUBJECT_SLIDING_WINDOWS_SQL = f"""
SELECT subject, {ts_from_ms(_bucket(_PROC_MS, 2000))} AS window_start,
       {ts_from_ms(_bucket(_PROC_MS, 2000) + ' + 1000')} AS window_end, count(*) AS rows, sum(score) AS score_sum
FROM score_feed WHERE subject IS NOT NULL AND (({_PROC_MS} % 2000) + 2000) % 2000 < 1000
GROUP BY ALL
"""


def score_running_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Fire every element: the running count and score sum of its (score, 5 s window)."""
    df = scores(spark, base).where(F.col("score").isNotNull())
    df = df.withColumn("window_start", tumbling("proc_ts", FIVE_SECONDS).start)
    run = running_frame(["score", "window_start"], list(ARRIVAL))
    return df.select("seq", "score", "window_start", F.count(F.lit(1)).over(run).alias("running_rows"),
                     F.sum("score").over(run).alias("running_sum"))


SCORE_RUNNING_WINDOW_TOTALS_SQL = f"""
SELECT seq, score, {ts_from_ms(_bucket(_PROC_MS, 5000))} AS window_start,
       count(*) OVER w AS running_rows, sum(score) OVER w AS running_sum
FROM score_feed WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY score, {_bucket(_PROC_MS, 5000)} ORDER BY proc_ts, seq ROWS UNBOUNDED PRECEDING)
"""


def subject_threshold_panes(spark: SparkSession, base: str, threshold: int = 2) -> DataFrame:
    """Fire-and-purge panes per subject window once its running count reaches the threshold."""
    df = scores(spark, base).where(F.col("subject").isNotNull())
    df = df.withColumn("window_start", tumbling("proc_ts", FIVE_SECONDS).start).withColumn("_one", F.lit(1))
    panes = threshold_panes(df, ["subject", "window_start"], list(ARRIVAL), "_one", threshold)
    return panes.groupBy("subject", "window_start", "pane_index").agg(
        F.count(F.lit(1)).alias("rows"),
        first_in_order("seq", _arrival_key()).alias("first_seq"),
        last_in_order("seq", _arrival_key()).alias("last_seq"))


SUBJECT_THRESHOLD_PANES_SQL = f"""
WITH r AS (
  SELECT seq, subject, {_bucket(_PROC_MS, 5000)} AS ws,
         row_number() OVER (PARTITION BY subject, {_bucket(_PROC_MS, 5000)} ORDER BY proc_ts, seq) AS rn,
         count(*) OVER (PARTITION BY subject, {_bucket(_PROC_MS, 5000)}) AS n
  FROM score_feed WHERE subject IS NOT NULL
)
SELECT subject, {ts_from_ms('ws')} AS window_start,
       CAST(CASE WHEN rn <= 2 THEN 0 ELSE rn - 2 END AS INTEGER) AS pane_index,
       count(*) AS rows, first(seq ORDER BY rn) AS first_seq, first(seq ORDER BY rn DESC) AS last_seq
FROM r WHERE n >= 2 GROUP BY ALL
"""


def subject_count_or_timeout(spark: SparkSession, base: str, size: int = 3,
                             interval_ms: int = 5000, window_ms: int = 20_000) -> DataFrame:
    """Report each subject window after ``size`` new rows, ``interval_ms`` after the
    first new row, and at the window's end.

    Firing depends on the sequence of rows, so rows are clustered by
    (subject, window), sorted by arrival, and replayed in one pass per
    partition; a window is bounded by its length.
    """
    df = scores(spark, base).where(F.col("subject").isNotNull())
    ms = F.unix_millis("proc_ts")
    start, _ = tumbling_ms(ms, window_ms)
    rows = (df.select(F.col("subject").alias("key"), start.alias("ws"), ms.alias("t"), "seq")
            .repartition("key", "ws").sortWithinPartitions("key", "ws", "t", "seq"))
    out = rows.mapInPandas(count_or_timeout_partitions(size, interval_ms, window_ms),
                           "key string, ws long, fire_ms long, fire_kind string, rows long")
    return out.select(F.col("key").alias("subject"), F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis("fire_ms").alias("fire_time"), "fire_kind", "rows")


def subject_count_windows(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Per subject, score sums over every ``size`` consecutive rows; no partial tail."""
    df = scores(spark, base).where(F.col("subject").isNotNull()).select("subject", "proc_ts", "seq", "score")
    numbered = count_windows(df, ["subject"], list(ARRIVAL), size)
    g = numbered.groupBy("subject", "window_index").agg(
        F.count(F.lit(1)).alias("_n"),
        first_in_order("seq", _arrival_key()).alias("first_seq"),
        last_in_order("seq", _arrival_key()).alias("last_seq"),
        F.sum("score").alias("score_sum"))
    return g.where(F.col("_n") == size).drop("_n")


SUBJECT_COUNT_WINDOWS_SQL = """
WITH r AS (
  SELECT *, (row_number() OVER (PARTITION BY subject ORDER BY proc_ts, seq) - 1) // 5 AS window_index
  FROM score_feed WHERE subject IS NOT NULL
)
SELECT subject, CAST(window_index AS BIGINT) AS window_index, first(seq ORDER BY proc_ts, seq) AS first_seq,
       first(seq ORDER BY proc_ts DESC, seq DESC) AS last_seq, sum(score) AS score_sum
FROM r GROUP BY subject, window_index HAVING count(*) = 5
"""


def _watermarked(spark: SparkSession, base: str, window_ms: int) -> DataFrame:
    """Used rows (event time and score present) with window, per-record watermark and lateness."""
    df = scores(spark, base).where(F.col("event_ms").isNotNull() & F.col("score").isNotNull())
    start, end = tumbling_ms(F.col("event_ms"), window_ms)
    df = df.withColumn("window_start_ms", start).withColumn("window_end_ms", end)
    df = with_record_watermark(df, "event_ms", list(ARRIVAL), 3000)
    return df.withColumn("is_late", is_late(F.col("window_end_ms"), F.col("watermark_ms")))


def _on_time_windows(spark: SparkSession, base: str, window_ms: int) -> DataFrame:
    df = _watermarked(spark, base, window_ms).where(~F.col("is_late"))
    return df.groupBy("score", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum"),
        concat_in_order("subject", _arrival_key(), "", null_text="null").alias("subjects"))


def score_watermark_windows(spark: SparkSession, base: str) -> DataFrame:
    """4-second event-time windows per score value; late rows (3 s watermark) dropped."""
    return _on_time_windows(spark, base, 4000)


def score_punctuated_windows(spark: SparkSession, base: str) -> DataFrame:
    """2-second event-time windows per score value under a per-row 3 s watermark."""
    return _on_time_windows(spark, base, 2000)


def score_watermark_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per used row: its watermark, 2-second event window and lateness."""
    df = _watermarked(spark, base, 2000)
    return df.select("seq", "event_ms", "watermark_ms", "window_start_ms", "is_late")


def score_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Side output of late rows (2-second windows), marked with tuition 8888888."""
    df = _watermarked(spark, base, 2000).where(F.col("is_late"))
    return df.select("seq", "name", "subject", "score", "event_ms", "window_start_ms", "watermark_ms",
                     F.lit(8888888.0).alias("tuition"))


def _watermark_sql(window_ms: int) -> str:
    return f"""
WITH u AS (SELECT * FROM score_feed WHERE event_ms IS NOT NULL AND score IS NOT NULL),
w AS (
  SELECT *, {_bucket('event_ms', window_ms)} AS window_start_ms,
         max(event_ms) OVER (ORDER BY proc_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM u
),
f AS (SELECT *, coalesce(window_start_ms + {window_ms} - 1 <= watermark_ms, false) AS is_late FROM w)"""


SCORE_WATERMARK_WINDOWS_SQL = _watermark_sql(4000) + """
SELECT score, window_start_ms, window_start_ms + 4000 AS window_end_ms, count(*) AS rows, sum(score) AS score_sum,
       string_agg(coalesce(subject, 'null'), '' ORDER BY proc_ts, seq) AS subjects
FROM f WHERE NOT is_late GROUP BY score, window_start_ms
"""

SCORE_PUNCTUATED_WINDOWS_SQL = _watermark_sql(2000) + """
SELECT score, window_start_ms, window_start_ms + 2000 AS window_end_ms, count(*) AS rows, sum(score) AS score_sum,
       string_agg(coalesce(subject, 'null'), '' ORDER BY proc_ts, seq) AS subjects
FROM f WHERE NOT is_late GROUP BY score, window_start_ms
"""

SCORE_WATERMARK_TRACE_SQL = _watermark_sql(2000) + """
SELECT seq, event_ms, watermark_ms, window_start_ms, is_late FROM f
"""

SCORE_LATE_ROWS_SQL = _watermark_sql(2000) + """
SELECT seq, name, subject, score, event_ms, window_start_ms, watermark_ms, 8888888.0::DOUBLE AS tuition
FROM f WHERE is_late
"""
