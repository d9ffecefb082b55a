"""Streaming jobs on the score feed: archives, one-pass side outputs and restartable totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.operators.aggregates import concat_in_order
from riverbed.session import new_run_dir
from riverbed.sources.replay import replay
from riverbed.sources.tables import SCHEMAS, read_table, read_table_stream
from riverbed.streaming.event_windows import EventTimeWindows
from riverbed.streaming.runs import append_parquet, read_output, run_until_caught_up
from riverbed.streaming.processors import (ALERT_OUTPUT, COUNT_WINDOW_OUTPUT, CUMULATIVE_OUTPUT, DECLINE_OUTPUT,
                                          PANE_OUTPUT, TRIGGER_OUTPUT, count_or_timeout_stream, count_window_stream,
                                          cumulative_window_stream, score_decline_alert_stream, score_run_states,
                                          score_timer_alert_stream, settled, threshold_panes_stream)
from riverbed.streaming.sinks import (BatchTable, hourly_bucket, json_lines, newest_per_key, orc_sink,
                                      tee, text_sink, with_field_bucket)

ARRIVAL = ["proc_ts", "seq"]
SCORE_COLUMNS = [c.split()[0] for c in SCHEMAS["score_feed"].split(", ")]
# Rows per part file of the text archive: about 128 MiB of ~300-byte lines.
ARCHIVE_ROWS_PER_FILE = 450_000


def score_text_hourly_archive(spark: SparkSession, base: str, run_dir: str | None = None,
                              rows_per_file: int = ARCHIVE_ROWS_PER_FILE) -> DataFrame:
    """Archive every score row as a JSON line in ``yyyy-MM-dd--HH`` folders of arrival time.

    Returns ``(seq, bucket, line)`` read back from the archive.
    """
    run = run_dir or new_run_dir(spark, "score_archive")
    stream = read_table_stream(spark, base, "score_feed")
    lines = json_lines(stream).withColumn("bucket", hourly_bucket(F.col("proc_ts")))
    run_until_caught_up(text_sink(lines, f"{run}/archive", f"{run}/ckpt", "line", "bucket", rows_per_file))
    back = spark.read.schema("value STRING, bucket STRING").text(f"{run}/archive")
    return back.select(F.get_json_object("value", "$.seq").cast("bigint").alias("seq"), "bucket",
                       F.col("value").alias("line"))


def score_orc_by_field(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Write score rows as LZ4 ORC in folders ``pp=<name>`` (the record's first field)."""
    run = run_dir or new_run_dir(spark, "score_orc")
    stream = with_field_bucket(read_table_stream(spark, base, "score_feed"), "name")
    run_until_caught_up(orc_sink(stream, f"{run}/orc", f"{run}/ckpt", ["pp"]))
    return spark.read.schema(SCHEMAS["score_feed"] + ", pp STRING").orc(f"{run}/orc")


SCORE_ORC_BY_FIELD_SQL = "SELECT *, name AS pp FROM score_feed"


def score_side_outputs(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """One pass over the stream: the subject as main output, whole records as side output.

    Returns the main output; the side output is under ``<run>/side``.
    """
    run = run_dir or new_run_dir(spark, "score_side")
    stream = read_table_stream(spark, base, "score_feed")
    outputs = {"main": (lambda b: b.select("seq", "subject"), f"{run}/main"),
               "side": (lambda b: b, f"{run}/side")}
    run_until_caught_up(tee(stream, f"{run}/ckpt", outputs))
    return spark.read.schema("seq BIGINT, subject STRING").parquet(f"{run}/main").select("seq", "subject")


SCORE_SIDE_OUTPUTS_SQL = "SELECT seq, subject FROM score_feed"


def subject_totals_after_restart(spark: SparkSession, base: str, run_dir: str | None = None,
                                 rows_per_batch: int = 500_000, restarts: int = 2) -> DataFrame:
    """A streaming per-subject total, stopped and restarted from its checkpoint after every batch.

    The feed makes at least ``restarts`` + 1 batches.

    The feed is replayed in arrival order.  Updated totals are kept by batch id,
    so a retried batch rewrites the same rows.
    """
    run = run_dir or new_run_dir(spark, "subject_totals")
    table = BatchTable(f"{run}/totals", lambda b: b, newest_per_key(["subject"]))
    feed = read_table(spark, base, "score_feed")
    rows_per_batch = max(1, min(rows_per_batch, -(-feed.count() // (restarts + 1))))

    def total(stream: DataFrame):
        totals = stream.groupBy("subject").agg(F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum"))
        return totals.writeStream.outputMode("update").foreachBatch(table.write_batch).option(
            "checkpointLocation", f"{run}/ckpt")

    replay(feed, ARRIVAL, rows_per_batch, f"{run}/replay", total)
    return table.read(spark)


SUBJECT_TOTALS_AFTER_RESTART_SQL = "SELECT subject, count(*) AS rows, sum(score) AS score_sum FROM score_feed GROUP BY subject"


def student_score_state_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                               rows_per_batch: int | None = None) -> DataFrame:
    """Per-student run state kept in keyed streaming state, over the replayed feed.

    Gives the same result as ``score_state.student_score_state`` for any
    batch size, since batches are released in arrival order.
    """
    run = run_dir or new_run_dir(spark, "score_state_stream")
    table = BatchTable(f"{run}/state", lambda b: b, newest_per_key(["name"]))

    def follow(rows: DataFrame):
        states = score_run_states(rows.where(F.col("score").isNotNull()))
        return states.writeStream.outputMode("update").foreachBatch(table.write_batch).option(
            "checkpointLocation", f"{run}/ckpt")

    _replay_scores(spark, base, run, rows_per_batch, follow)
    return table.read(spark).select("name", "first_event_ms", "latest_score",
                                    F.timestamp_millis("last_rise_ms").alias("last_rise_ts"), "runs", "rows")


def _replay_scores(spark: SparkSession, base: str, run: str, rows_per_batch: int | None, start) -> None:
    """Replay the score feed in arrival order with its arrival time also in milliseconds."""
    def started(stream: DataFrame):
        return start(stream.select("name", "proc_ts", F.unix_millis("proc_ts").alias("proc_ms"), "seq", "score",
                                   "event_ms", "subject"))
    replay(read_table(spark, base, "score_feed"), ARRIVAL, rows_per_batch, f"{run}/replay", started)


def score_timer_alerts_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                              rows_per_batch: int | None = None) -> DataFrame:
    """The timer alerts from keyed state with event-time timers; pending ones count as at the end of the input.

    Equals ``score_state.score_timer_alerts`` at any batch size, also after the feed has grown.
    """
    run = run_dir or new_run_dir(spark, "score_alerts_stream")
    _replay_scores(spark, base, run, rows_per_batch, lambda rows: append_parquet(score_timer_alert_stream(rows), run))
    out = settled(read_output(spark, f"{run}/out", ALERT_OUTPUT), "name", "alert_ms")
    return out.select("name", F.timestamp_millis("alert_ms").alias("alert_ts"), "score", "first_event_ms")


def score_decline_alerts_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                rows_per_batch: int | None = None) -> DataFrame:
    """Decline alerts from keyed state: a rise cancels the pending timer.

    Equals ``score_state.score_decline_alerts``; pending alerts count as at the end of the input.
    """
    run = run_dir or new_run_dir(spark, "score_decline_stream")
    _replay_scores(spark, base, run, rows_per_batch, lambda rows: append_parquet(score_decline_alert_stream(rows), run))
    out = settled(read_output(spark, f"{run}/out", DECLINE_OUTPUT), "name", "alert_ms")
    return out.select("name", F.timestamp_millis("alert_ms").alias("alert_ts"), "score")


def subject_count_or_timeout_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                    rows_per_batch: int | None = None, size: int = 3, interval_ms: int = 5000,
                                    window_ms: int = 20_000) -> DataFrame:
    """Count-or-timeout firings of subject windows from keyed state with timers.

    Equals ``score_windows.subject_count_or_timeout``; open windows count as at the end of the input.
    """
    run = run_dir or new_run_dir(spark, "subject_trigger_stream")

    def fire(rows: DataFrame):
        keyed = rows.select(F.col("subject").alias("key"), F.col("proc_ts").alias("ts"), F.col("proc_ms").alias("t"), "seq")
        return append_parquet(count_or_timeout_stream(keyed, size, interval_ms, window_ms), run)

    _replay_scores(spark, base, run, rows_per_batch, fire)
    out = settled(read_output(spark, f"{run}/out", TRIGGER_OUTPUT), "key", "ws")
    return out.select(F.col("key").alias("subject"), F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis("fire_ms").alias("fire_time"), "fire_kind", "rows")


def subject_count_windows_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                 rows_per_batch: int | None = None, size: int = 5) -> DataFrame:
    """Score sums over every ``size`` rows of a subject, from keyed state; equals
    ``score_windows.subject_count_windows`` at any batch size."""
    run = run_dir or new_run_dir(spark, "count_windows_stream")

    def fire(rows: DataFrame):
        rows = rows.where(F.col("subject").isNotNull()).select("subject", "proc_ms", "seq", "score")
        return append_parquet(count_window_stream(rows, size), run)

    _replay_scores(spark, base, run, rows_per_batch, fire)
    return read_output(spark, f"{run}/out", COUNT_WINDOW_OUTPUT)


def score_cumulative_windows_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                    rows_per_batch: int | None = None, window_ms: int = 5000) -> DataFrame:
    """Each score value's 5-second window sums with a never-reset running total, from
    keyed state with window-end timers; equals ``score_windows.score_cumulative_windows``.
    Open windows count as at the end of the input."""
    run = run_dir or new_run_dir(spark, "cumulative_stream")
    _replay_scores(spark, base, run, rows_per_batch, lambda rows: append_parquet(
        cumulative_window_stream(rows.select("score", "proc_ts", "proc_ms", "seq"), window_ms), run))
    out = settled(read_output(spark, f"{run}/out", CUMULATIVE_OUTPUT), "key", "ws")
    return out.select(F.col("key").cast("int").alias("score"), F.timestamp_millis("ws").alias("window_start"),
                      "window_sum", "running_sum")


def subject_threshold_panes_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                   rows_per_batch: int | None = None, threshold: int = 2) -> DataFrame:
    """Fire-and-purge panes of subject windows from keyed state; equals
    ``score_windows.subject_threshold_panes`` at any batch size."""
    run = run_dir or new_run_dir(spark, "threshold_panes_stream")

    def fire(rows: DataFrame):
        rows = rows.where(F.col("subject").isNotNull()).select(
            "subject", F.col("proc_ms").alias("t"), "seq", F.lit(1).alias("value"))
        return append_parquet(threshold_panes_stream(rows, threshold, 5000), run)

    _replay_scores(spark, base, run, rows_per_batch, fire)
    out = read_output(spark, f"{run}/out", PANE_OUTPUT)
    return out.select("subject", F.timestamp_millis("window_start_ms").alias("window_start"), "pane_index", "rows",
                      "first_seq", "last_seq")


def _event_windows(spark: SparkSession, base: str, run: str, window_ms: int,
                   rows_per_batch: int | None) -> EventTimeWindows:
    """Score sums and subjects by score value in event-time windows, with a 3-second watermark."""
    keys = ["score", "window_start_ms", "window_end_ms"]

    def partial(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count("*").alias("rows"), F.sum("score").alias("score_sum"),
            concat_in_order("subject", F.struct(*ARRIVAL), "", null_text="null").alias("subjects"))

    def combine(rows: DataFrame) -> DataFrame:
        # a window spans few batches
        return rows.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("score_sum").alias("score_sum"),
                                       concat_in_order("subjects", F.col("batch_id"), "").alias("subjects"))

    windows = EventTimeWindows(run, "event_ms", ARRIVAL, window_ms, 3000, partial, combine)
    used = read_table(spark, base, "score_feed").where("event_ms is not null and score is not null")
    replay(used, ARRIVAL, rows_per_batch, f"{run}/replay", lambda stream: stream.writeStream.foreachBatch(
        windows.write_batch).option("checkpointLocation", f"{run}/ckpt"))
    return windows


def score_watermark_windows_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                   rows_per_batch: int | None = None) -> DataFrame:
    """4-second event-time windows per score value from the replayed feed; equals
    ``score_windows.score_watermark_windows`` at any batch size."""
    run = run_dir or new_run_dir(spark, "event_windows")
    return _event_windows(spark, base, run, 4000, rows_per_batch).windows.read(spark)


def score_late_rows_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                           rows_per_batch: int | None = None) -> DataFrame:
    """The late rows that 2-second event-time windows set aside, marked with tuition 8888888; equals
    ``score_windows.score_late_rows`` at any batch size."""
    run = run_dir or new_run_dir(spark, "late_rows")
    return _event_windows(spark, base, run, 2000, rows_per_batch).late(spark).select(
        "seq", "name", "subject", "score", "event_ms", "window_start_ms", "watermark_ms", F.lit(8888888.0).alias("tuition"))
