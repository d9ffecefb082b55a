"""Incremental app metrics over a stream, remembering devices across batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.timefmt import local_date
from riverbed.session import new_run_dir
from riverbed.sources.applog import parse_app_messages
from riverbed.sources.replay import replay
from riverbed.sources.tables import read_table
from riverbed.sources.topic import ARRIVAL_ORDER, arrival_key, distinct_messages, distinct_messages_stream
from riverbed.functions.timefmt import LOCAL_OFFSET_MS
from riverbed.streaming.processors import day_trigger_stream
from riverbed.streaming.runs import append_parquet, read_output
from riverbed.streaming.sinks import BatchTable


def _seen_partial(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("uid").isNotNull()).groupBy("app_key", "uid").agg(
        F.min_by("day", arrival_key()).alias("first_day"), F.min(arrival_key()).alias("first_key"))


def _seen_combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app_key", "uid").agg(
        F.min_by("first_day", "first_key").alias("first_day"))


def _users_partial(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("uid").isNotNull()).groupBy("app_key", "day", "uid").agg(
        F.max(F.coalesce(F.col("member"), F.lit(False))).alias("is_member"))


def _users_combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app_key", "day", "uid").agg(
        F.max("is_member").alias("is_member"))


def _counts_partial(ev: DataFrame) -> DataFrame:
    return ev.groupBy("app_key", "day").agg(
        F.count(F.when(F.col("event") == "register", 1)).alias("registrations"),
        F.count(F.when(F.col("event") == "launch", 1)).alias("launches"))


def _counts_combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app_key", "day").agg(
        F.sum("registrations").alias("registrations"), F.sum("launches").alias("launches"))


class DailyAppMetrics:
    """Three tables fed by each micro-batch: every (app, device) ever seen
    with its first day, (app, day, device) with the member flag, and per-day
    event counts.  All are keyed by batch id, so retries and restarts are exact."""

    def __init__(self, root: str):
        self.seen = BatchTable(f"{root}/seen", _seen_partial, _seen_combine)
        self.users = BatchTable(f"{root}/users", _users_partial, _users_combine)
        self.counts = BatchTable(f"{root}/counts", _counts_partial, _counts_combine)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        ev = batch.where(F.col("app_key").isNotNull()).withColumn("day", local_date(F.col("kafka_ts"))).persist()
        try:
            for table in (self.seen, self.users, self.counts):
                table.write_batch(ev, batch_id)
        finally:
            ev.unpersist()

    def metrics(self, spark: SparkSession) -> DataFrame:
        users = self.users.read(spark).groupBy("app_key", "day").agg(
            F.count(F.lit(1)).alias("active_users"), F.count(F.when(F.col("is_member"), 1)).alias("member_users"))
        new = self.seen.read(spark).groupBy("app_key", F.col("first_day").alias("day")).agg(
            F.count(F.lit(1)).alias("new_users"))
        counts = self.counts.read(spark)
        out = counts.join(users, ["app_key", "day"], "left").join(new, ["app_key", "day"], "left")
        return out.select("app_key", "day", F.coalesce("active_users", F.lit(0)).alias("active_users"),
                          F.coalesce("new_users", F.lit(0)).alias("new_users"),
                          F.coalesce("member_users", F.lit(0)).alias("member_users"),
                          F.col("registrations").cast("long"), F.col("launches").cast("long"))


def app_daily_metrics_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                             rows_per_batch: int | None = None) -> DataFrame:
    """``app_daily_metrics`` computed incrementally from the app topic replayed in arrival order."""
    run = run_dir or new_run_dir(spark, "app_metrics_stream")
    msgs = distinct_messages(read_table(spark, base, "app_log"))
    sink = DailyAppMetrics(f"{run}/tables")

    def count(stream: DataFrame):
        ev = distinct_messages_stream(parse_app_messages(stream, fields=("app_key", "uid", "event", "member")))
        return ev.writeStream.foreachBatch(sink.write_batch).option("checkpointLocation", f"{run}/ckpt")

    replay(msgs, list(ARRIVAL_ORDER), rows_per_batch, f"{run}/replay", count)
    return sink.metrics(spark)


def app_day_trigger_firings_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                                   rows_per_batch: int | None = None) -> DataFrame:
    """The day-aware trigger on each app key's 2-second arrival windows, from keyed
    state over the replayed topic; equals ``apps.app_day_trigger_firings``."""
    run = run_dir or new_run_dir(spark, "day_trigger_stream")
    msgs = distinct_messages(read_table(spark, base, "app_log"))

    def fire(stream: DataFrame):
        ev = parse_app_messages(stream, fields=("app_key", "event_ms")).where(F.col("app_key").isNotNull())
        rows = ev.select("app_key", F.unix_millis("kafka_ts").alias("t"), "kafka_partition", "kafka_offset", "event_ms")
        return append_parquet(day_trigger_stream(rows, 2000, LOCAL_OFFSET_MS), run)

    replay(msgs, list(ARRIVAL_ORDER), rows_per_batch, f"{run}/replay", fire)
    out = read_output(spark, f"{run}/out", "app_key STRING, window_start_ms BIGINT, kafka_partition INT, "
                                           "kafka_offset BIGINT, fire_kind STRING, pane_count BIGINT")
    return out.select("app_key", F.timestamp_millis("window_start_ms").alias("window_start"), "kafka_partition",
                      "kafka_offset", "fire_kind", "pane_count")
