"""Replayed jobs that run again after their table has grown equal one run over everything."""

import pytest
from pyspark.sql import functions as F

from riverbed.plans import app_streams, order_pipelines, payments, score_state, score_streams
from riverbed.sources.tables import SCHEMAS, read_table
from tables import write_table

SCORES, ORDERS, APPS = ("score_feed", "proc_ts"), ("order_feed", "kafka_ts"), ("app_log", "kafka_ts")
JOBS = [
    (order_pipelines.order_feed_replay, *ORDERS), (order_pipelines.orders_latest_state, *ORDERS),
    (order_pipelines.live_product_running_totals_stream, *ORDERS),
    (app_streams.app_daily_metrics_stream, *APPS), (app_streams.app_day_trigger_firings_stream, *APPS),
    (score_streams.subject_totals_after_restart, *SCORES), (score_streams.student_score_state_stream, *SCORES),
    (score_streams.score_timer_alerts_stream, *SCORES), (score_streams.score_decline_alerts_stream, *SCORES),
    (score_streams.subject_count_or_timeout_stream, *SCORES), (score_streams.subject_count_windows_stream, *SCORES),
    (score_streams.score_cumulative_windows_stream, *SCORES), (score_streams.subject_threshold_panes_stream, *SCORES),
    (payments.user_amount_catalog_insert, "user_amount", "seq"),
]


@pytest.mark.parametrize("job, table, order", JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_second_run_adds_what_came_since(spark, data_root, scratch, job, table, order):
    scale = "sf0.01" if table == "app_log" else "sf0.001"  # app events are sparse
    rows = read_table(spark, f"{data_root}/{scale}", table).cache()
    middle = rows.select(F.percentile_approx(F.col(order).cast("double"), 0.6)).first()[0]
    early = F.col(order).cast("double") <= middle
    land = f"{scratch}/{table}.parquet"
    rows.where(early).write.parquet(land)
    first = job(spark, scratch, f"{scratch}/run", rows_per_batch=800).count()
    rows.where(~early).write.mode("append").parquet(land)
    got = job(spark, scratch, f"{scratch}/run", rows_per_batch=800)
    want = job(spark, scratch, f"{scratch}/other", rows_per_batch=100_000)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert got.count() == want.count() >= first > 0


def test_unfinished_staging_is_left_aside(spark, scratch):
    rows = [(i, None, f"s{i}", "1", "math", i, "a", 1.0, i, "") for i in range(6)]  # made-up scores
    write_table(spark, scratch, "score_feed", rows)
    leftover = f"{scratch}/run/replay/staged/000000000-stopped"
    spark.createDataFrame(rows[:2], SCHEMAS["score_feed"]).withColumn("_replay_batch", F.lit(0)).write.partitionBy(
        "_replay_batch").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(leftover)
    got = score_streams.subject_totals_after_restart(spark, scratch, f"{scratch}/run").collect()
    assert [tuple(r) for r in got] == [("math", 6, 15)]


def test_alerts_of_one_millisecond_are_all_kept(spark, scratch):
    # made-up scores: two rises in one millisecond
    rows = [(i, None, "s1", "1", "math", score, "a", 1.0, 1000 + i, "") for i, score in enumerate([50, 60])]
    feed = spark.createDataFrame(rows, SCHEMAS["score_feed"]).withColumn("proc_ts", F.timestamp_millis(F.lit(10 ** 12)))
    feed.write.parquet(f"{scratch}/score_feed.parquet")
    assert score_streams.score_timer_alerts_stream(spark, scratch).count() == 2
    assert score_state.score_timer_alerts(spark, scratch).count() == 2
