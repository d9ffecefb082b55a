"""Stream behaviour: ordered replay, restarts, idempotent retries, key-value upserts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare, duck_connection
from riverbed.plans import order_pipelines, payments, score_state, score_streams, score_windows
from riverbed.streaming.sinks import BatchTable, upsert_partitions


def test_replay_releases_batches_in_arrival_order(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    out = order_pipelines.replay_batches(spark, base, run_dir=scratch, rows_per_batch=2500)
    rows = out.select("batch_id", "kafka_ts", "kafka_partition", "kafka_offset").collect()
    batches = {}
    for r in rows:
        batches.setdefault(r["batch_id"], []).append((r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]))
    assert len(batches) > 2
    ordered = [batches[b] for b in sorted(batches)]
    for earlier, later in zip(ordered, ordered[1:]):
        assert max(earlier) < min(later)
    keys = [(r["kafka_partition"], r["kafka_offset"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_current_orders_merged_over_many_batches(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    df = order_pipelines.orders_latest_state(spark, base, run_dir=scratch, rows_per_batch=3000)
    problem = compare(df, duck_connection(base), order_pipelines.ORDERS_LATEST_STATE_SQL)
    assert not problem, problem


def test_totals_survive_restarts(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    df = score_streams.subject_totals_after_restart(spark, base, run_dir=scratch, rows_per_batch=400,
                                                    restarts=3)
    problem = compare(df, duck_connection(base), score_streams.SUBJECT_TOTALS_AFTER_RESTART_SQL)
    assert not problem, problem


def test_retried_batches_keep_the_table_exact(spark, scratch):
    def partial(batch):
        return batch.groupBy("k").agg(F.sum("v").alias("v"))

    def combine(rows):
        return rows.groupBy("k").agg(F.sum("v").alias("v"))

    table = BatchTable(f"{scratch}/t", partial, combine)
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 1), ("a", 1)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v long")
        table.write_batch(df, i)
        table.write_batch(df, i)          # a retry of the same batch
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 7), ("b", 2), ("c", 1)]


def test_upsert_writes_every_key(spark, scratch):
    class FolderClient:
        """A key-value client that keeps each key as a file (a stand-in for a real store)."""

        def __init__(self, root):
            self.root = root

        def set(self, key, value):
            with open(os.path.join(self.root, key), "w", encoding="utf-8") as fh:
                fh.write(value)

    root = scratch
    send = upsert_partitions(lambda: FolderClient(root), "k", "v")
    send(spark.createDataFrame([("x", "1"), ("y", "2"), ("x", "1")], "k string, v string").repartition(3))
    assert sorted(os.listdir(root)) == ["x", "y"]


def test_catalog_table_shows_committed_partitions(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    table = payments.user_amount_catalog_insert(spark, base, run_dir=scratch, rows_per_batch=40)
    problem = compare(table, duck_connection(base), payments.USER_AMOUNT_CATALOG_INSERT_SQL)
    assert not problem, problem
    assert all(len(r["h"]) == 2 and len(r["m"]) == 2 for r in table.select("h", "m").collect())


def test_text_archive_reads_back_every_row(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    lines = score_streams.score_text_hourly_archive(spark, base, run_dir=scratch)
    src = spark.read.parquet(f"{base}/score_feed.parquet")
    assert lines.count() == src.count()
    back = lines.select("seq", "bucket", F.get_json_object("line", "$.name").alias("name"))
    want = src.select("seq", F.date_format("proc_ts", "yyyy-MM-dd--HH").alias("bucket"), "name")
    assert back.exceptAll(want).count() == 0


def test_keyed_state_stream_matches_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    df = score_streams.student_score_state_stream(spark, base, run_dir=scratch, rows_per_batch=1000)
    problem = compare(df, duck_connection(base), score_state.STUDENT_SCORE_STATE_SQL)
    assert not problem, problem


def test_app_metrics_stream_matches_batch(spark, data_root, scratch):
    from riverbed.plans import app_streams, apps
    base = os.path.join(data_root, "sf0.01")
    df = app_streams.app_daily_metrics_stream(spark, base, run_dir=scratch, rows_per_batch=700)
    problem = compare(df, duck_connection(base), apps.APP_DAILY_METRICS_SQL)
    assert not problem, problem


def test_site_stream_reloads_and_matches_batch(spark, data_root, scratch):
    from riverbed.plans import app_lookups
    base = os.path.join(data_root, "sf0.01")
    df = app_lookups.site_enriched_stream(spark, base, run_dir=scratch)
    problem = compare(df, duck_connection(base), app_lookups.SITE_ENRICHED_EVENTS_SQL)
    assert not problem, problem


def test_dimension_reloads_after_max_age(spark):
    from riverbed.operators.lookup import RefreshingDimension
    now = [0.0]
    dim = RefreshingDimension(lambda: spark.range(3), 600, clock=lambda: now[0])
    dim.current()
    now[0] = 599
    dim.current()
    assert dim.loads == 1
    now[0] = 600
    dim.current()
    assert dim.loads == 2


def test_timer_alert_stream_matches_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    df = score_streams.score_timer_alerts_stream(spark, base, run_dir=scratch, rows_per_batch=900)
    problem = compare(df, duck_connection(base), score_state.SCORE_TIMER_ALERTS_SQL)
    assert not problem, problem


def test_decline_alert_stream_matches_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    df = score_streams.score_decline_alerts_stream(spark, base, run_dir=scratch, rows_per_batch=800)
    problem = compare(df, duck_connection(base), score_state.SCORE_DECLINE_ALERTS_SQL)
    assert not problem, problem


def test_count_or_timeout_stream_matches_batch(spark, data_root, scratch):
    from riverbed.plans import score_windows
    base = os.path.join(data_root, "sf0.01")
    got = score_streams.subject_count_or_timeout_stream(spark, base, run_dir=scratch, rows_per_batch=800)
    want = score_windows.subject_count_or_timeout(spark, base)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_count_and_cumulative_window_streams_match_batch(spark, data_root, scratch):
    from riverbed.plans import score_windows
    base = os.path.join(data_root, "sf0.01")
    con = duck_connection(base)
    got = score_streams.subject_count_windows_stream(spark, base, run_dir=f"{scratch}/a", rows_per_batch=800)
    assert not compare(got, con, score_windows.SUBJECT_COUNT_WINDOWS_SQL)
    got = score_streams.score_cumulative_windows_stream(spark, base, run_dir=f"{scratch}/b", rows_per_batch=800)
    assert not compare(got, con, score_windows.SCORE_CUMULATIVE_WINDOWS_SQL)


def test_element_trigger_streams_match_batch(spark, data_root, scratch):
    from riverbed.plans import order_totals, score_windows
    base = os.path.join(data_root, "sf0.01")
    con = duck_connection(base)
    got = score_streams.subject_threshold_panes_stream(spark, base, run_dir=f"{scratch}/a", rows_per_batch=800)
    assert not compare(got, con, score_windows.SUBJECT_THRESHOLD_PANES_SQL)
    got = order_pipelines.live_product_running_totals_stream(spark, base, run_dir=f"{scratch}/b", rows_per_batch=3000)
    assert not compare(got, con, order_totals.LIVE_PRODUCT_RUNNING_TOTALS_SQL)


def test_day_trigger_stream_matches_batch(spark, data_root, scratch):
    from riverbed.plans import app_streams, apps
    base = os.path.join(data_root, "sf0.01")
    want = sorted(map(tuple, apps.app_day_trigger_firings(spark, base).collect()))
    got = app_streams.app_day_trigger_firings_stream(spark, base, run_dir=scratch, rows_per_batch=500)
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("rows_per_batch", [450, 100_000])
def test_event_time_windows_match_batch_at_any_size(spark, data_root, scratch, rows_per_batch):
    base = os.path.join(data_root, "sf0.01")
    con = duck_connection(base)
    got = score_streams.score_watermark_windows_stream(spark, base, f"{scratch}/a", rows_per_batch)
    assert not compare(got, con, score_windows.SCORE_WATERMARK_WINDOWS_SQL)
    late = score_streams.score_late_rows_stream(spark, base, f"{scratch}/b", rows_per_batch)
    assert not compare(late, con, score_windows.SCORE_LATE_ROWS_SQL)
