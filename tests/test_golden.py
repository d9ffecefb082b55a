"""Worked examples: out-of-order events, falling scores, triggers, order lines, dates."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from riverbed.functions import timefmt
from riverbed.operators.lateness import is_late, with_record_watermark
from riverbed.operators.triggers import count_or_timeout_firings, threshold_panes
from riverbed.plans import order_landing, order_pipelines, order_totals, score_state, score_windows
from tables import write_table

BASE_MS = 1601049600000          # 2020-09-26 00:00:00 at UTC+8
OFFSETS = [2, 3, 4, 8, 5, 7, 8, 9, 10, 6, 11, 12, 13, 14, 15, 16, 17, 18, 19]


def _utc(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def _disorder_table(spark, base):
    # One student, score 1; the subject is the row number so concatenations show membership.
    rows = [(seq, _utc(BASE_MS + 60_000 + seq * 1000), "Stu00001", f"id{seq}", str(seq), 1, "0", 1.0,
             BASE_MS + off * 1000, None) for seq, off in enumerate(OFFSETS, start=1)]
    write_table(spark, base, "score_feed", rows)


def _by_window(df):
    return {(r["window_start_ms"] - BASE_MS) // 1000: r["subjects"] for r in df.collect()}


def test_four_second_windows_with_three_second_watermark(spark, scratch):
    _disorder_table(spark, scratch)
    got = _by_window(score_windows.score_watermark_windows(spark, scratch))
    assert got == {0: "12", 4: "35610", 8: "478911", 12: "12131415", 16: "16171819"}


def test_two_second_windows_with_per_record_watermark(spark, scratch):
    _disorder_table(spark, scratch)
    got = _by_window(score_windows.score_punctuated_windows(spark, scratch))
    assert got == {2: "12", 4: "35", 6: "610", 8: "478", 10: "911", 12: "1213", 14: "1415",
                   16: "1617", 18: "1819"}
    assert score_windows.score_late_rows(spark, scratch).count() == 0


def test_shorter_delay_makes_rows_late(spark):
    df = spark.createDataFrame([(i, BASE_MS + o * 1000) for i, o in enumerate(OFFSETS, start=1)],
                               "seq long, event_ms long")
    start, end = timefmt.floor_ms(F.col("event_ms"), 2000), timefmt.floor_ms(F.col("event_ms"), 2000) + 2000
    for delay, late in ((2000, {5, 10}), (0, {5, 6, 10})):
        w = with_record_watermark(df.withColumn("end", end), "event_ms", ["seq"], delay)
        got = {r["seq"] for r in w.where(is_late(F.col("end"), F.col("watermark_ms"))).collect()}
        assert got == late, delay


def _falling_table(spark, base, scores):
    # One student, a row every 2 s; arrival times are idealised.
    rows = [(i, _utc(BASE_MS + 2000 * i), "Stu00001", f"id{i}", "math", s, "0", 1.0, BASE_MS + 2000 * i, None)
            for i, s in enumerate(scores)]
    write_table(spark, base, "score_feed", rows)


FALLING = [36, 35, 34, 33, 32, 31, 30, 39, 28, 27, 26, 25, 24, 23, 22, 21, 20, 19, 18]


def _alerts(df):
    return sorted(((int(r["alert_ts"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - BASE_MS) // 1000,
                   r["score"]) for r in df.collect())


def test_timer_alerts_as_coded(spark, scratch):
    _falling_table(spark, scratch, FALLING)
    got = _alerts(score_state.score_timer_alerts(spark, scratch))
    assert got == [(11, 31), (12, 30), (25, 24), (26, 23), (28, 22), (30, 21), (32, 20), (34, 19), (36, 18)]


def test_decline_alerts(spark, scratch):
    _falling_table(spark, scratch, FALLING)
    assert _alerts(score_state.score_decline_alerts(spark, scratch)) == [(11, 31), (25, 24)]


def test_rising_scores_alert_per_row_but_never_decline(spark, scratch):
    _falling_table(spark, scratch, list(range(10, 29)))
    timer = score_state.score_timer_alerts(spark, scratch)
    assert timer.count() == 19
    assert score_state.score_decline_alerts(spark, scratch).count() == 0


def test_count_or_timeout_example():
    rows = pd.DataFrame({"t": [0, 1000, 2000, 4000, 12000, 13000, 19000]})
    got = count_or_timeout_firings(rows, 3, 5000, 20000)
    assert got == [(2000, "count", 3), (9000, "timer", 4), (17000, "timer", 6), (20000, "end", 7)]


def test_threshold_panes(spark):
    def panes(values):
        df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values, start=1)], "k string, seq long, v long")
        out = threshold_panes(df, ["k"], ["seq"], "v", 2)
        return sorted((r["pane_index"], r["seq"]) for r in out.collect())
    assert panes([1, 0, 1, 1, 0]) == [(0, 1), (0, 2), (0, 3), (1, 4), (2, 5)]
    assert panes([1, 0]) == []


# Order lines: the first follows the documented sample with a made-up phone
# number; the others are made up for the test, line 5 is cut short.
ORDER_LINES = [
    '"1256","c3","1","z2","00","123.0","10000000000","2020-10-26 15:20:33.0","2","8784"',
    '"7","c3","2","z1","00","10.5","10000000001","2020-10-26 15:24:59.0","a,b","8785"',
    '"1258","c4","1","z9","00","7.0","10000000002","2020-10-26 15:24:59.0","","8786"',
    '"1259","c3","1","z2","00","1.0","10000000000","2020-10-26 15:25:00.0","2","8787"',
    '"1260","c3"',
]


def _order_table(spark, base):
    rows = []
    for i, line in enumerate(ORDER_LINES):
        wall = line.split('","')[7] if i < 4 else "2020-10-26 15:25:01.0"
        ts = dt.datetime.strptime(wall[:19], "%Y-%m-%d %H:%M:%S") - dt.timedelta(hours=8)
        rows.append((0, i, ts, line))
    write_table(spark, base, "order_feed", rows)


def test_order_lines_land_by_product(spark, scratch):
    _order_table(spark, scratch)
    ods = order_pipelines.orders_ods_load(spark, scratch)
    assert sorted(r["pp"] for r in ods.collect()) == ["c3", "c3", "c3", "c4"]
    line2 = ods.where(F.col("id") == "7").first()
    assert (line2["addr"], line2["order_flag"]) == ("a,b", "8785")
    assert ods.where(F.col("id") == "1258").first()["addr"] == ""
    rejects = order_landing.orders_ods_rejects(spark, scratch).collect()
    assert [(r["kafka_offset"], r["reason"]) for r in rejects] == [(4, "malformed")]


def test_live_totals_keep_latest_window(spark, scratch):
    _order_table(spark, scratch)
    store = {r["commodity_id"]: (r["order_count"], r["amount_sum"])
             for r in order_pipelines.live_product_totals(spark, scratch).collect()}
    assert store == {"c3": (1, 1.0), "c4": (1, 7.0)}
    running = order_totals.live_product_running_totals(spark, scratch).where(F.col("commodity_id") == "c3")
    got = [(r["running_count"], r["running_amount"]) for r in running.orderBy("kafka_offset").collect()]
    assert got == [(1, 123.0), (2, 133.5), (1, 1.0)]


def test_dates_at_utc_plus_8(spark):
    df = spark.createDataFrame([(1601049602000, "2019-03-26 16:25:24", 1601049600000)],
                               "ms long, text string, midnight long")
    r = df.select(timefmt.epoch_ms_to_wall_text(F.col("ms")).alias("text"),
                  timefmt.wall_text_to_epoch_ms(F.col("text")).alias("parsed"),
                  timefmt.next_local_midnight_ms(F.col("ms")).alias("next1"),
                  timefmt.next_local_midnight_ms(F.col("midnight")).alias("next2")).first()
    assert r["text"] == "2020-09-26 00:00:02"
    assert r["parsed"] == 1553588724000
    assert r["next1"] == r["next2"] == 1601136000000


def test_jobs_do_not_depend_on_the_session_time_zone(spark, data_root):
    import os
    from compare import compare, duck_connection
    from riverbed.plans import apps
    base = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = apps.app_daily_metrics(spark, base)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    problem = compare(df, duck_connection(base), apps.APP_DAILY_METRICS_SQL)
    assert not problem, problem
