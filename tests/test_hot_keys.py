"""Jobs stay exact when one key holds a third of all rows."""

import datetime as dt
import json
import random

import pytest

from compare import compare, duck_views
from riverbed.plans import apps, order_reports, order_totals, score_state, score_windows
from tables import write_table


@pytest.fixture(scope="module")
def skewed_feed(spark, tmp_path_factory):
    # Made-up order messages: 'guest' buys a third of them, and order id '1' repeats
    # through the whole feed, so both hot keys span many range partitions.
    rng = random.Random(7)
    base = str(tmp_path_factory.mktemp("skewed"))
    start = dt.datetime(2026, 3, 2)
    rows, t = [], start
    for offset in range(3000):
        t += dt.timedelta(seconds=rng.choice([5, 30, 200, 2400]))
        user = "guest" if offset % 3 == 0 else f"u{rng.randint(1, 300)}"
        order_id = "1" if offset % 4 == 0 else str(10_000 + offset)
        status = rng.choice(["00", "01", "02"])
        amount = rng.choice(["12.5", "3", "N/A", "-1.25"])
        wall = (t + dt.timedelta(seconds=rng.choice([-3, -1, 0, -900]), hours=8)).strftime("%Y-%m-%d %H:%M:%S.0")
        fields = [order_id, f"c{rng.randint(1, 5)}", "1", user, status, amount, "10000000000", wall, "", "1"]
        rows.append((offset % 4, offset, t, '"' + '","'.join(fields) + '"'))
    write_table(spark, base, "order_feed", rows)
    return base


@pytest.mark.parametrize("job, sql", [
    (order_reports.user_order_sessions, order_reports.USER_ORDER_SESSIONS_SQL),
    (order_reports.order_status_transitions, order_reports.ORDER_STATUS_TRANSITIONS_SQL),
    (order_totals.product_event_time_windows, order_totals.PRODUCT_EVENT_TIME_WINDOWS_SQL),
    (order_totals.product_late_orders, order_totals.PRODUCT_LATE_ORDERS_SQL),
    (order_totals.live_product_running_totals, order_totals.LIVE_PRODUCT_RUNNING_TOTALS_SQL),
])
def test_hot_keys_match_sql(spark, skewed_feed, job, sql):
    con = duck_views({"order_feed": f"{skewed_feed}/order_feed.parquet/*.parquet"})
    problem = compare(job(spark, skewed_feed), con, sql)
    assert not problem, problem


@pytest.fixture(scope="module")
def skewed_scores(spark, tmp_path_factory):
    # Made-up score rows: one student sends a third of them, with falling and rising scores.
    rng = random.Random(11)
    base = str(tmp_path_factory.mktemp("skewed_scores"))
    t = dt.datetime(2026, 3, 2)
    rows, score = [], 60
    for seq in range(3000):
        t += dt.timedelta(milliseconds=rng.choice([400, 1500, 3000, 12000]))
        name = "hot-student" if seq % 3 == 0 else f"s{rng.randint(1, 120)}"
        score = max(0, min(100, score + rng.choice([-2, -1, 0, 3])))
        event_ms = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - rng.choice([0, 300, 5000, 90000])
        subject = rng.choice(["math", "english", None])
        rows.append((seq, t, name, f"id{seq}", subject, score if seq % 17 else None, "1", 10.0, event_ms, None))
    write_table(spark, base, "score_feed", rows)
    return base


@pytest.mark.parametrize("job, sql", [
    (score_state.student_score_state, score_state.STUDENT_SCORE_STATE_SQL),
    (score_state.score_timer_alerts, score_state.SCORE_TIMER_ALERTS_SQL),
    (score_state.score_decline_alerts, score_state.SCORE_DECLINE_ALERTS_SQL),
    (score_state.student_sessions, score_state.STUDENT_SESSIONS_SQL),
    (score_windows.subject_count_windows, score_windows.SUBJECT_COUNT_WINDOWS_SQL),
    (score_windows.score_watermark_windows, score_windows.SCORE_WATERMARK_WINDOWS_SQL),
])
def test_hot_student_matches_sql(spark, skewed_scores, job, sql):
    con = duck_views({"score_feed": f"{skewed_scores}/score_feed.parquet/*.parquet"})
    problem = compare(job(spark, skewed_scores), con, sql)
    assert not problem, problem


@pytest.fixture(scope="module")
def skewed_apps(spark, tmp_path_factory):
    # Made-up app events: one device sends a third of them; some documents are cut off.
    rng = random.Random(5)
    base = str(tmp_path_factory.mktemp("skewed_apps"))
    t = dt.datetime(2026, 3, 2)
    rows = []
    for offset in range(3000):
        t += dt.timedelta(seconds=rng.choice([1, 60, 900, 2500]))
        uid = "hot-device" if offset % 3 == 0 else f"d{rng.randint(1, 200)}"
        doc = json.dumps({"appKey": rng.choice(["ak_01", "ak_02"]), "uid": uid,
                          "event": rng.choice(["launch", "view", "register"]), "member": rng.random() < 0.3})
        rows.append((offset % 3, offset, t, doc if offset % 50 else doc[:-3]))
    write_table(spark, base, "app_log", rows)
    return base


@pytest.mark.parametrize("job, sql", [
    (apps.app_user_sessions, apps.APP_USER_SESSIONS_SQL),
    (apps.app_daily_metrics, apps.APP_DAILY_METRICS_SQL),
])
def test_hot_device_matches_sql(spark, skewed_apps, job, sql):
    con = duck_views({"app_log": f"{skewed_apps}/app_log.parquet/*.parquet"})
    problem = compare(job(spark, skewed_apps), con, sql)
    assert not problem, problem
