"""Stopped pipelines go on where they were: late messages, repeated copies and odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverbed.functions.jsonfields import is_object, parse_tolerant
from riverbed.plans import order_pipelines, order_totals, score_state
from riverbed.sources.tables import SCHEMAS
from tables import write_table

NOON = dt.datetime(2026, 3, 2, 12)


def message(offset: int, minutes: float, product: str = "c1", amount: str = "1.5", partition: int = 0,
            created: str = "2026-03-02 20:00:00.0") -> tuple:
    """A made-up order message that arrives some minutes after noon."""
    fields = [str(offset), product, "1", "u1", "00", amount, "1", created, "", "1"]
    return partition, offset, NOON + dt.timedelta(minutes=minutes), '"' + '","'.join(fields) + '"'


def land(spark, base: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS["order_feed"]).coalesce(1).write.mode("append").parquet(
        f"{base}/order_feed.parquet")


@pytest.mark.parametrize("job", [order_pipelines.orders_ods_load, order_pipelines.orders_dw_load])
def test_landing_resumes_and_counts_late_messages_once(spark, scratch, job):
    write_table(spark, scratch, "user_dim", [("u1", "name", "1", "a", "e", "g", NOON)])
    land(spark, scratch, [message(1, 0), message(2, 1, product="")])
    assert job(spark, scratch, f"{scratch}/run").count() == 2
    # a message two hours behind, a copy of an old one, and a new one
    land(spark, scratch, [message(3, -120, partition=1), message(1, 0), message(4, 2)])
    got = job(spark, scratch, f"{scratch}/run").collect()
    assert sorted(r.id for r in got) == ["1", "2", "3", "4"]
    assert all(r.pp == r.commodity_id for r in got) and any(r.pp == "" for r in got)


def test_a_late_order_leaves_the_newer_window_in_the_store(spark, scratch, tmp_path):
    folder = str(tmp_path)

    def client():  # made for the test: a file for each key
        class FileClient:
            def set(self, key: str, value: str) -> None:
                with open(f"{folder}/{key}", "w", encoding="utf-8") as file:
                    file.write(value)
        return FileClient()
    land(spark, scratch, [message(1, 0), message(2, 11)])
    order_pipelines.live_product_totals(spark, scratch, f"{scratch}/run", client)
    before = (tmp_path / "c1").read_text()
    land(spark, scratch, [message(3, 1), message(1, 0)])
    state = order_pipelines.live_product_totals(spark, scratch, f"{scratch}/run", client).collect()
    assert (tmp_path / "c1").read_text() == before and '"order_count":1' in before
    assert [(r.order_count, r.window_start.minute) for r in state] == [(1, 10)]


def test_a_replay_can_start_again(spark, scratch):
    land(spark, scratch, [message(i, i) for i in range(20)])
    for _ in range(2):
        got = order_pipelines.replay_batches(spark, scratch, f"{scratch}/run", rows_per_batch=3).collect()
        assert len(got) == 20 and [r.kafka_offset for r in sorted(got, key=lambda r: (r.batch_id, r.kafka_ts))] == \
            list(range(20))
        assert len({r.batch_id for r in got}) == 7


def test_long_amounts_are_summed(spark, scratch):
    land(spark, scratch, [message(1, 0, amount="1" + "0" * 24), message(2, 1, amount="2.5")])
    row = order_totals.product_window_totals(spark, scratch).first()
    assert row.order_count == 2 and row.amount_sum == pytest.approx(1e24)


def test_the_last_running_amount_is_the_total(spark, scratch):
    amounts = ["0.1", "0.2", "-0.7", "1234567.89", "0.3333333333", "1" + "0" * 24, "0.1"]
    land(spark, scratch, [message(i, i / 10, amount=x) for i, x in enumerate(amounts[:5])])
    land(spark, scratch, [message(i, i / 10, "c2", x) for i, x in enumerate(amounts, 10)])
    totals = {r.commodity_id: r.amount_sum for r in order_totals.product_window_totals(spark, scratch).collect()}
    running = order_totals.live_product_running_totals(spark, scratch).orderBy("running_count").collect()
    assert {r.commodity_id: r.running_amount for r in running} == totals and len(totals) == 2


def test_orders_of_far_years_count(spark, scratch):
    land(spark, scratch, [message(1, 0), message(2, 1, created="9999-12-30 20:00:00.0"), message(3, 2)])
    assert order_totals.product_event_time_windows(spark, scratch).count() == 2
    late = order_totals.product_late_orders(spark, scratch).collect()
    assert [r.kafka_offset for r in late] == [3]


def test_runs_that_start_together_alert_once_each(spark, scratch):
    # made-up scores: two rises in one millisecond
    rows = [(i, NOON, "s1", "1", "math", score, "a", 1.0, 1000 + i, "") for i, score in enumerate([50, 60])]
    write_table(spark, scratch, "score_feed", rows)
    assert score_state.score_timer_alerts(spark, scratch).count() == 2


def test_only_whole_documents_parse(spark):
    # made-up documents with text after their end
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1} junk', '{"a":1}]', '{"a":1}}', '{"a":1},"x":2', '{"a":1},{"b":2}',
             '{"a":1}{', "[1]", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(is_object(parse_tolerant(F.col("t"))).alias("ok"))
    assert [r.ok for r in got.collect()] == [True, True] + [False] * 9
