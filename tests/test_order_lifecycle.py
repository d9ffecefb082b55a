"""The order fact table over several runs: late messages, moved orders, a run that broke off."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import compare, duck_connection
from riverbed.plans import order_lifecycle
from riverbed.plans.order_lifecycle import ORDER_LIFECYCLE_FACTS_SQL, order_lifecycle_facts
from riverbed.sources.tables import read_table
from tables import write_table


def test_later_runs_update_rows(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, base, "order_feed")
    read_table(spark, base, "commodity_dim").write.parquet(f"{scratch}/commodity_dim.parquet")
    part = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(3))
    for n in range(3):
        feed.where((part == n) | (F.col("kafka_offset") % 11 == 0)).write.mode("append").parquet(
            f"{scratch}/order_feed.parquet")
        if n == 1:
            with monkeypatch.context() as stop, pytest.raises(Exception, match="stopped for the test"):
                def breaks(rows):
                    raise RuntimeError("stopped for the test")
                stop.setattr(order_lifecycle, "merged_facts", breaks)
                order_lifecycle_facts(spark, scratch, f"{scratch}/run")
        got = order_lifecycle_facts(spark, scratch, f"{scratch}/run")
    assert not compare(got, duck_connection(base), ORDER_LIFECYCLE_FACTS_SQL)


def test_an_order_moves_to_the_day_of_a_late_first_message(spark, scratch):
    # made-up messages: the creation on 2 March arrives after the payment on 4 March, the day's only order
    def message(offset, day, status):
        fields = ["7", "c1", "1", "u1", status, "1.0", "", "", "", "1"]
        return (0, offset, dt.datetime(2026, 3, day), '"' + '","'.join(fields) + '"')
    write_table(spark, scratch, "commodity_dim", [("c1", "pen", "office", 1.0)])
    table = f"{scratch}/order_feed.parquet"
    write_table(spark, scratch, "order_feed", [message(2, 4, "01")])
    order_lifecycle_facts(spark, scratch, f"{scratch}/run")
    for offset, day, status in ((1, 2, "00"), (3, 5, "02")):
        spark.createDataFrame([message(offset, day, status)], spark.read.parquet(table).schema).write.mode(
            "append").parquet(table)
        rows = order_lifecycle_facts(spark, scratch, f"{scratch}/run").collect()
    assert [(r.id, r.category, str(r.ordered_day), r.last_status, r.created_at.day, r.paid_at.day, r.shipped_at.day,
             r.refunded_at) for r in rows] == [("7", "office", "2026-03-02", "02", 2, 4, 5, None)]
