"""What a stream costs besides its rows: batches, timers and state calls must not grow with every row."""

import pandas as pd
from pyspark.sql import functions as F

from riverbed.sources.replay import BATCH, stage_batches
from riverbed.streaming.processors import (CountOrTimeoutTrigger, CumulativeWindows, ScoreDeclineAlerts, ScoreRunState,
                                          ScoreTimerAlerts)
from riverbed.streaming.runs import partitions_for


def test_default_batches_keep_every_core_busy(spark, scratch):
    stage_batches(spark.range(150_000), ["id"], None, scratch)
    assert spark.read.parquet(f"{scratch}/staged/*").agg(F.countDistinct(BATCH)).first()[0] == 1


class Value:
    def __init__(self, calls):
        self.value, self.calls = None, calls

    def get(self):
        self.calls.append("get")
        return self.value

    def exists(self):
        self.calls.append("exists")
        return self.value is not None

    def update(self, value):
        self.calls.append("update")
        self.value = value

    def clear(self):
        self.value = None


class Handle:
    """Stands in for Spark's handle and counts the calls."""

    def __init__(self):
        self.timers, self.calls = set(), []

    def getValueState(self, name, schema):
        return Value(self.calls)

    def registerTimer(self, at):
        self.calls.append("register")
        self.timers.add(at)

    def deleteTimer(self, at):
        self.calls.append("delete")
        self.timers.discard(at)


def run(processor, **columns):
    handle = Handle()
    processor.init(handle)
    rows = pd.DataFrame(columns)
    out = pd.concat(processor.handleInputRows(("k",), iter([rows]), None))
    assert len(handle.calls) <= 6, handle.calls
    return handle.timers, out


def test_a_run_cut_short_sets_no_decline_timer():
    # made-up scores that rise every second
    timers, out = run(ScoreDeclineAlerts(), proc_ms=range(0, 100_000, 1000), seq=range(100), score=range(100))
    assert timers == {99_000 + 11_000}
    assert out["alert_ms"].isna().all()


def test_a_window_fires_in_one_batch_without_timers():
    timers, out = run(CountOrTimeoutTrigger(3, 5000, 20_000), t=range(0, 60_000, 1000), seq=range(60))
    assert timers == {60_000}
    assert out["fire_kind"].value_counts()["count"] == 18


def test_alerts_due_within_a_batch_set_no_timer():
    # made-up scores that rise every twenty seconds
    timers, out = run(ScoreTimerAlerts(), proc_ms=range(0, 2_000_000, 20_000), seq=range(100), score=range(100),
                      event_ms=range(100))
    assert timers == {1_980_000 + 11_000}
    assert len(out) == 100


def test_windows_closed_within_a_batch_set_no_timer():
    timers, out = run(CumulativeWindows(5000), proc_ms=range(0, 500_000, 5000), seq=range(100), score=[7] * 100)
    assert timers == {500_000}
    assert out["running_sum"].max() == 700


def test_a_student_takes_one_read_and_one_write_of_state():
    # made-up scores
    processor, handle = ScoreRunState(), Handle()
    processor.init(handle)
    rows = pd.DataFrame({"proc_ms": range(9), "seq": range(9), "score": [3] * 9, "event_ms": range(9)})
    assert pd.concat(processor.handleInputRows(("s",), iter([rows]), None))["rows"].tolist() == [9]
    assert handle.calls == ["get", "update"]


def test_partitions_grow_with_the_files(spark, scratch):
    spark.range(100_000).write.parquet(f"{scratch}/t")
    assert partitions_for(spark, f"{scratch}/t") == spark.sparkContext.defaultParallelism
    assert partitions_for(spark, f"{scratch}/t", 1000) > 100
