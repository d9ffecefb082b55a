"""Custom keyed state for streams (``transformWithStateInPandas``).

Rows of one key inside a micro-batch are sorted by arrival before they are
applied, and the replayed input releases batches in arrival order, so the
state evolves exactly as one sequential pass over the key's rows.
"""

from __future__ import annotations

from collections import deque
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from riverbed.session import use_rocksdb_state

STEP = StructType([StructField("step", LongType())])


def in_order(rows: pd.DataFrame, *order: str) -> pd.DataFrame:
    return rows.iloc[np.lexsort([rows[c].to_numpy() for c in reversed(order)])]


class SettlingProcessor(StatefulProcessor):
    """Keyed state with timers whose result can be read at any time as if the input had ended.

    ``apply`` and ``expire`` return the rows that are final; ``at_end`` returns
    what the key would still emit if no row came any more.  Final rows go out
    with step 0; after each change the others go out under the key's next step,
    or one row of nulls where there are none, and replace those of earlier
    steps.  Read the output with ``settled``.

    Reading state and setting timers cost far more than a row does, so a key's
    value is read and written once for each change (``load``, ``save``), and only
    timers that outlast the rows at hand are set (``set_timers``).
    """

    columns: list[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.steps = handle.getValueState("steps", STEP)

    def load(self) -> tuple | None:
        self.value = self.state.get()
        return self.value

    def save(self, value: tuple | None) -> None:
        self.value = value
        if value is None:
            self.state.clear()
        else:
            self.state.update(value)

    def set_timers(self, before: set[int | None], now: set[int | None]) -> None:
        for at in before - now - {None}:
            self.handle.deleteTimer(at)
        for at in now - before - {None}:
            self.handle.registerTimer(at)

    def _rows(self, key, final: list[tuple]) -> pd.DataFrame:
        step = (self.steps.get() or (0,))[0] + 1
        self.steps.update((step,))
        pending = self.at_end(key) or [(key[0], *[None] * (len(self.columns) - 1))]
        values = zip(*[*final, *pending])
        rows = {c: pd.array(v, "Int64") if c in self.whole_numbers else list(v) for c, v in zip(self.columns, values)}
        return pd.DataFrame({**rows, "step": [0] * len(final) + [step] * len(pending)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        final = self.apply(key, pd.concat(list(rows)))
        if final is not None:
            yield self._rows(key, final)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        final = self.expire(key, expiredTimerInfo.getExpiryTimeInMs())
        if final is not None:
            yield self._rows(key, final)

    def close(self) -> None:
        pass


def settled(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The output of a ``SettlingProcessor`` as if its input ended now; ``value`` is null only in rows of nulls."""
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max("step").alias("_newest"))
    current = (F.col("step") == 0) | ((F.col("step") == F.col("_newest")) & F.col(value).isNotNull())
    return rows.join(newest, F.col(key) == F.col("_key")).where(current).select(*rows.columns).drop("step")


RUN_STATE = StructType([
    StructField("first_event_ms", LongType()), StructField("latest_score", IntegerType()),
    StructField("last_rise_ms", LongType()), StructField("runs", LongType()), StructField("rows", LongType()),
])
RUN_OUTPUT = "name string, first_event_ms long, latest_score int, last_rise_ms long, runs long, rows long"


class ScoreRunState(StatefulProcessor):
    """Per student: first event time, latest score, start of the latest run, runs, rows.

    A run starts at the first row and at every strict rise of the score.
    Each micro-batch emits the updated state of the students it touched.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("score_run", RUN_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = in_order(pd.concat(list(rows)), "proc_ms", "seq")
        scores = pdf["score"].to_numpy(dtype="int64")
        proc = pdf["proc_ms"].to_numpy(dtype="int64")
        before = self.state.get()
        if before:
            first_event, latest, last_rise, runs, count = before
            prev = np.r_[latest, scores[:-1]]
            starts = scores > prev
        else:
            first = pdf["event_ms"].iloc[0]
            first_event = None if pd.isna(first) else int(first)
            runs, count, last_rise = 0, 0, None
            starts = np.r_[True, scores[1:] > scores[:-1]]
        runs += int(starts.sum())
        if starts.any():
            last_rise = int(proc[np.flatnonzero(starts)[-1]])
        latest = int(scores[-1])
        count += len(scores)
        self.state.update((first_event, latest, last_rise, runs, count))
        yield pd.DataFrame({"name": [key[0]], "first_event_ms": [first_event], "latest_score": [latest],
                            "last_rise_ms": [last_rise], "runs": [runs], "rows": [count]})

    def close(self) -> None:
        pass


def score_run_states(rows: DataFrame) -> DataFrame:
    """Apply ``ScoreRunState`` to a stream of ``(name, proc_ms, seq, score, event_ms)`` rows."""
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("name").transformWithStateInPandas(
        statefulProcessor=ScoreRunState(), outputStructType=RUN_OUTPUT, outputMode="Update", timeMode="None")


ALERT_STATE = StructType([
    StructField("first_event_ms", LongType()), StructField("latest_score", IntegerType()),
    StructField("run_deadline_ms", LongType()), StructField("pending", ArrayType(LongType())),
])
ALERT_OUTPUT = "name string, alert_ms long, score int, first_event_ms long, step long"


class ScoreTimerAlerts(SettlingProcessor):
    """Timer alerts: a timer 11 s after each run start, never cancelled.

    Each run arms an event-time timer at its deadline.  A deadline that falls
    between two rows of a micro-batch is fired while the rows are replayed
    (a row exactly at the deadline is applied first); the others fire as
    timers once the watermark passes them, carrying the latest score then.
    Rows of a run arriving after its deadline alert at once with their own
    score.  Input rows: ``(name, proc_ms, seq, score, event_ms)``; rows
    without a score are skipped here rather than filtered upstream, so they
    still move the watermark.
    """

    columns = ["name", "alert_ms", "score", "first_event_ms"]
    whole_numbers = columns[1:]

    def __init__(self, delay_ms: int = 11_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.state = handle.getValueState("alert_state", ALERT_STATE)

    def apply(self, key, pdf: pd.DataFrame) -> list[tuple] | None:
        pdf = pdf[pdf["score"].notna()]
        if pdf.empty:
            return None
        pdf = in_order(pdf, "proc_ms", "seq")
        before = self.load()
        if before:
            first_event, latest, run_deadline, pending = before
            pending = deque(pending)
        else:
            first = pdf["event_ms"].iloc[0]
            first_event, latest, run_deadline = (None if pd.isna(first) else int(first)), None, None
            pending = deque()
        out, timers = [], set(pending)
        for t, score in zip(pdf["proc_ms"].tolist(), pdf["score"].astype("int64").tolist()):
            while pending and pending[0] < t:
                out.append((key[0], pending.popleft(), latest, first_event))
            if latest is None or score > latest:
                run_deadline = t + self.delay_ms
                pending.append(run_deadline)
            elif t > run_deadline:
                out.append((key[0], t, score, first_event))
            latest = score
        self.set_timers(timers, set(pending))
        self.save((first_event, latest, run_deadline, sorted(pending)))
        return out

    def expire(self, key, at: int) -> list[tuple] | None:
        first_event, latest, run_deadline, pending = self.load()
        if at not in pending:
            return None
        # runs that start in one millisecond alert once each
        self.save((first_event, latest, run_deadline, [d for d in pending if d != at]))
        return [(key[0], at, latest, first_event)] * pending.count(at)

    def at_end(self, key) -> list[tuple]:
        first_event, latest, _, pending = self.value
        return [(key[0], deadline, latest, first_event) for deadline in pending]


def score_timer_alert_stream(rows: DataFrame, delay_ms: int = 11_000) -> DataFrame:
    """Apply ``ScoreTimerAlerts`` to ``(name, proc_ts, proc_ms, seq, score, event_ms)`` rows.

    The watermark on arrival time has a 1 ms delay, so a timer fires only
    after a later arrival has been seen.
    """
    use_rocksdb_state(rows.sparkSession)
    watermarked = rows.withWatermark("proc_ts", "1 millisecond")
    return watermarked.groupBy("name").transformWithStateInPandas(
        statefulProcessor=ScoreTimerAlerts(delay_ms), outputStructType=ALERT_OUTPUT,
        outputMode="Append", timeMode="EventTime")


DECLINE_STATE = StructType([
    StructField("latest_score", IntegerType()), StructField("deadline_ms", LongType()),
    StructField("fell", BooleanType()),
])
DECLINE_OUTPUT = "name string, alert_ms long, score int, step long"


class ScoreDeclineAlerts(SettlingProcessor):
    """One alert per run whose score fell and did not rise again within the delay.

    A run arms a timer at ``start + delay``; a rise starts a new run and
    cancels the pending timer.  When the deadline passes (a row exactly at
    the deadline is applied first) the run alerts if a fall was seen by
    then, with the latest score.  Rows without a score are skipped here, so
    they still move the watermark.
    """

    columns = ["name", "alert_ms", "score"]
    whole_numbers = columns[1:]

    def __init__(self, delay_ms: int = 11_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.state = handle.getValueState("decline_state", DECLINE_STATE)

    def apply(self, key, pdf: pd.DataFrame) -> list[tuple] | None:
        pdf = pdf[pdf["score"].notna()]
        if pdf.empty:
            return None
        pdf = in_order(pdf, "proc_ms", "seq")
        latest, deadline, fell = self.load() or (None, None, False)
        out, timers = [], {deadline}
        for t, score in zip(pdf["proc_ms"].tolist(), pdf["score"].astype("int64").tolist()):
            if deadline is not None and deadline < t:
                if fell:
                    out.append((key[0], deadline, latest))
                deadline, fell = None, False
            if latest is None or score > latest:
                deadline, fell = t + self.delay_ms, False
            elif score < latest and deadline is not None:
                fell = True
            latest = score
        self.set_timers(timers, {deadline})
        self.save((latest, deadline, fell))
        return out

    def expire(self, key, at: int) -> list[tuple] | None:
        latest, deadline, fell = self.load()
        if deadline != at:
            return None
        self.save((latest, None, False))
        return [(key[0], at, latest)] if fell else []

    def at_end(self, key) -> list[tuple]:
        latest, deadline, fell = self.value
        return [(key[0], deadline, latest)] if deadline is not None and fell else []


def score_decline_alert_stream(rows: DataFrame, delay_ms: int = 11_000) -> DataFrame:
    """Apply ``ScoreDeclineAlerts`` to ``(name, proc_ts, proc_ms, seq, score)`` rows."""
    use_rocksdb_state(rows.sparkSession)
    watermarked = rows.withWatermark("proc_ts", "1 millisecond")
    return watermarked.groupBy("name").transformWithStateInPandas(
        statefulProcessor=ScoreDeclineAlerts(delay_ms), outputStructType=DECLINE_OUTPUT,
        outputMode="Append", timeMode="EventTime")


TRIGGER_STATE = StructType([
    StructField("ws", LongType()), StructField("rows", LongType()), StructField("counter", LongType()),
    StructField("deadline_ms", LongType()),
])
TRIGGER_OUTPUT = "key string, ws long, fire_ms long, fire_kind string, rows long, step long"


class CountOrTimeoutTrigger(SettlingProcessor):
    """Count-or-timeout firing of tumbling arrival windows, per key.

    A row arriving with the new-row counter at 0 arms a timer at its arrival
    plus ``interval_ms``; the row bringing the counter to ``size`` fires
    'count' and cancels that timer; a timer due before the window end fires
    'timer'; the window end fires 'end' and clears the key.  Rows arrive as
    ``(key, t, seq)`` with event-time timers on arrival time.
    """

    columns = ["key", "ws", "fire_ms", "fire_kind", "rows"]
    whole_numbers = ["ws", "fire_ms", "rows"]

    def __init__(self, size: int, interval_ms: int, window_ms: int):
        self.size, self.interval_ms, self.window_ms = size, interval_ms, window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.state = handle.getValueState("trigger_state", TRIGGER_STATE)

    def _timers(self, st: list | None) -> set[int | None]:
        return set() if st is None else {st[0] + self.window_ms, st[3]}

    def apply(self, key, pdf: pd.DataFrame) -> list[tuple] | None:
        before = self.load()
        st = list(before) if before else None
        out, timers = [], self._timers(st)
        for t in np.sort(pdf["t"].to_numpy("int64")).tolist():
            if st is not None:
                ws, seen, counter, deadline = st
                if deadline is not None and deadline < t:
                    out.append((key[0], ws, deadline, "timer", seen))
                    st[2], st[3] = 0, None
                if ws + self.window_ms <= t:
                    out.append((key[0], ws, ws + self.window_ms, "end", seen))
                    st = None
            if st is None:
                st = [t - t % self.window_ms, 0, 0, None]
            st[1] += 1
            if st[2] == 0:
                deadline = t + self.interval_ms
                if deadline < st[0] + self.window_ms:
                    st[3] = deadline
            st[2] += 1
            if st[2] >= self.size:
                out.append((key[0], st[0], t, "count", st[1]))
                st[2], st[3] = 0, None
        self.set_timers(timers, self._timers(st))
        self.save(tuple(st))
        return out

    def at_end(self, key) -> list[tuple]:
        if self.value is None:
            return []
        ws, seen, _, deadline = self.value
        end = ws + self.window_ms
        timer = [(key[0], ws, deadline, "timer", seen)] if deadline is not None and deadline < end else []
        return [*timer, (key[0], ws, end, "end", seen)]

    def expire(self, key, at: int) -> list[tuple] | None:
        before = self.load()
        if before is None:
            return None
        ws, seen, counter, deadline = before
        out = []
        if deadline is not None and deadline <= at and deadline < ws + self.window_ms:
            out.append((key[0], ws, deadline, "timer", seen))
            counter, deadline = 0, None
        if at >= ws + self.window_ms:
            out.append((key[0], ws, ws + self.window_ms, "end", seen))
            self.save(None)
        else:
            self.save((ws, seen, counter, deadline))
        return out


def count_or_timeout_stream(rows: DataFrame, size: int, interval_ms: int, window_ms: int) -> DataFrame:
    """Apply ``CountOrTimeoutTrigger`` to ``(key, ts, t, seq)`` rows (``t`` = epoch ms of ``ts``).

    Rows without a key only move the watermark.
    """
    use_rocksdb_state(rows.sparkSession)
    watermarked = rows.withWatermark("ts", "1 millisecond").where(F.col("key").isNotNull())
    return watermarked.groupBy("key").transformWithStateInPandas(
        statefulProcessor=CountOrTimeoutTrigger(size, interval_ms, window_ms), outputStructType=TRIGGER_OUTPUT,
        outputMode="Append", timeMode="EventTime")


COUNT_WINDOW_STATE = StructType([
    StructField("index", LongType()), StructField("rows", LongType()), StructField("first_seq", LongType()),
    StructField("score_sum", LongType()),
])
COUNT_WINDOW_OUTPUT = "subject string, window_index long, first_seq long, last_seq long, score_sum long"


class CountWindows(StatefulProcessor):
    """Every ``size`` consecutive rows of a key form a window; an incomplete tail waits.

    Rows: ``(subject, proc_ms, seq, score)``; the window's score sum is null
    when all its scores are null.
    """

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count_window", COUNT_WINDOW_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = in_order(pd.concat(list(rows)), "proc_ms", "seq")
        index, count, first_seq, total = self.state.get() or (0, 0, None, None)
        out = []
        for seq, score in zip(pdf["seq"].tolist(), pdf["score"].tolist()):
            if count == 0:
                first_seq, total = int(seq), None
            if not pd.isna(score):
                total = int(score) + (total or 0)
            count += 1
            if count == self.size:
                out.append((key[0], index, first_seq, int(seq), total))
                index, count, first_seq, total = index + 1, 0, None, None
        self.state.update((index, count, first_seq, total))
        if out:
            yield pd.DataFrame(out, columns=["subject", "window_index", "first_seq", "last_seq", "score_sum"])

    def close(self) -> None:
        pass


CUMULATIVE_STATE = StructType([
    StructField("ws", LongType()), StructField("window_sum", LongType()), StructField("running", LongType()),
])
CUMULATIVE_OUTPUT = "key string, ws long, window_sum long, running_sum long, step long"


class CumulativeWindows(SettlingProcessor):
    """Per key, each tumbling window's sum and the running total over all its windows.

    A window closes when a later row of the key arrives or when the watermark
    passes its end (an event-time timer); the total is never reset.  Rows:
    ``(score, proc_ms, seq)``; rows without a score are skipped here so they
    still move the watermark.  The grouping key is the score as text.
    """

    columns = ["key", "ws", "window_sum", "running_sum"]
    whole_numbers = columns[1:]

    def __init__(self, window_ms: int):
        self.window_ms = window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.state = handle.getValueState("cumulative", CUMULATIVE_STATE)

    def _timers(self, ws: int | None) -> set[int]:
        return set() if ws is None else {ws + self.window_ms}

    def apply(self, key, pdf: pd.DataFrame) -> list[tuple] | None:
        pdf = pdf[pdf["score"].notna()]
        if pdf.empty:
            return None
        pdf = in_order(pdf, "proc_ms", "seq")
        ws, window_sum, running = self.load() or (None, 0, 0)
        out, timers = [], self._timers(ws)
        for t, score in zip(pdf["proc_ms"].astype("int64").tolist(), pdf["score"].astype("int64").tolist()):
            w = t - t % self.window_ms
            if ws is not None and w != ws:
                out.append((key[0], ws, window_sum, running))
                ws = None
            if ws is None:
                ws, window_sum = w, 0
            window_sum += score
            running += score
        self.set_timers(timers, self._timers(ws))
        self.save((ws, window_sum, running))
        return out

    def expire(self, key, at: int) -> list[tuple] | None:
        ws, window_sum, running = self.load()
        if ws is None or ws + self.window_ms != at:
            return None
        self.save((None, 0, running))
        return [(key[0], ws, window_sum, running)]

    def at_end(self, key) -> list[tuple]:
        ws, window_sum, running = self.value
        return [] if ws is None else [(key[0], ws, window_sum, running)]


def count_window_stream(rows: DataFrame, size: int) -> DataFrame:
    """Apply ``CountWindows`` to ``(subject, proc_ms, seq, score)`` rows of non-null subjects."""
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("subject").transformWithStateInPandas(
        statefulProcessor=CountWindows(size), outputStructType=COUNT_WINDOW_OUTPUT, outputMode="Append",
        timeMode="None")


def cumulative_window_stream(rows: DataFrame, window_ms: int) -> DataFrame:
    """Apply ``CumulativeWindows`` to ``(score, proc_ts, proc_ms, seq)`` rows; rows without a score only move the watermark."""
    use_rocksdb_state(rows.sparkSession)
    watermarked = rows.withWatermark("proc_ts", "1 millisecond").withColumn(
        "key", F.col("score").cast("string")).where(F.col("key").isNotNull())
    return watermarked.groupBy("key").transformWithStateInPandas(
        statefulProcessor=CumulativeWindows(window_ms), outputStructType=CUMULATIVE_OUTPUT, outputMode="Append",
        timeMode="EventTime")


RUNNING_STATE = StructType([
    StructField("products", ArrayType(StringType())), StructField("ws", ArrayType(LongType())),
    StructField("counts", ArrayType(LongType())), StructField("amounts", ArrayType(DoubleType())),
])
RUNNING_OUTPUT = ("kafka_partition int, kafka_offset long, commodity_id string, window_start_ms long, "
                  "running_count long, running_amount double")
PRODUCT_GROUPS = 1024


class RunningWindowTotals(StatefulProcessor):
    """Fire on every element: a product window's running count and amount.

    Rows: ``(commodity_id, t, kafka_partition, kafka_offset, amount)`` with
    ``t`` the arrival time in epoch ms; a row of a later window starts over.
    A key is a group of products: most products have few rows in a batch, and
    a call and a state for each would cost more than its rows.
    """

    def __init__(self, window_ms: int):
        self.window_ms = window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("running_totals", RUNNING_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = in_order(pd.concat(list(rows)), "t", "kafka_partition", "kafka_offset")
        products, *values = self.state.get() or ([], [], [], [])
        totals = dict(zip(products, zip(*values)))
        fired = []
        for product, t, value in zip(pdf["commodity_id"].tolist(), pdf["t"].tolist(), pdf["amount"].tolist()):
            w = t - t % self.window_ms
            ws, count, amount = totals.get(product, (None, 0, 0.0))
            if w != ws:
                count, amount = 0, 0.0
            totals[product] = total = (w, count + 1, amount + value)
            fired.append(total)
        self.state.update((list(totals), *map(list, zip(*totals.values()))))
        starts, counts, amounts = zip(*fired)
        yield pd.DataFrame({"kafka_partition": pdf["kafka_partition"].to_numpy(),
                            "kafka_offset": pdf["kafka_offset"].to_numpy(),
                            "commodity_id": pdf["commodity_id"].to_numpy(), "window_start_ms": starts,
                            "running_count": counts, "running_amount": amounts})

    def close(self) -> None:
        pass


PANE_STATE = StructType([
    StructField("ws", LongType()), StructField("total", LongType()), StructField("panes", LongType()),
    StructField("buffered", LongType()), StructField("first_seq", LongType()),
])
PANE_OUTPUT = "subject string, window_start_ms long, pane_index int, rows long, first_seq long, last_seq long"


class ThresholdPanes(StatefulProcessor):
    """Per key and tumbling window, fire and purge the buffered rows whenever the
    window's running sum (never reset inside the window) reaches ``threshold``.

    Rows: ``(subject, t, seq, value)``.  A row of a later window discards the
    previous window's unfired buffer, as the window's end would.
    """

    def __init__(self, threshold: float, window_ms: int):
        self.threshold, self.window_ms = threshold, window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("panes", PANE_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = in_order(pd.concat(list(rows)), "t", "seq")
        ws, total, panes, buffered, first_seq = self.state.get() or (None, 0, 0, 0, None)
        out = []
        for t, seq, value in zip(pdf["t"].astype("int64").tolist(), pdf["seq"].astype("int64").tolist(),
                                 pdf["value"].tolist()):
            w = t - t % self.window_ms
            if w != ws:
                ws, total, panes, buffered, first_seq = w, 0, 0, 0, None
            total += value
            buffered += 1
            first_seq = seq if first_seq is None else first_seq
            if total >= self.threshold:
                out.append((key[0], ws, panes, buffered, first_seq, seq))
                panes, buffered, first_seq = panes + 1, 0, None
        self.state.update((ws, total, panes, buffered, first_seq))
        if out:
            yield pd.DataFrame(out, columns=["subject", "window_start_ms", "pane_index", "rows", "first_seq",
                                             "last_seq"])

    def close(self) -> None:
        pass


def running_window_totals_stream(rows: DataFrame, window_ms: int) -> DataFrame:
    use_rocksdb_state(rows.sparkSession)
    group = F.pmod(F.xxhash64("commodity_id"), F.lit(PRODUCT_GROUPS))
    return rows.withColumn("product_group", group).groupBy("product_group").transformWithStateInPandas(
        statefulProcessor=RunningWindowTotals(window_ms), outputStructType=RUNNING_OUTPUT, outputMode="Append",
        timeMode="None")


def threshold_panes_stream(rows: DataFrame, threshold: float, window_ms: int) -> DataFrame:
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("subject").transformWithStateInPandas(
        statefulProcessor=ThresholdPanes(threshold, window_ms), outputStructType=PANE_OUTPUT, outputMode="Append",
        timeMode="None")


DAY_TRIGGER_STATE = StructType([
    StructField("ws", LongType()), StructField("seen", LongType()), StructField("pane", LongType()),
])
DAY_TRIGGER_OUTPUT = ("app_key string, window_start_ms long, kafka_partition int, kafka_offset long, "
                      "fire_kind string, pane_count long")


class DayTrigger(StatefulProcessor):
    """Fire a key's tumbling arrival windows from the second element on.

    The first row of a window whose device time is at or past the next local
    midnight after its arrival, or at or past the window's last millisecond,
    fires alone ('reset') and leaves the count; it still counts towards the
    second row.  Rows: ``(app_key, t, kafka_partition, kafka_offset, event_ms)``.
    """

    def __init__(self, window_ms: int, offset_ms: int, day_ms: int = 86_400_000):
        self.window_ms, self.offset_ms, self.day_ms = window_ms, offset_ms, day_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("day_trigger", DAY_TRIGGER_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = in_order(pd.concat(list(rows)), "t", "kafka_partition", "kafka_offset")
        ws, seen, pane = self.state.get() or (None, 0, 0)
        out = []
        for t, part, off, event in zip(pdf["t"].astype("int64").tolist(), pdf["kafka_partition"].tolist(),
                                       pdf["kafka_offset"].tolist(), pdf["event_ms"].tolist()):
            w = t - t % self.window_ms
            if w != ws:
                ws, seen, pane = w, 0, 0
            seen += 1
            if seen == 1:
                midnight = t - (t + self.offset_ms) % self.day_ms + self.day_ms
                if not pd.isna(event) and (event >= midnight or event >= ws + self.window_ms - 1):
                    out.append((key[0], ws, part, off, "reset", 1))
                else:
                    pane = 1
                continue
            pane += 1
            out.append((key[0], ws, part, off, "element", pane))
        self.state.update((ws, seen, pane))
        if out:
            yield pd.DataFrame(out, columns=["app_key", "window_start_ms", "kafka_partition", "kafka_offset",
                                             "fire_kind", "pane_count"])

    def close(self) -> None:
        pass


def day_trigger_stream(rows: DataFrame, window_ms: int, offset_ms: int) -> DataFrame:
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("app_key").transformWithStateInPandas(
        statefulProcessor=DayTrigger(window_ms, offset_ms), outputStructType=DAY_TRIGGER_OUTPUT,
        outputMode="Append", timeMode="None")
