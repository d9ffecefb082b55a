"""When a window reports: per-element firing, threshold panes, count-or-timeout.

Each firing is an output row.  In batch, the firings of a window follow from
its rows in arrival order, so they are computed with window functions over
``(key, window)`` partitions, which a time window bounds.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def running_frame(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def threshold_panes(df: DataFrame, keys: list[str], order: list[str], value: str,
                    threshold: float) -> DataFrame:
    """Fire-and-purge panes of a window whose running sum is never reset.

    After each row the running sum since the window began is compared with
    ``threshold``; when reached, the rows buffered since the previous firing
    form a pane.  Rows still buffered at the window's end are discarded.
    Adds ``pane_index``; rows of discarded tails are removed.
    """
    run = running_frame(keys, order)
    staged = df.withColumn("_fire", F.sum(value).over(run) >= F.lit(threshold))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("pane_index", F.coalesce(
        F.sum(F.col("_fire").cast("int")).over(before), F.lit(0)).cast("int"))
    closed = F.max(F.col("_fire").cast("int")).over(Window.partitionBy(*keys, "pane_index"))
    return staged.withColumn("_closed", closed).where(F.col("_closed") == 1).drop("_fire", "_closed")


def count_or_timeout_firings(rows: pd.DataFrame, size: int, interval_ms: int,
                             window_end_ms: int) -> list[tuple[int, str, int]]:
    """Firings of one window: ``(fire_ms, kind, rows_so_far)``.

    ``rows`` holds the window's arrival times (``t``, epoch ms) in arrival order.
    A row arriving with the new-row counter at 0 arms a timer at ``t + interval``.
    The row that brings the counter to ``size`` fires 'count', resets the
    counter and cancels the timer.  A timer due before the window end fires
    'timer' unless a row at or before its deadline fired first; it resets the
    counter.  The window end fires 'end'.
    """
    firings = []
    counter = 0
    seen = 0
    deadline = None
    for t in rows["t"].tolist():
        if deadline is not None and deadline < t and deadline < window_end_ms:
            firings.append((deadline, "timer", seen))
            counter = 0
            deadline = None
        seen += 1
        if counter == 0:
            deadline = t + interval_ms
        counter += 1
        if counter >= size:
            firings.append((t, "count", seen))
            counter = 0
            deadline = None
    if deadline is not None and deadline < window_end_ms:
        firings.append((deadline, "timer", seen))
    firings.append((window_end_ms, "end", seen))
    return firings


class _TriggeredWindow:
    """The counter and timer of one window whose rows come in pieces, in arrival order."""

    def __init__(self, size: int, interval_ms: int, end_ms: int):
        self.size, self.interval_ms, self.end_ms = size, interval_ms, end_ms
        self.counter, self.seen, self.deadline = 0, 0, None

    def add(self, t: np.ndarray) -> Iterator[tuple[int, str, int]]:
        """Firings caused by the arrival times ``t``.

        Goes from firing to firing: the row that fills the counter is known by
        its position, and a binary search finds the first row after the deadline.
        """
        at = 0
        while at < len(t):
            if self.counter == 0:
                self.deadline = int(t[at]) + self.interval_ms
            full = at + self.size - self.counter - 1
            due = len(t)
            if self.deadline < self.end_ms:
                due = at + int(np.searchsorted(t[at:], self.deadline, side="right"))
            if full < due:
                yield int(t[full]), "count", self.seen + full + 1
                at = full + 1
            elif due < len(t):
                yield self.deadline, "timer", self.seen + due
                at = due
            else:
                self.counter += len(t) - at
                break
            self.counter, self.deadline = 0, None
        self.seen += len(t)

    def close(self) -> Iterator[tuple[int, str, int]]:
        if self.deadline is not None and self.deadline < self.end_ms:
            yield self.deadline, "timer", self.seen
        yield self.end_ms, "end", self.seen


def count_or_timeout_partitions(size: int, interval_ms: int, window_ms: int):
    """A ``mapInPandas`` function firing count-or-timeout windows.

    Input rows ``(key, ws, t, seq)`` must be clustered by ``(key, ws)`` and
    sorted by ``(key, ws, t, seq)`` within each partition; windows may span
    Arrow batches.  Output rows are ``(key, ws, fire_ms, fire_kind, rows)``.
    Python steps through firings, not rows.
    """
    columns = ["key", "ws", "fire_ms", "fire_kind", "rows"]

    def run(batches):
        current, window = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            t, firings = pdf["t"].to_numpy(), []
            changes = (pdf["key"] != pdf["key"].shift()) | (pdf["ws"] != pdf["ws"].shift())
            starts = np.union1d([0], np.flatnonzero(changes.to_numpy()))
            for start, stop in zip(starts, np.append(starts[1:], len(pdf))):
                group = (pdf["key"].iloc[start], int(pdf["ws"].iloc[start]))
                if group != current:
                    if window is not None:
                        firings += [(*current, *firing) for firing in window.close()]
                    current, window = group, _TriggeredWindow(size, interval_ms, group[1] + window_ms)
                firings += [(*group, *firing) for firing in window.add(t[start:stop])]
            yield pd.DataFrame(firings, columns=columns)
        if window is not None:
            yield pd.DataFrame([(*current, *firing) for firing in window.close()], columns=columns)

    return run
