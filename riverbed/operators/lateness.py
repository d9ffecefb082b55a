"""Per-record watermarks and late-data routing.

The watermark seen by a row is the largest event time among all earlier rows
of the stream (in arrival order) minus a fixed delay; the first row has none.
A row is late when its event-time window ended at or before that watermark,
that is when ``window_end - 1 <= watermark``.  The watermark is global over
all keys, and is computed with a skew-safe ordered scan, never a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riverbed.operators.scan import RunningMax, keyed_scan


def with_record_watermark(df: DataFrame, event_ms: str, order: list[str], delay_ms: int,
                          out: str = "watermark_ms") -> DataFrame:
    """Add ``out``: max ``event_ms`` over earlier rows in ``order`` minus ``delay_ms``."""
    scanned = keyed_scan(df, [], order, [RunningMax(event_ms, "_max_before", inclusive=False)])
    return (scanned.withColumn(out, (F.col("_max_before") - F.lit(delay_ms)).cast("bigint"))
                   .drop("_max_before"))


def is_late(window_end_ms: Column, watermark_ms: Column) -> Column:
    """Late when the window's last millisecond is at or before the watermark."""
    return F.coalesce(window_end_ms - F.lit(1) <= watermark_ms, F.lit(False))
