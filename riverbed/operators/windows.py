"""Time and count windows.

Tumbling and sliding windows are epoch-aligned ``[start, end)`` intervals.
Spark's ``window`` covers slide <= size; a slide larger than the size leaves
gaps that belong to no window, which is expressed here directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riverbed.functions.timefmt import floor_ms
from riverbed.operators.scan import RowNumber, keyed_scan


def tumbling(ts: str | Column, size: str) -> Column:
    """Epoch-aligned tumbling window struct ``{start, end}`` of a timestamp."""
    return F.window(ts, size)


def tumbling_ms(ms: Column, size_ms: int) -> tuple[Column, Column]:
    """Start and end (epoch ms) of the tumbling window holding ``ms``."""
    start = floor_ms(ms, size_ms)
    return start, start + F.lit(size_ms)


def gapped_sliding(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Windows ``[k*slide, k*slide + size)`` for slide >= size.

    Each row falls in at most one window; rows in the gaps are dropped.  Adds
    ``window_start`` and ``window_end`` timestamps.
    """
    if slide_ms < size_ms:
        raise ValueError("use F.window for overlapping windows (slide < size)")
    ms = F.unix_millis(F.col(ts_col))
    start = floor_ms(ms, slide_ms)
    return (df.where(F.pmod(ms, F.lit(slide_ms)) < size_ms)
              .withColumn("window_start", F.timestamp_millis(start))
              .withColumn("window_end", F.timestamp_millis(start + F.lit(size_ms))))


def count_windows(df: DataFrame, keys: list[str], order: list[str], size: int,
                  out: str = "window_index") -> DataFrame:
    """Number every ``size`` consecutive rows of a key in ``order``.

    Adds ``out`` (0, 1, 2, ...) and ``_row_in_key``.  Callers keep only full
    windows; the row numbers come from a skew-safe ordered scan.
    """
    numbered = keyed_scan(df, keys, order, [RowNumber("_row_in_key")])
    return numbered.withColumn(out, F.floor((F.col("_row_in_key") - 1) / F.lit(size)).cast("bigint"))
