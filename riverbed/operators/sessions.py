"""Inactivity sessions per key that stay parallel for hot keys.

Rows of a key belong to one session while each arrives at most ``gap``
after the previous one.  The session starts come from an ordered scan over
range partitions (see ``riverbed.operators.scan``), so one busy key is spread
over many tasks; the per-session aggregates then use ordinary partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riverbed.operators.scan import Segment, keyed_scan


def with_session_start(df: DataFrame, keys: list[str], ts_col: str, gap_ms: int,
                       tiebreak: list[str] | None = None, out: str = "session_start") -> DataFrame:
    """Add ``out``: the timestamp of the first row of the row's session."""
    ms = "_session_ms"
    staged = df.withColumn(ms, F.unix_millis(F.col(ts_col)))
    scanned = keyed_scan(staged, keys, [ms] + list(tiebreak or []),
                         [Segment(ms, ("gap", gap_ms), ms, "_session_start_ms")])
    return (scanned.withColumn(out, F.timestamp_millis(F.col("_session_start_ms").cast("bigint")))
                   .drop(ms, "_session_start_ms"))


def session_end(last_ts: str, gap_ms: int):
    """Session end as the engine reports it: the last row's time plus the gap."""
    return F.timestamp_millis(F.unix_millis(F.max(last_ts)) + F.lit(gap_ms))
