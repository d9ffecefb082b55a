"""Keyed state over arrival order: score runs, their timers and alerts.

A run of a key starts at its first row and at every row whose value is
strictly greater than the previous row's; an equal or lower value continues
it.  Each run arms a timer at ``start + delay``.  All of it is computed with
ordered scans, so one busy key is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riverbed.operators.scan import Lag, LastNonNull, Segment, keyed_scan


def with_runs(df: DataFrame, key: str, value: str, ts_col: str, tiebreak: str) -> DataFrame:
    """Add ``prev_value``, ``run_start_ms`` and ``run_start`` (bool) per row."""
    staged = df.withColumn("_t", F.unix_millis(F.col(ts_col)))
    scanned = keyed_scan(staged, [key], ["_t", tiebreak], [
        Lag(value, "prev_value"),
        Segment(value, ("rise", None), "_t", "_run_ms", start_flag="run_start")])
    return scanned.withColumn("run_start_ms", F.col("_run_ms").cast("bigint")).drop("_run_ms")


def value_at_deadlines(rows: DataFrame, deadlines: DataFrame, key: str, value: str,
                       tiebreak: str) -> DataFrame:
    """For each deadline row ``(key, deadline_ms, ...)``, the key's latest ``value``
    among rows arriving at or before it (a row exactly at the deadline counts).

    Rows and deadlines are merged into one timeline per key and the value is
    carried forward with an ordered scan.
    """
    timeline = (rows.select(key, F.col("_t").alias("_at"), F.lit(0).alias("_kind"),
                            F.col(tiebreak).alias("_tb"), F.col(value).alias("_v"),
                            F.lit(None).cast("long").alias("_deadline_id"))
                .unionByName(deadlines.select(key, F.col("deadline_ms").alias("_at"), F.lit(1).alias("_kind"),
                                              F.lit(None).cast("long").alias("_tb"),
                                              F.lit(None).cast(rows.schema[value].dataType).alias("_v"),
                                              F.col("_deadline_id"))))
    scanned = keyed_scan(timeline, [key], ["_at", "_kind", "_tb", "_deadline_id"],
                         [LastNonNull("_v", "_latest")])
    return scanned.where(F.col("_kind") == 1).select(key, "_deadline_id", F.col("_latest").alias("value_at"))
