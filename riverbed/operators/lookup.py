"""Stream-to-table lookups against dimension tables.

A dimension is first reduced to one row per key with an explicit ordering
rule, so duplicate keys never resolve in scan order.  It is broadcast only
after its size has been checked against a row bound; a larger dimension is
joined by shuffle, where adaptive execution can still split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Largest dimension (in rows) that is copied to every task.
BROADCAST_MAX_ROWS = 2_000_000


def latest_per_key(dim: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (nulls lowest)."""
    others = [c for c in dim.columns if c != key]
    best = dim.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_best"))
    return best.select(key, "_best.*")


def sized_for_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup(fact: DataFrame, dim: DataFrame, condition, how: str = "left",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to a one-row-per-key ``dim``; broadcast only when checked small."""
    return fact.join(sized_for_broadcast(dim, max_rows), condition, how)


def lookup_with_defaults(fact: DataFrame, dim: DataFrame, key: str, defaults: dict,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left lookup where a miss gives ``defaults`` but a matched null stays null."""
    marked = dim.withColumn("_matched", F.lit(True))
    joined = lookup(fact, marked, key, "left", max_rows)
    for col, value in defaults.items():
        joined = joined.withColumn(col, F.when(F.col("_matched"), F.col(col)).otherwise(F.lit(value)))
    return joined.drop("_matched")


def on_miss(joined: DataFrame, matched: Column, mode: str, message: str = "lookup miss") -> DataFrame:
    """Apply a miss policy: ``keep`` the row, ``drop`` it, or ``error`` (fail the job)."""
    if mode == "keep":
        return joined
    if mode == "drop":
        return joined.where(matched)
    if mode == "error":
        # A filter is always evaluated (a dropped check column would be pruned).
        return joined.where(F.when(matched, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean")))
    raise ValueError(f"unknown miss policy {mode!r}")


class RefreshingDimension:
    """A dimension snapshot for stream batches, reloaded once it is older than ``max_age_s``.

    A reload replaces the whole snapshot (deleted keys disappear).  The new
    snapshot is materialised before it replaces the old one, so a batch never
    sees a half-loaded table, and a failed load raises instead of leaving an
    empty lookup.  Load it before the first batch with ``current()``.
    """

    def __init__(self, load, max_age_s: float, clock=None):
        import time
        self._load = load
        self._max_age_s = max_age_s
        self._clock = clock or time.monotonic
        self._df = None
        self._loaded_at = None
        self.loads = 0

    def current(self) -> DataFrame:
        now = self._clock()
        if self._df is None or now - self._loaded_at >= self._max_age_s:
            fresh = self._load().persist()
            fresh.count()
            old, self._df, self._loaded_at = self._df, fresh, now
            self.loads += 1
            if old is not None:
                old.unpersist()
        return self._df
