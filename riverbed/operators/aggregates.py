"""Aggregate expressions for windows in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def first_in_order(value: Column | str, order: Column) -> Column:
    """Value of the first row in ``order`` (a sortable struct or column)."""
    return F.min_by(value, order)


def last_in_order(value: Column | str, order: Column) -> Column:
    return F.max_by(value, order)


def concat_in_order(value: Column | str, order: Column, sep: str = "",
                    null_text: str | None = None) -> Column:
    """Texts of a group joined in ``order``.

    A null text is written as ``null_text`` (or skipped when that is None).
    The texts of one group are gathered into a list, so groups should be
    bounded, as a window of one key is.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value if null_text is None else F.coalesce(value, F.lit(null_text))
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), text.alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def sum_or_null(value: Column | str) -> Column:
    """Sum of non-null values; null when there are none (SQL semantics)."""
    return F.sum(value)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def distinct_counts(df, keys: list[str], value: str, out: str):
    """Exact number of distinct non-null ``value`` per ``keys``, as a double.

    Distinct (keys, value) pairs are removed map-side first and then counted,
    so a key with many values is spread over many tasks.  It is used where a
    relative error bound must hold for small groups too: a HyperLogLog++
    estimate can be off by one value on a group of a dozen, which is more
    than a few percent.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(out))
