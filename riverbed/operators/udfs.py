"""Python extension points, for logic the built-in functions cannot express.

Prefer column expressions: these run Python in the tasks.  All of them move
data in Arrow batches; none calls Python once per row from the JVM.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A scalar function on whole pandas Series (one value out per row in)."""
    return F.pandas_udf(fn, return_type)


def map_with_setup(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Per-task setup, then ``fn(resource, batch)`` for every Arrow batch of the task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for pdf in batches:
            yield fn(resource, pdf)
    return df.mapInPandas(run, schema)


def explode_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Any number of output rows per input row, computed per Arrow batch."""
    return df.mapInPandas(lambda batches: (fn(pdf) for pdf in batches), schema)


def per_window(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Arbitrary code over all rows of one (key, window) group.

    The whole group is held in memory by one task, so groups must be bounded,
    as a time window of one key is.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
