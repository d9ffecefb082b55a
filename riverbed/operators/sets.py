"""Combining streams: same-shaped unions and unions of differently shaped inputs."""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all inputs by column name; duplicates (even a repeated input) are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def co_map(left: DataFrame, right: DataFrame, left_map: Callable[[DataFrame], DataFrame],
           right_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Two inputs of different shapes, each mapped to one common shape, then merged.

    Nothing is matched by key: every row of either input gives one output row.
    """
    return left_map(left).unionByName(right_map(right))
