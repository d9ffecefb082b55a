"""Writing small warehouse tables for tests."""

from __future__ import annotations

from riverbed.sources.tables import SCHEMAS


def write_table(spark, base: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
