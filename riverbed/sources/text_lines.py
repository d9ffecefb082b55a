"""A stream of text lines from files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions.records import is_non_blank


def read_lines(spark: SparkSession, folder: str, drop_blank: bool = True,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (column ``value``) of new files in ``folder``, blank lines dropped by default."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    return lines.where(is_non_blank(F.col("value"))) if drop_blank else lines
