"""Loading a dimension table from an operational database over JDBC, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_columns(spark: SparkSession, url: str, table: str, columns: list[str],
                 properties: dict[str, str] | None = None, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Chosen columns of a whole table.

    With ``partition_column`` and bounds the table is read by
    ``num_partitions`` parallel range queries instead of one connection.
    Connection settings come from the caller; a failed read raises.
    """
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns)
