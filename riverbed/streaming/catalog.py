"""Catalog tables fed by streams, with partitions published by the watermark.

The rows of a micro-batch are written to the table's location first; a
partition is added to the catalog (and so becomes visible to readers of the
table) once the stream's watermark passes the partition's start plus a
commit delay.  Unregistered partitions stay hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.streaming.sinks import BATCH_ID, batch_output_path, by_folder


def create_partitioned_table(spark: SparkSession, name: str, columns: str, partitions: list[str],
                             location: str, fmt: str = "orc") -> None:
    """``CREATE TABLE IF NOT EXISTS`` an external table partitioned by ``partitions``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'")


def _literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def add_partitions(spark: SparkSession, name: str, partitions: list[dict]) -> None:
    """Register partitions (a list of ``{column: value}``) if not yet present."""
    if not partitions:
        return
    specs = " ".join("PARTITION (" + ", ".join(f"{k} = {_literal(v)}" for k, v in p.items()) + ")"
                     for p in partitions)
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


class PartitionCommitter:
    """A ``foreachBatch`` writer for a partitioned catalog table.

    A batch's rows are first kept under its own id, then the partitions that it
    touches are written anew from all rows kept for them.  Both steps replace
    what a stopped attempt left, so no row is lost or repeated.  ``publish``
    registers every partition whose start lies before the watermark (the largest
    event time so far) minus ``delay_ms``; it depends on nothing but the kept
    rows and the catalog, so a restart, or a new table over an old location,
    shows what was visible before.
    """

    def __init__(self, table: str, location: str, rows_dir: str, partition_cols: list[str],
                 event_ms_col: str, part_start_col: str, delay_ms: int = 0):
        self.table, self.location, self.rows_dir = table, location, rows_dir
        self.partition_cols, self.event_ms_col, self.part_start_col = partition_cols, event_ms_col, part_start_col
        self.delay_ms = delay_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, first = batch.sparkSession, self.partition_cols[:1]
        kept = batch.withColumn(BATCH_ID, F.lit(batch_id))
        (by_folder(kept, first).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*first, BATCH_ID).parquet(f"{self.rows_dir}/rows"))
        rows = spark.read.schema(kept.schema).parquet(f"{self.rows_dir}/rows").where(F.col(BATCH_ID) <= batch_id)
        touched = rows.where(F.col(BATCH_ID) == batch_id).select(*self.partition_cols).distinct()
        whole = rows.join(touched, self.partition_cols, "left_semi")
        data_cols = [c for c in batch.columns if c not in (self.event_ms_col, self.part_start_col)]
        (by_folder(whole.select(*data_cols), self.partition_cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_cols).orc(self.location))
        times = rows.where(F.col(BATCH_ID) == batch_id).groupBy(*self.partition_cols).agg(
            F.min(self.part_start_col).alias("part_start"), F.max(self.event_ms_col).alias("event_ms"))
        times.write.mode("overwrite").parquet(batch_output_path(f"{self.rows_dir}/partitions", batch_id))
        self.publish(spark)

    def publish(self, spark: SparkSession, together: int = 500) -> None:
        """Register the partitions that are due and not in the catalog yet, some at a time."""
        seen = spark.read.parquet(f"{self.rows_dir}/partitions")
        watermark = seen.agg(F.max("event_ms")).first()[0]
        if watermark is None:
            return
        shown = spark.sql(f"SHOW PARTITIONS {self.table}")
        name = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c)) for c in self.partition_cols])
        due = seen.where(F.col("part_start") < watermark - self.delay_ms).select(
            *self.partition_cols, name.alias("partition")).distinct().join(shown, "partition", "left_anti")
        some = []
        for row in due.drop("partition").toLocalIterator():
            some.append(row.asDict())
            if len(some) == together:
                add_partitions(spark, self.table, some)
                some = []
        add_partitions(spark, self.table, some)
