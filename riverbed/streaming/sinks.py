"""Stream sinks: partitioned ORC and text files, batch-idempotent tees and
a key-value store upsert.

File sinks use Spark's file sink, which commits the files of a micro-batch
to its metadata log together with the checkpoint: a file becomes visible
exactly once, at the checkpoint that finishes it.  ``foreachBatch`` sinks
are at-least-once, so every writer here is keyed by the batch id and
overwrites that batch's output when a batch is retried.
"""

from __future__ import annotations

from typing import Callable, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from riverbed.functions.jsonfields import to_sorted_json

BATCH_ID = "batch_id"


def by_folder(df: DataFrame, cols: list[str]) -> DataFrame:
    """Hash-partition rows on their output folder columns.

    The partition count is given explicitly (the session's shuffle
    partitions), so adaptive execution does not coalesce a write of many
    small folders into a single writing task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def orc_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str],
             compression: str = "lz4", checkpoint_every: str | None = None) -> DataStreamWriter:
    """LZ4 ORC files in ``key=value`` folders; files are finished at checkpoints.

    Rows are first hash-partitioned on the folder columns, so each micro-batch
    writes one file per folder instead of one per task and folder.  A busy
    folder's share of a batch is bounded by the source's per-trigger limit.
    """
    df = by_folder(df, partition_by)
    writer = (df.writeStream.format("orc").option("path", path)
              .option("checkpointLocation", checkpoint).option("compression", compression)
              .partitionBy(*partition_by).outputMode("append"))
    if checkpoint_every:
        writer = writer.trigger(processingTime=checkpoint_every)
    return writer


def write_spread_folders(rows: DataFrame, folder: str, path: str, rows_per_task: int = 1_000_000) -> None:
    """Write LZ4 ORC files to ``path`` in folders ``<folder>=<value>``, replacing what is there.

    A folder with more than ``rows_per_task`` rows is shared by several tasks,
    each with a file of its own; smaller ones get one file.
    """
    # at most one row for every rows_per_task rows
    large = rows.groupBy(F.col(folder).alias("_folder")).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_tasks")).where("_tasks > 1")
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_tasks", F.lit(1)))
    spread = rows.join(F.broadcast(large), F.col(folder) == F.col("_folder"), "left").withColumn("_part", part)
    (by_folder(spread, [folder, "_part"]).select(*rows.columns).write.mode("overwrite")
     .option("compression", "lz4").partitionBy(folder).orc(path))


def with_field_bucket(df: DataFrame, field: str, bucket_col: str = "pp") -> DataFrame:
    """Route each row to the folder ``pp=<field value>``; the field stays in the row."""
    return df.withColumn(bucket_col, F.col(field))


def hourly_bucket(ts: Column) -> Column:
    """Folder name of the arrival hour, ``yyyy-MM-dd--HH`` (session time zone)."""
    return F.date_format(ts, "yyyy-MM-dd--HH")


def json_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add a JSON text line of every column, keys sorted and nulls omitted."""
    return df.withColumn(line_col, to_sorted_json(*df.columns))


def text_sink(df: DataFrame, path: str, checkpoint: str, line_col: str, bucket_col: str,
              max_records_per_file: int | None = None) -> DataStreamWriter:
    """One UTF-8 line per row in one folder per bucket value.

    A micro-batch closes its files, so the trigger interval bounds how long a
    part file stays open and ``max_records_per_file`` bounds its size.
    """
    df = by_folder(df.select(line_col, bucket_col), [bucket_col])
    writer = (df.writeStream.format("text").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy(bucket_col).outputMode("append"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return writer


def batch_output_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_ID}={batch_id:012d}"


def tee(df: DataFrame, checkpoint: str,
        outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]]) -> DataStreamWriter:
    """One pass, several outputs: each micro-batch is persisted once and every
    ``(transform, root)`` output is written to ``root/batch_id=N``.

    A retried batch overwrites its own folders, so the outputs stay exact.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for transform, root in outputs.values():
                transform(batch).write.mode("overwrite").parquet(batch_output_path(root, batch_id))
        finally:
            batch.unpersist()

    return df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


class KeyValueClient(Protocol):
    """The part of a key-value store client an upsert needs (``SET key value``)."""

    def set(self, key: str, value: str) -> object: ...


def upsert_partitions(client_factory: Callable[[], KeyValueClient], key_col: str,
                      value_col: str) -> Callable[[DataFrame], None]:
    """A batch writer that SETs every (key, value) from the executors.

    One client is created per partition; last write wins, so re-running a
    batch leaves the store in the same state.
    """
    def write(batch: DataFrame) -> None:
        def send(rows):
            client = client_factory()
            for row in rows:
                client.set(row[key_col], row[value_col])
        batch.select(key_col, value_col).foreachPartition(send)
    return write


class FileKeyValueStore:
    """A key-value store kept as files: each batch writes its upserts to its own
    folder, and the store's state is the newest value per key.

    ``version_col`` orders values of one key (a newer window replaces an older
    one); ties go to the later batch.
    """

    def __init__(self, root: str, version_col: str):
        self.root = root
        self.version_col = version_col

    def write_batch(self, upserts: DataFrame, batch_id: int) -> None:
        (upserts.withColumn(BATCH_ID, F.lit(batch_id))
         .write.mode("overwrite").parquet(batch_output_path(self.root, batch_id)))

    def state(self, spark: SparkSession, key_col: str) -> DataFrame:
        log = spark.read.parquet(self.root)
        newest = log.groupBy(key_col).agg(F.max_by(F.struct(*[c for c in log.columns if c != key_col]),
                                                   F.struct(self.version_col, BATCH_ID)).alias("v"))
        return newest.select(key_col, "v.*").drop(BATCH_ID)


class BatchTable:
    """A keyed table kept as one folder of reduced rows for each micro-batch.

    ``partial(batch)`` reduces one batch to table rows (one per key), written to
    ``batch_id=N``; a retry writes the same folder again.  ``combine(rows)``
    merges the rows of all batches into one per key when the table is read; it
    may use their ``batch_id``.
    """

    def __init__(self, root: str, partial: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame], DataFrame]):
        self.root, self.partial, self.combine = root, partial, combine

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.partial(batch).write.mode("overwrite").parquet(batch_output_path(self.root, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combine(spark.read.parquet(self.root)).drop(BATCH_ID)


def newest_per_key(keys: list[str]):
    """``combine`` for a ``BatchTable`` whose rows replace older rows of the same
    keys (null is a key value too); the newest batch wins."""
    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_ID).alias("_v"))
        return merged.select(*keys, *[F.col("_v." + c).alias(c) for c in values])
    return combine
