"""Running streaming queries to completion and reading their results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_until_caught_up(writer: DataStreamWriter, timeout_s: float | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has
    processed everything that was available when it started.

    Progress is kept in the writer's checkpoint location, so calling this
    again with the same location resumes after the last committed batch.
    A new query's state (and shuffle) partitions are fixed at its first run:
    they default to the cluster's parallelism, set for the run only.
    """
    spark = SparkSession.active()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.trigger(availableNow=True).start()
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
    if finished is False:
        query.stop()
        raise TimeoutError("streaming query did not catch up in time")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def processed_batches(query: StreamingQuery) -> int:
    """Number of micro-batches the last run executed (from its progress log)."""
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])


def require_streaming(df: DataFrame) -> DataFrame:
    if not df.isStreaming:
        raise ValueError("expected a streaming DataFrame")
    return df


def append_parquet(df: DataFrame, run: str) -> DataStreamWriter:
    """Append a stream's rows to Parquet files in ``run``/out, with the checkpoint beside them."""
    return (df.writeStream.format("parquet").option("path", f"{run}/out")
            .option("checkpointLocation", f"{run}/ckpt").outputMode("append"))


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and a function from names to its paths."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def partitions_for(spark: SparkSession, path: str, bytes_each: int = 16 << 20) -> int:
    """Partitions for reading the files under ``path`` in one batch: enough for every core, and one more for every
    ``bytes_each``, so that the share of a task does not grow with the files."""
    files, to_path = file_system(spark, path)
    size = files.getContentSummary(to_path(path)).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // bytes_each))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders in ``path`` that were written to their end, by name; others are leftovers of a stopped run."""
    files, to_path = file_system(spark, path)
    done = files.globStatus(to_path(f"{path}/*/_SUCCESS")) or []
    return sorted(str(status.getPath().getParent()) for status in done)


def read_output(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """What a query wrote to ``path``; no rows where it had no input and made no folder."""
    files, to_path = file_system(spark, path)
    if files.exists(to_path(path)):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)
