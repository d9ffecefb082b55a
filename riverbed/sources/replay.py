"""Replay a table as a stream in arrival order, for backfills.

Rows are cut into numbered batches of consecutive rows (numbers come from a
skew-safe ordered scan, not a single-task sort), each in a folder of its own that
several tasks write and read.  The streaming query then runs over one folder after
the other on the same checkpoint, so the order needs no file times and holds on
any store.  Rows that the table gains later make further batches: running a
replay again goes on after the last batch that was finished.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from riverbed.operators.scan import RowNumber, keyed_scan
from riverbed.streaming.runs import file_system, finished_folders, run_until_caught_up

BATCH = "_replay_batch"
ROWS_PER_FILE = 100_000
ROWS_PER_CORE = 200_000


def stage_batches(df: DataFrame, order: list[str], rows_per_batch: int | None, path: str) -> None:
    """Cut the rows of ``df`` that are not staged yet into batches after the last one.

    ``order`` must be a total order (add a unique tiebreak); it also tells
    whether a row is known.  A batch has a fixed cost, so by default it holds
    enough rows to keep every core of the cluster busy.
    """
    spark = df.sparkSession
    rows_per_batch = rows_per_batch or ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    folders, first = finished_folders(spark, f"{path}/staged"), 0
    if folders:
        known = spark.read.option("basePath", f"{path}/staged").parquet(*folders)
        last = known.agg(F.max(BATCH)).first()[0]
        first = 0 if last is None else last + 1
        seen = known.select(*[F.col(c).alias(f"_seen_{c}") for c in order])
        same = [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in order]
        df = df.join(seen, same, "left_anti")
        if not df.take(1):
            return
    numbered = keyed_scan(df, [], order, [RowNumber("_replay_row")])
    row = F.col("_replay_row") - 1
    batch = (F.floor(row / F.lit(rows_per_batch)) + first).cast("long")
    part = F.floor(row / F.lit(min(rows_per_batch, ROWS_PER_FILE)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (numbered.withColumn(BATCH, batch).withColumn("_replay_part", part).repartition(tasks, BATCH, "_replay_part")
     .drop("_replay_row", "_replay_part").write.partitionBy(BATCH)
     .parquet(f"{path}/staged/{len(folders):09d}-{uuid.uuid4().hex}"))


def replay(df: DataFrame, order: list[str], rows_per_batch: int | None, path: str,
           start: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Run the query ``start(stream)`` over the rows of ``df`` in ``order``, batch by batch.

    ``start`` gets a stream with the columns of ``df`` and returns a writer with a
    fixed checkpoint.  A batch that a stopped run left unfinished is taken up
    first; one that its checkpoint holds already is not repeated.
    """
    spark = df.sparkSession
    stage_batches(df, order, rows_per_batch, path)
    files, to_path = file_system(spark, path)
    for folder in finished_folders(spark, f"{path}/staged"):
        found = {int(status.getPath().getName().rpartition("=")[2]): str(status.getPath())
                 for status in files.globStatus(to_path(f"{folder}/{BATCH}=*"))}
        for number, batch in sorted(found.items()):
            marker = to_path(f"{path}/finished/{number:012d}")
            if not files.exists(marker):
                # a pattern: the source then also finds the batches that it read under other paths
                pattern = f"{batch[:-1]}[{batch[-1]}]"
                run_until_caught_up(start(spark.readStream.schema(df.schema).parquet(pattern)))
                files.create(marker).close()
