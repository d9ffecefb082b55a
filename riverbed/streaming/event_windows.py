"""Event-time windows on a stream under a watermark that every single row moves."""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.operators.lateness import is_late
from riverbed.operators.scan import RunningMax, keyed_scan
from riverbed.operators.windows import tumbling_ms
from riverbed.streaming.sinks import BATCH_ID, BatchTable, batch_output_path


class EventTimeWindows:
    """A ``foreachBatch`` writer of tumbling event-time windows with late rows set aside.

    The watermark of a row is the largest event time among all earlier rows of
    the stream minus ``delay_ms``.  Inside a batch it comes from an ordered
    scan; from batch to batch the largest event time so far is carried in a
    table of one row each.  Rows whose window had closed go to ``late``; the
    others are reduced by ``partial`` and merged by ``combine`` when the windows
    are read.  Batches must come in ``order``; their size changes nothing.
    """

    def __init__(self, root: str, event_ms: str, order: list[str], window_ms: int, delay_ms: int,
                 partial: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]):
        self.root, self.event_ms, self.order = root, event_ms, order
        self.window_ms, self.delay_ms = window_ms, delay_ms
        self.windows = BatchTable(f"{root}/windows", partial, combine)

    def latest_event_ms(self, spark: SparkSession, before: int = 1 << 62) -> int | None:
        """The largest event time in all batches before one."""
        try:
            times = spark.read.parquet(f"{self.root}/times")
        except AnalysisException:
            return None      # the first batch
        return times.where(F.col(BATCH_ID) < before).agg(F.max("event_ms")).first()[0]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, carried = batch.sparkSession, self.latest_event_ms(batch.sparkSession, batch_id)
        start, end = tumbling_ms(F.col(self.event_ms), self.window_ms)
        scanned = keyed_scan(batch, [], self.order, [RunningMax(self.event_ms, "_before", inclusive=False)])
        highest = F.greatest(F.col("_before").cast("long"), F.lit(carried).cast("long"))
        rows = scanned.withColumns({"window_start_ms": start, "window_end_ms": end,
                                    "watermark_ms": highest - self.delay_ms}).drop("_before").persist()
        late = is_late(F.col("window_end_ms"), F.col("watermark_ms"))
        try:
            rows.where(late).write.mode("overwrite").parquet(batch_output_path(f"{self.root}/late", batch_id))
            self.windows.write_batch(rows.where(~late), batch_id)
            rows.agg(F.max(self.event_ms).alias("event_ms")).write.mode("overwrite").parquet(
                batch_output_path(f"{self.root}/times", batch_id))
        finally:
            rows.unpersist()

    def late(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/late").drop(BATCH_ID)

    def closed(self, spark: SparkSession) -> DataFrame:
        """Windows that no later row can change."""
        watermark = self.latest_event_ms(spark)
        past = is_late(F.col("window_end_ms"), F.lit(watermark).cast("long") - self.delay_ms)
        return self.windows.read(spark).where(past)
