"""Counting every message of an at-least-once topic once, with a memory that stays small."""

from __future__ import annotations

import zlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, StructField, StructType

from riverbed.session import use_rocksdb_state

OFFSETS_PER_BLOCK = 1 << 16


def seen_offsets(stored: bytes | None) -> np.ndarray:
    """Which offsets of a block were delivered."""
    if stored is None:
        return np.zeros(OFFSETS_PER_BLOCK, bool)
    return np.unpackbits(np.frombuffer(zlib.decompress(stored), np.uint8)).astype(bool)


def stored_offsets(seen: np.ndarray) -> bytes:
    """A block as a compressed bitmap: a few dozen bytes without gaps, 8 KiB at most."""
    return zlib.compress(np.packbits(seen).tobytes())


class OffsetMemory(StatefulProcessor):
    """Lets the first delivery of each offset pass; one bitmap for each block of offsets of a topic partition."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("offsets", StructType([StructField("seen", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = seen_offsets(bytes(self.state.get()[0]) if self.state.exists() else None)
        for pdf in rows:
            place = pdf["kafka_offset"].to_numpy(np.int64) % OFFSETS_PER_BLOCK
            first = np.zeros(len(pdf), bool)
            first[np.unique(place, return_index=True)[1]] = True
            first &= ~seen[place]
            seen[place] = True
            if first.any():
                yield pdf[first]
        self.state.update((stored_offsets(seen),))

    def close(self) -> None:
        pass


def first_deliveries(messages: DataFrame) -> DataFrame:
    """A stream of topic messages (partition, offset, arrival time, value) with each message once.

    A copy of any age is recognised.  Blocks of offsets are separate keys, so a
    busy topic partition is spread over many tasks.
    """
    use_rocksdb_state(messages.sparkSession)
    block = F.concat_ws(":", "kafka_partition", F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK))
    rows = messages.select("kafka_partition", "kafka_offset", F.unix_micros("kafka_ts").alias("ts_us"), "value",
                           block.alias("block"))
    once = rows.groupBy("block").transformWithStateInPandas(
        statefulProcessor=OffsetMemory(), outputMode="Append", timeMode="None",
        outputStructType="kafka_partition int, kafka_offset long, ts_us long, value string, block string")
    return once.select("kafka_partition", "kafka_offset", F.timestamp_micros("ts_us").alias("kafka_ts"), "value")
