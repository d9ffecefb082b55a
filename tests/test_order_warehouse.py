"""The warehouse job: its account, its outputs, and stops between any two of them."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare, duck_connection
from riverbed.plans import order_landing, order_pipelines, order_totals, order_warehouse
from riverbed.plans.order_warehouse import ORDER_WAREHOUSE_RUN_SQL, OrderWarehouse, order_warehouse_run
from riverbed.sources.tables import read_table
from riverbed.streaming.deliveries import OFFSETS_PER_BLOCK, seen_offsets, stored_offsets
from riverbed.streaming.sinks import write_spread_folders

PROFILES = order_pipelines.PROFILE_FIELDS


def test_memory_of_delivered_offsets_stays_small():
    seen = np.ones(OFFSETS_PER_BLOCK, bool)
    assert len(stored_offsets(seen)) < 60
    seen[np.random.default_rng(1).random(OFFSETS_PER_BLOCK) < 0.5] = False
    stored = stored_offsets(seen)
    assert len(stored) < 9000 and (seen_offsets(stored) == seen).all() and not seen_offsets(None).any()


def test_stops_and_growth_change_nothing(spark, data_root, scratch, monkeypatch):
    """The job breaks off after each output in turn, and the topic grows in between."""
    base = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, base, "order_feed")
    read_table(spark, base, "user_dim").write.parquet(f"{scratch}/user_dim.parquet")
    late = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(3)) == 0
    feed.where(~late).repartition(3).write.parquet(f"{scratch}/order_feed.parquet")

    def breaks(*args):
        raise RuntimeError("stopped for the test")
    for owner, name in ((order_warehouse, "order_rejects_from"), (order_warehouse, "account")):
        with monkeypatch.context() as stop, pytest.raises(Exception, match="stopped for the test"):
            stop.setattr(owner, name, breaks)
            order_warehouse_run(spark, scratch, f"{scratch}/run")
    order_warehouse_run(spark, scratch, f"{scratch}/run")
    # late messages, and copies of old ones
    feed.where(late | (F.col("kafka_offset") % 5 == 0)).write.mode("append").parquet(f"{scratch}/order_feed.parquet")
    got = order_warehouse_run(spark, scratch, f"{scratch}/run")
    con = duck_connection(base)
    assert not compare(got, con, ORDER_WAREHOUSE_RUN_SQL)
    outputs = OrderWarehouse(f"{scratch}/run", spark.range(0).select(*[F.lit("").alias(c) for c in PROFILES]))
    assert not compare(outputs.ods(spark), con, order_pipelines.ORDERS_ODS_LOAD_SQL)
    assert not compare(outputs.dw(spark), con, order_pipelines.ORDERS_DW_LOAD_SQL)
    assert not compare(outputs.quarantine(spark), con, order_landing.ORDERS_ODS_REJECTS_SQL)
    assert not compare(outputs.store.read(spark), con, order_totals.LIVE_PRODUCT_TOTALS_SQL)


def test_large_folders_are_shared_by_tasks(spark, scratch):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "hot").otherwise(F.lit("")).alias("pp"), "id")
    write_spread_folders(rows, "pp", f"{scratch}/t", rows_per_task=250)
    files = spark.read.orc(f"{scratch}/t").withColumn("file", F.input_file_name()).groupBy("pp").agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("rows")).collect()
    assert {(r.pp, r.rows) for r in files} == {("hot", 900), (None, 100)}
    assert {r.pp: r.files for r in files}["hot"] > 1 == {r.pp: r.files for r in files}[None]
