"""Readers and extension points that need no external service."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from riverbed.operators.udfs import explode_rows, map_with_setup, per_window, vectorized
from riverbed.sources.kafka import decode_messages
from riverbed.sources.text_lines import read_lines


def test_kafka_rows_decode_to_landed_messages(spark):
    raw = spark.createDataFrame(
        [(b"k", b'"1","c3"', "orders", 2, 41, dt.datetime(2026, 3, 2, 0, 0, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = decode_messages(raw).first()
    assert (row["kafka_partition"], row["kafka_offset"], row["value"]) == (2, 41, '"1","c3"')


def test_text_lines_stream_drops_blank_lines(spark, scratch):
    with open(f"{scratch}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("one\n   \n\ttwo\n\n")
    q = (read_lines(spark, scratch).writeStream.format("memory").queryName("lines_probe")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r["value"] for r in spark.table("lines_probe").collect()) == ["\ttwo", "one"]


def test_python_extension_points(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v long")
    plus_one = vectorized(lambda s: s + 1, "long")
    assert [r[0] for r in df.select(plus_one("v")).orderBy(1).collect()] == [2, 3, 6]
    scaled = map_with_setup(df, lambda: 10, lambda f, pdf: pdf.assign(v=pdf.v * f), "k string, v long")
    assert sorted(r["v"] for r in scaled.collect()) == [10, 20, 50]
    twice = explode_rows(df, lambda pdf: pd.concat([pdf, pdf]), "k string, v long")
    assert twice.count() == 6
    totals = per_window(df, ["k"], lambda pdf: pd.DataFrame({"k": [pdf.k.iloc[0]], "t": [pdf.v.sum()]}),
                        "k string, t long")
    assert sorted(map(tuple, totals.collect())) == [("a", 3), ("b", 5)]


def test_text_and_set_helpers(spark):
    from riverbed.functions.text import format_text, zero_padded_label
    from riverbed.operators.sets import co_map, union_all
    df = spark.createDataFrame([("a", None, 7)], "s string, n string, k int")
    row = df.select(format_text("%s-%s", "s", "n").alias("t"), zero_padded_label("Stu", "k", 5).alias("l")).first()
    assert (row["t"], row["l"]) == ("a-null", "Stu00007")
    assert union_all(df, df, df).count() == 3
    other = spark.createDataFrame([(1.5,)], "x double")
    merged = co_map(df, other, lambda d: d.select(F.col("s").alias("v")),
                    lambda d: d.select(F.col("x").cast("string").alias("v")))
    assert sorted(r["v"] for r in merged.collect()) == ["1.5", "a"]
