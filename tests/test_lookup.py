"""Dimension lookups: one row per key by an explicit rule, and miss policies."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riverbed.operators.lookup import latest_per_key, lookup, lookup_with_defaults, on_miss


def test_latest_row_per_key_by_order(spark):
    dim = spark.createDataFrame([("u1", "old", 1), ("u1", "new", 2), ("u2", None, 5), ("u2", "b", 5)],
                                "k string, name string, v int")
    got = {r["k"]: r["name"] for r in latest_per_key(dim, "k", [F.col("v"), F.col("name")]).collect()}
    assert got == {"u1": "new", "u2": "b"}


def test_miss_policies(spark):
    fact = spark.createDataFrame([("u1",), ("zz",)], "k string")
    dim = spark.createDataFrame([("u1", "Ann")], "k string, name string").withColumn("_hit", F.lit(True))
    joined = lookup(fact, dim, "k", "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    assert on_miss(joined, matched, "keep").count() == 2
    assert [r["k"] for r in on_miss(joined, matched, "drop").collect()] == ["u1"]
    with pytest.raises(PySparkException):
        on_miss(joined, matched, "error", "unknown user").collect()


def test_defaults_only_on_a_miss(spark):
    fact = spark.createDataFrame([(1,), (2,)], "site_id int")
    dim = spark.createDataFrame([(1, None)], "site_id int, site_name string")
    got = {r["site_id"]: r["site_name"] for r in
           lookup_with_defaults(fact, dim, "site_id", {"site_name": ""}).collect()}
    assert got == {1: None, 2: ""}
