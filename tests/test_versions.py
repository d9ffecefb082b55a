"""Versions of a dimension as they were at the moments asked for."""

import datetime as dt

from riverbed.operators.asof import versions_at
from riverbed.plans.site_refresh import with_site_names
from riverbed.sources.tables import SCHEMAS, TOPIC_SCHEMA

NOON = dt.datetime(2026, 3, 2, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_latest_version_up_to_each_moment(spark):
    versions = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("a", None, 30), (None, 9, 0)], "k string, v int, t int")
    asked = spark.createDataFrame([("a", t) for t in (5, 10, 19, 20, 20, 31)] + [("b", 50), (None, 5)], "k string, t0 int")
    got = {(r.k, r.t0): r.version and (r.version.v,) for r in versions_at(asked, versions, "k", "t0", "t").collect()}
    assert got == {("a", 5): None, ("a", 10): (1,), ("a", 19): (1,), ("a", 20): (2,), ("a", 31): (None,), ("b", 50): None}


def test_events_see_sites_as_last_reloaded(spark):
    # made-up site: renamed twice within one reload, closed, then open again
    history = spark.createDataFrame(
        [(1, "old", 5, "x", False, at(-60)), (1, "never shown", 5, "x", False, at(2)), (1, "new", 5, None, False, at(4)),
         (1, "new", 5, "x", True, at(20)), (1, "back", 6, "y", False, at(31))], SCHEMAS["site_history"])
    minutes = [1, 9.9, 10, 20, 39, 40]
    events = [(0, i, at(m), '{"site_id": 1, "site_name": 7, "k": [1]}') for i, m in enumerate(minutes)]
    events += [(1, 0, at(0), '{"site_id": 2}'), (1, 1, at(0), '{"site_id": "1"}'), (1, 2, at(0), "["), (1, 3, at(0), None)]
    rows = with_site_names(spark.createDataFrame(events, TOPIC_SCHEMA), history).collect()
    got = {(r.kafka_partition, r.kafka_offset): (r.site_name, r.city_name) for r in rows}
    assert [got[0, i] for i in range(6)] == [("old", "x"), ("old", "x"), ("new", None), ("", ""), ("", ""), ("back", "y")]
    assert got[1, 0] == ("", "") and len(got) == 7
    documents = {r.kafka_offset: r.document for r in rows if r.kafka_partition == 0}
    assert '"k":[1]' in documents[0] and '"site_name":"old"' in documents[0] and documents[0].count("site_name") == 1
