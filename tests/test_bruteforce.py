"""Jobs whose result SQL does not state, checked against plain Python passes."""

import json
import os

from pyspark.sql import functions as F

from riverbed.operators.triggers import count_or_timeout_firings
from riverbed.plans import app_lookups, apps, score_windows
from riverbed.plans.score_basics import scores
from riverbed.sources.applog import app_events


def _base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_count_or_timeout_matches_per_window_replay(spark, data_root):
    base = _base(data_root)
    got = sorted(tuple(r) for r in score_windows.subject_count_or_timeout(spark, base).select(
        "subject", F.unix_millis("window_start"), F.unix_millis("fire_time"), "fire_kind", "rows").collect())
    pdf = (scores(spark, base).where("subject is not null")
           .select("subject", F.unix_millis("proc_ts").alias("t"), "seq").toPandas())
    pdf["ws"] = pdf.t - pdf.t % 20000
    want = []
    for (subject, ws), g in pdf.groupby(["subject", "ws"]):
        g = g.sort_values(["t", "seq"])
        want += [(subject, ws, at, kind, n) for at, kind, n in count_or_timeout_firings(g, 3, 5000, ws + 20000)]
    assert got == sorted(want)


def test_day_trigger_matches_sequential_rule(spark, data_root):
    base = _base(data_root)
    got = sorted((r["app_key"], r["kafka_partition"], r["kafka_offset"], r["fire_kind"], r["pane_count"])
                 for r in apps.app_day_trigger_firings(spark, base).collect())
    ev = (app_events(spark, base, fields=("app_key", "event_ms")).where("app_key is not null")
          .select("app_key", F.unix_millis("kafka_ts").alias("t"), "kafka_partition", "kafka_offset", "event_ms")
          .toPandas())
    ev["ws"] = ev.t - ev.t % 2000
    want = []
    for (key, ws), g in ev.groupby(["app_key", "ws"]):
        g = g.sort_values(["t", "kafka_partition", "kafka_offset"])
        count = 0
        for i, row in enumerate(g.itertuples(index=False)):
            if i == 0:
                midnight = row.t - (row.t + 28_800_000) % 86_400_000 + 86_400_000
                reset = row.event_ms == row.event_ms and (row.event_ms >= midnight or row.event_ms >= ws + 1999)
                if reset:
                    want.append((key, row.kafka_partition, row.kafka_offset, "reset", 1))
                else:
                    count = 1
                continue
            count += 1
            want.append((key, row.kafka_partition, row.kafka_offset, "element", count))
    assert got == sorted(want)


def test_enriched_documents_keep_keys_and_add_names(spark, data_root):
    base = _base(data_root)
    docs = {(r["kafka_partition"], r["kafka_offset"]): r["document"]
            for r in app_lookups.site_enriched_documents(spark, base).collect()}
    rows = {(r["kafka_partition"], r["kafka_offset"]): r
            for r in app_lookups.site_enriched_events(spark, base).collect()}
    raw = {(r["kafka_partition"], r["kafka_offset"]): r["value"]
           for r in spark.read.parquet(f"{base}/app_log.parquet").collect()}
    assert docs.keys() == rows.keys()
    for key, text in docs.items():
        doc, original = json.loads(text), json.loads(raw[key])
        assert doc["site_name"] == rows[key]["site_name"] and doc["city_name"] == rows[key]["city_name"]
        for k, v in original.items():
            if k not in ("site_name", "city_name"):
                assert doc[k] == v
