"""Enriching app events from dimension tables: products, sites and cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverbed.functions.timefmt import local_date
from riverbed.operators.asof import versions_at
from riverbed.operators.lookup import RefreshingDimension, lookup, lookup_with_defaults
from riverbed.plans.sql_common import APP_CTE, local_day
from riverbed.session import new_run_dir
from riverbed.sources.applog import app_events, parse_app_messages
from riverbed.sources.tables import read_table, read_table_stream
from riverbed.sources.topic import distinct_messages_stream
from riverbed.streaming.runs import run_until_caught_up
from riverbed.streaming.sinks import batch_output_path

SNAPSHOT_MS = 5 * 60 * 1000


def product_numbers(commodities: DataFrame) -> DataFrame:
    """Product name -> product number; for repeated names the greatest number (as text)."""
    return (commodities.where(F.col("commodity_name").isNotNull())
            .groupBy("commodity_name").agg(F.max("commodity_no").alias("commodity_no")))


def order_item_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Product number for the product name of each app order event; a miss keeps null."""
    ev = app_events(spark, base, fields=("event", "items")).where(
        F.col("is_object") & (F.col("event") == "order"))
    names = product_numbers(read_table(spark, base, "commodity_dim"))
    joined = lookup(ev, names, ev.items == names.commodity_name, "left")
    return joined.select("kafka_partition", "kafka_offset", "items", "commodity_no")


ORDER_ITEM_NUMBERS_SQL = f"""
WITH {APP_CTE},
n AS (SELECT commodity_name, max(commodity_no) AS commodity_no FROM commodity_dim
      WHERE commodity_name IS NOT NULL GROUP BY commodity_name)
SELECT a.kafka_partition, a.kafka_offset, a.items, n.commodity_no
FROM apps a LEFT JOIN n ON a.items = n.commodity_name
WHERE a.is_object AND a.event = 'order'
"""


def site_enriched_events(spark: SparkSession, base: str) -> DataFrame:
    """Site and city names for each app event with an integer site id; "" when unknown."""
    ev = app_events(spark, base, fields=("site_id",)).where(F.col("site_id").isNotNull())
    sites = read_table(spark, base, "site_dim").select("site_id", "site_name", "city_name")
    joined = lookup_with_defaults(ev, sites, "site_id", {"site_name": "", "city_name": ""})
    return joined.select("kafka_partition", "kafka_offset", "site_id", "site_name", "city_name")


SITE_ENRICHED_EVENTS_SQL = f"""
WITH {APP_CTE}
SELECT a.kafka_partition, a.kafka_offset, a.site_id,
       CASE WHEN s.site_id IS NULL THEN '' ELSE s.site_name END AS site_name,
       CASE WHEN s.site_id IS NULL THEN '' ELSE s.city_name END AS city_name
FROM apps a LEFT JOIN site_dim s ON a.site_id = s.site_id
WHERE a.site_id IS NOT NULL
"""


def add_json_fields(doc_text: Column, fields: dict[str, Column]) -> Column:
    """The JSON object ``doc_text`` with ``fields`` (name -> Column) added or overwritten.

    Other top-level keys keep their values, nested content included.
    """
    as_map = F.from_json(doc_text, "map<string,variant>")
    names = list(fields)
    kept = F.map_filter(as_map, lambda k, v: ~k.isin(names))
    added = F.create_map(*[x for name, col in fields.items() for x in (F.lit(name), col.cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


def site_enriched_documents(spark: SparkSession, base: str) -> DataFrame:
    """The app documents with site_name and city_name written into them."""
    ev = app_events(spark, base, fields=("site_id",), keep_value=True).where(F.col("site_id").isNotNull())
    sites = read_table(spark, base, "site_dim").select("site_id", "site_name", "city_name")
    joined = lookup_with_defaults(ev, sites, "site_id", {"site_name": "", "city_name": ""})
    doc = add_json_fields(F.col("value"), {"site_name": F.col("site_name"), "city_name": F.col("city_name")})
    return joined.select("kafka_partition", "kafka_offset", doc.alias("document"))


def city_orders_with_names(spark: SparkSession, base: str) -> DataFrame:
    """App order events with the city name of their five-minute snapshot (keeps kafka_ts).

    A message sees the snapshot taken at its arrival time rounded down to five
    minutes, which holds per city the latest version updated at or before
    then.  The version of each city and snapshot is found once, however many
    messages ask for it.
    """
    ev = app_events(spark, base, fields=("event", "city_id", "user_name", "items")).where(
        F.col("is_object") & (F.col("event") == "order") & F.col("city_id").isNotNull())
    snap_ms = F.unix_millis("kafka_ts")
    ev = (ev.withColumn("_snap", F.timestamp_millis(snap_ms - F.pmod(snap_ms, F.lit(SNAPSHOT_MS))))
            .withColumn("_city_key", F.col("city_id").cast("string")))
    cities = read_table(spark, base, "city_dim").withColumnRenamed("city_id", "_city_key")
    joined = ev.join(versions_at(ev, cities, "_city_key", "_snap", "updated_at"), ["_city_key", "_snap"], "left")
    return joined.select("kafka_partition", "kafka_offset", "city_id", "user_name", "items",
                         "version.city_name", "kafka_ts")


def city_orders_refreshing_lookup(spark: SparkSession, base: str) -> DataFrame:
    """City names for app order events from a city table reloaded every five minutes."""
    return city_orders_with_names(spark, base).drop("kafka_ts")


CITY_ORDERS_REFRESHING_LOOKUP_SQL = f"""
WITH {APP_CTE},
o AS (SELECT *, ts_ms - ts_ms % 300000 AS snap_ms FROM apps
      WHERE is_object AND event = 'order' AND city_id IS NOT NULL),
v AS (SELECT DISTINCT city_id, city_name, updated_at FROM city_dim)
SELECT o.kafka_partition, o.kafka_offset, o.city_id, o.user_name, o.items,
       (SELECT v.city_name FROM v WHERE v.city_id = CAST(o.city_id AS VARCHAR)
          AND epoch_ms(v.updated_at) <= o.snap_ms ORDER BY v.updated_at DESC LIMIT 1) AS city_name
FROM o
"""


def city_daily_orders(spark: SparkSession, base: str) -> DataFrame:
    """Daily app order events and distinct ordering names per city (refreshing lookup)."""
    rows = city_orders_with_names(spark, base).withColumn("day", local_date(F.col("kafka_ts")))
    return rows.groupBy("city_name", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_name").alias("buyers"))


CITY_DAILY_ORDERS_SQL = f"""
WITH {APP_CTE},
o AS (SELECT *, ts_ms - ts_ms % 300000 AS snap_ms FROM apps
      WHERE is_object AND event = 'order' AND city_id IS NOT NULL),
v AS (SELECT DISTINCT city_id, city_name, updated_at FROM city_dim),
r AS (
  SELECT o.*, (SELECT v.city_name FROM v WHERE v.city_id = CAST(o.city_id AS VARCHAR)
          AND epoch_ms(v.updated_at) <= o.snap_ms ORDER BY v.updated_at DESC LIMIT 1) AS city_name
  FROM o
)
SELECT city_name, {local_day('ts_ms')} AS day, count(*) AS orders, count(DISTINCT user_name) AS buyers
FROM r GROUP BY ALL
"""


SITE_RELOAD_SECONDS = 600


def site_enriched_stream(spark: SparkSession, base: str, run_dir: str | None = None,
                         reload_every_s: float = SITE_RELOAD_SECONDS) -> DataFrame:
    """Streaming site enrichment: the site table is loaded before the first batch
    and reloaded every ``reload_every_s`` seconds; each batch writes the
    enriched rows and documents (site_name and city_name written into the JSON).

    Returns the enriched rows, as ``site_enriched_events`` does in batch.
    """
    run = run_dir or new_run_dir(spark, "site_stream")
    sites = RefreshingDimension(
        lambda: read_table(spark, base, "site_dim").select("site_id", "site_name", "city_name"), reload_every_s)
    sites.current()
    events = distinct_messages_stream(parse_app_messages(read_table_stream(spark, base, "app_log"),
                                                         keep_value=True, fields=("site_id",)))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        used = batch.where(F.col("site_id").isNotNull())
        joined = lookup_with_defaults(used, sites.current(), "site_id", {"site_name": "", "city_name": ""})
        doc = add_json_fields(F.col("value"), {"site_name": F.col("site_name"), "city_name": F.col("city_name")})
        joined.select("kafka_partition", "kafka_offset", "site_id", "site_name", "city_name",
                      doc.alias("document")).write.mode("overwrite").parquet(batch_output_path(f"{run}/out", batch_id))

    run_until_caught_up(events.writeStream.foreachBatch(enrich).option("checkpointLocation", f"{run}/ckpt"))
    out = spark.read.schema("kafka_partition INT, kafka_offset BIGINT, site_id INT, site_name STRING, "
                            "city_name STRING, document STRING").parquet(f"{run}/out")
    return out.select("kafka_partition", "kafka_offset", "site_id", "site_name", "city_name")
