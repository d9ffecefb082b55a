"""Site and city names for app events from a site table that changes and is reloaded every ten minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.functions import jsonfields as J
from riverbed.operators.asof import versions_at
from riverbed.operators.lookup import sized_for_broadcast
from riverbed.plans.app_lookups import add_json_fields
from riverbed.plans.sql_common import APP_CTE
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table, read_table_stream
from riverbed.streaming.deliveries import first_deliveries
from riverbed.streaming.runs import read_output, run_until_caught_up
from riverbed.streaming.sinks import batch_output_path

RELOAD_MS = 10 * 60 * 1000
ENRICHED = ("kafka_partition INT, kafka_offset BIGINT, site_id BIGINT, reload_ts TIMESTAMP, site_name STRING, "
            "city_name STRING, document STRING")


def with_site_names(messages: DataFrame, history: DataFrame, reload_ms: int = RELOAD_MS) -> DataFrame:
    """App messages that name a site, with the names that the last reload before them showed.

    ``history`` holds the versions of each site.  A closed or unknown site gives
    empty names.  ``document`` is the message with both names written in.
    """
    doc = J.parse_tolerant(F.col("value"))
    site = F.when(J.is_object(doc), J.integer_field(doc, "site_id"))
    arrived = F.unix_millis("kafka_ts")
    used = messages.select("kafka_partition", "kafka_offset", "value", site.alias("site_id"), F.timestamp_millis(
        arrived - F.pmod(arrived, F.lit(reload_ms))).alias("reload_ts")).where(F.col("site_id").isNotNull())
    # one row for each site and reload that a message asks for
    shown = versions_at(used, history, "site_id", "reload_ts", "updated_at").where(~F.col("version.closed"))
    joined = used.join(sized_for_broadcast(shown), ["site_id", "reload_ts"], "left")
    names = {name: F.when(F.col("version").isNull(), "").otherwise(F.col(f"version.{name}"))
             for name in ("site_name", "city_name")}
    return joined.select("kafka_partition", "kafka_offset", "site_id", "reload_ts",
                         *[column.alias(name) for name, column in names.items()],
                         add_json_fields(F.col("value"), names).alias("document"))


def site_lookup_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Add site and city names to each app event and record which reload of the site table it saw.

    The whole site table is read before the first batch and anew for every
    batch; an event sees it as it was at the last full ten minutes, so a later
    change never reaches back.  The enriched documents are under ``<run>/out``.
    """
    run = run_dir or new_run_dir(spark, "site_refresh")
    read_table(spark, base, "site_history").limit(1).count()  # fail before the first batch if it cannot be read

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            with_site_names(batch, read_table(spark, base, "site_history")).write.mode("overwrite").parquet(
                batch_output_path(f"{run}/out", batch_id))
        finally:
            batch.unpersist()

    messages = first_deliveries(read_table_stream(spark, base, "app_log"))
    run_until_caught_up(messages.writeStream.foreachBatch(enrich).option("checkpointLocation", f"{run}/ckpt"))
    return read_output(spark, f"{run}/out", ENRICHED).drop("document", "batch_id")


SITE_LOOKUP_REFRESH_SQL = f"""
WITH {APP_CTE},
e AS (
  SELECT kafka_partition, kafka_offset, make_timestamptz((ts_ms - ts_ms % 600000) * 1000) AS reload_ts,
         CASE WHEN json_type(value, '$.site_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.site_id') AS BIGINT) END AS site_id
  FROM apps WHERE is_object
)
SELECT e.kafka_partition, e.kafka_offset, e.site_id, e.reload_ts,
       CASE WHEN h.site_id IS NULL OR h.closed THEN '' ELSE h.site_name END AS site_name,
       CASE WHEN h.site_id IS NULL OR h.closed THEN '' ELSE h.city_name END AS city_name
FROM e ASOF LEFT JOIN site_history h ON e.site_id = h.site_id AND e.reload_ts >= h.updated_at
WHERE e.site_id IS NOT NULL
"""
