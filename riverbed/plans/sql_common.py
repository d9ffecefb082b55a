"""Shared DuckDB SQL fragments for the expected-result SQL of the jobs.

The expected-result SQL states each job's result independently of the Spark code
and is used by the tests.  Tables are views named after the warehouse tables.
"""

# Distinct messages of the order topic and their ten quoted fields.
ORDERS_CTE = """
order_msg AS (
  SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM order_feed
),
order_split AS (
  SELECT *, string_split(substr(value, 2, length(value) - 2), '","') AS f
  FROM order_msg
  WHERE value IS NOT NULL AND length(value) >= 2
    AND starts_with(value, '"') AND ends_with(value, '"')
),
orders AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, epoch_ms(kafka_ts) AS ts_ms,
         f[1] AS id, f[2] AS commodity_id, f[3] AS order_num, f[4] AS usercode,
         f[5] AS status, f[6] AS amount, f[7] AS phone_num, f[8] AS create_time,
         f[9] AS addr, f[10] AS order_flag
  FROM order_split WHERE len(f) = 10
),
priced AS (
  SELECT *, CAST(amount AS DOUBLE) AS amount_d, CAST(amount AS DECIMAL(30,10)) AS amount_m
  FROM orders WHERE regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?')
)"""

# Distinct messages of the app topic, parsed as JSON.
APP_CTE = """
app_msg AS (
  SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM app_log
),
app_json AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN CAST(value AS JSON) END AS doc
  FROM app_msg
),
apps AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, epoch_ms(kafka_ts) AS ts_ms, value,
         doc IS NOT NULL AS is_object,
         CASE WHEN json_type(doc, '$.appKey') = 'VARCHAR' THEN json_extract_string(doc, '$.appKey') END AS app_key,
         CASE WHEN json_type(doc, '$.uid') = 'VARCHAR' THEN json_extract_string(doc, '$.uid') END AS uid,
         CASE WHEN json_type(doc, '$.event') = 'VARCHAR' THEN json_extract_string(doc, '$.event') END AS event,
         CASE WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.ts') AS BIGINT) END AS event_ms,
         CASE WHEN json_type(doc, '$.site_id') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract(doc, '$.site_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(doc, '$.site_id') AS INTEGER) END AS site_id,
         CASE WHEN json_type(doc, '$.member') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.member') AS BOOLEAN) END AS member,
         CASE WHEN json_type(doc, '$.city_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.city_id') AS BIGINT) END AS city_id,
         CASE WHEN json_type(doc, '$.user_name') = 'VARCHAR' THEN json_extract_string(doc, '$.user_name') END AS user_name,
         CASE WHEN json_type(doc, '$.items') = 'VARCHAR' THEN json_extract_string(doc, '$.items') END AS items
  FROM app_json
)"""

# UTC+8 calendar day of an epoch-millisecond column.
LOCAL_DAY_MS = "CAST(make_timestamp(({ms} + 28800000) * 1000) AS DATE)"


def ts_from_ms(expr: str) -> str:
    """A naive UTC timestamp from epoch milliseconds."""
    return f"make_timestamp(({expr}) * 1000)"


def local_day(ms: str) -> str:
    return LOCAL_DAY_MS.format(ms=ms)
