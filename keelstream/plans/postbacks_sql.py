"""DuckDB reference queries for the postback plans."""

from keelstream.plans.shared_sql import (
    INSTALLS,
    NOW,
    DEDUPLICATED_RECORDS,
    install_events_sql,
    zoned_timestamp_sql,
)

WAREHOUSE_INSTALL_SCAN = f"""
SELECT dev_id, advertiser_app_store_id,
       date_diff('second', timezone('UTC', timestamp), {NOW}) AS seconds_till_now
FROM install_postbacks
WHERE timestamp >= TIMESTAMPTZ '2024-01-05 00:00:00+00'
  AND timestamp < TIMESTAMPTZ '2024-01-20 00:00:00+00'
  AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
"""

INSTALL_EVENTS_PARSE = f"""
WITH events AS ({install_events_sql(f"({DEDUPLICATED_RECORDS})")})
SELECT partition, "offset", accepted, dev_id, app_id, installed_at,
       coalesce(alpha2, country) AS country, NULL AS rejected_text
FROM events LEFT JOIN country_codes ON upper(country) = alpha3 WHERE accepted
UNION ALL
SELECT partition, "offset", accepted, NULL, NULL, NULL, NULL, text FROM events WHERE NOT accepted
"""

POSTBACKS_TO_JSON = """
SELECT DISTINCT postback_id, '{' || concat_ws(
    ',',
    '"postback_id":' || postback_id,
    '"dev_id":' || to_json(dev_id),
    '"advertiser_app_store_id":' || to_json(advertiser_app_store_id),
    '"timestamp":' || floor(epoch_us(timestamp)::DECIMAL(38, 0) * 0.001),
    '"country":' || to_json(country)
) || '}' AS json
FROM install_postbacks
"""

PARSE_ZONED_TIMESTAMPS = rf"""
WITH texts AS (
    SELECT DISTINCT postback_id, device_time, regexp_extract(
        device_time,
        '^(\d{{4}}-\d\d-\d\d)(?:T(\d\d:\d\d:\d\d(?:\.\d{{1,9}})?)(Z|[+-]\d\d:?\d\d)?)?$',
        ['day', 'time', 'zone']) AS part
    FROM install_postbacks
),
completed AS (
    SELECT *, nullif(part.day, '') || 'T' || coalesce(nullif(part.time, ''), '00:00:00')
              || coalesce(nullif(part.zone, ''), 'Z') AS text
    FROM texts
)
SELECT postback_id, {zoned_timestamp_sql("text")} AS device_at,
       CASE WHEN device_time IS NULL THEN 'missing' WHEN device_at IS NULL THEN 'invalid'
            ELSE 'ok' END AS status
FROM completed
"""

PARSE_LOCAL_TIMESTAMPS = r"""
SELECT DISTINCT postback_id,
       CASE WHEN regexp_full_match(click_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}')
            THEN try_cast(click_time AS TIMESTAMP) END AS clicked_at,
       CASE WHEN click_time IS NULL THEN 'missing' WHEN clicked_at IS NULL THEN 'invalid'
            ELSE 'ok' END AS status
FROM install_postbacks
"""

COUNTRY_CODES_TO_ALPHA2 = """
SELECT DISTINCT postback_id, coalesce(alpha2, country) AS country_code,
       alpha2 IS NOT NULL AS matched
FROM install_postbacks LEFT JOIN country_codes ON upper(country) = alpha3
"""

INSTALL_STORE_CALLS = f"""
SELECT postback_id, store_key, app_id,
       date_diff('second', date_trunc('second', installed_at), {NOW}) AS seconds_till_now,
       31536000 - seconds_till_now AS ttl_seconds
FROM ({INSTALLS})
"""

POSTBACK_VALIDATION = """
SELECT timezone('UTC', received_at)::DATE AS received_day,
       CASE WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN strftime(timezone('UTC', timestamp), '%Y-%m') <> '2024-01' THEN 'out_of_range'
            WHEN dev_id IS NULL THEN 'no_device'
            WHEN advertiser_app_store_id IS NULL THEN 'no_app'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count, count(DISTINCT postback_id) AS postbacks
FROM install_postbacks GROUP BY ALL
"""

LATE_POSTBACKS = f"""
WITH classified AS (
    SELECT DISTINCT *, installed_at::DATE AS day, received_at >= day + INTERVAL 25 HOURS AS late
    FROM ({INSTALLS})
),
paired AS (SELECT *, bool_and(late) OVER (PARTITION BY store_key, app_id) AS lost FROM classified)
SELECT day, count(*) AS postbacks, count(*) FILTER (late) AS missed,
       count(DISTINCT (store_key, app_id)) FILTER (lost) AS lost_pairs,
       max(received_at) AS complete_at
FROM paired GROUP BY day HAVING missed > 0
"""

HOT_STORE_KEYS = f"""
SELECT store_key, count(*) AS calls FROM ({INSTALLS})
GROUP BY store_key QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

# Exact counts for validating the plan's estimates.
EXACT_APP_REACH = f"""
SELECT app_id, count(*) AS row_count, count(DISTINCT store_key) AS devices
FROM ({INSTALLS}) WHERE installed_at < {NOW} AND expires_at > {NOW} GROUP BY ALL
"""
