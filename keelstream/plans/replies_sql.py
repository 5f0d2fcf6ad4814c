"""DuckDB reference queries for the reply plans."""

from keelstream.plans.shared_sql import DEVICES, INSTALLS, NOW

_INTEGER_PATTERN = "'-?[0-9]{1,18}'"


def _classify_integer_reply_sql(
    index: int, previous_class_col: str, zero_class: str
) -> str:
    return f"""CASE WHEN {previous_class_col} IS NULL OR {previous_class_col} = 'failed' THEN NULL
        WHEN NOT coalesce(regexp_full_match(reply[{index}], {_INTEGER_PATTERN}), false) THEN 'failed'
        WHEN reply[{index}]::BIGINT = 1 THEN 'succeeded'
        WHEN reply[{index}]::BIGINT = 0 THEN '{zero_class}' ELSE 'other' END"""


_ATTEMPTS = rf"""
SELECT DISTINCT *, date_trunc('minute', timezone('UTC', started_at)) AS minute_start,
       CASE WHEN reply IS NULL THEN NULL WHEN reply[1] IS NULL THEN 'failed'
            WHEN regexp_full_match(reply[1], '[\x00-\x20]*OK[\x00-\x20]*') THEN 'succeeded'
            WHEN regexp_full_match(reply[1], '[\x00-\x20]*NOT_CALLED[\x00-\x20]*') THEN 'not_call'
            ELSE 'other' END AS reserve_class,
       {_classify_integer_reply_sql(2, "reserve_class", "dup")} AS insert_class,
       {_classify_integer_reply_sql(3, "insert_class", "bigger_value_set")} AS ttl_class,
       coalesce(reply[1] IS NOT NULL AND regexp_full_match(reply[2], {_INTEGER_PATTERN})
                AND regexp_full_match(reply[3], {_INTEGER_PATTERN}), false) AS ok
FROM store_replies
"""

STORE_DELIVERY_JOB = f"""
WITH calls AS (
    SELECT store_key, app_id, apps, postback_id % 1000 <> 0 AS answered,
           1 + (postback_id % 10 = 0)::INT + (postback_id % 100 = 0)::INT AS tries
    FROM ({INSTALLS})
    LEFT JOIN (FROM ({DEVICES}) WHERE expires_at IS NULL OR expires_at > {NOW}) USING (store_key)
    WHERE installed_at >= TIMESTAMP '2024-01-01' AND installed_at < {NOW}
)
SELECT store_key, count(*) AS calls, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (NOT answered) AS failed,
       bool_or(answered AND apps IS NULL)::BIGINT AS created,
       count(DISTINCT app_id) FILTER (answered AND list_contains(apps, app_id) IS NOT TRUE)
           AS added,
       count(*) FILTER (answered) - added AS repeated
FROM calls GROUP BY store_key
"""

REPLY_CLASSES = f"""
SELECT call_id, attempt, reserve_class, insert_class, ttl_class, ok FROM ({_ATTEMPTS})
"""

REPLY_METRICS_STREAM = f"""
SELECT minute_start, metric, count(*) AS total FROM (
    SELECT minute_start, unnest([
        'result_array.' || if(reply IS NULL, 'failed', 'succeeded'),
        'bf_reserve.' || reserve_class, 'bf_insert.' || insert_class, 'ttl.' || ttl_class
    ]) AS metric
    FROM ({_ATTEMPTS})
) WHERE metric IS NOT NULL GROUP BY ALL
"""

DELIVERY_REPORT = f"""
SELECT count(*) AS calls, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed,
       coalesce(sum(tries), 0)::BIGINT AS attempts,
       count(*) FILTER (ok AND NOT at_once) AS recovered
FROM (
    SELECT count(*) AS tries, bool_or(ok) AS ok, first(ok ORDER BY attempt) AS at_once
    FROM ({_ATTEMPTS}) GROUP BY call_id
)
"""

FAILED_CALLS_REDRIVE = f"""
WITH failed AS (
    SELECT *, CASE WHEN ttl_seconds > 0 THEN date_trunc('second', timezone('UTC', started_at))
                   + to_seconds(ttl_seconds) END AS expiry
    FROM ({_ATTEMPTS}) WINDOW own AS (PARTITION BY call_id)
    QUALIFY NOT bool_or(ok) OVER own AND attempt = min(attempt) OVER own
)
SELECT store_key, count(*) AS calls,
       count(DISTINCT app_id) FILTER (NOT coalesce(list_contains(apps, app_id), false))
           AS added_apps,
       max(greatest(expiry, expires_at)) AS expires_at
FROM failed LEFT JOIN ({DEVICES}) USING (store_key) GROUP BY store_key
"""

# Exact sorted durations for validating the plan's approximate quantiles.
SORTED_DURATIONS = f"""
SELECT minute_start, list(duration_ms ORDER BY duration_ms) AS durations
FROM ({_ATTEMPTS}) WHERE duration_ms IS NOT NULL GROUP BY ALL
"""

STORE_OUTAGES = f"""
WITH down AS (
    SELECT minute_start, count(*) AS attempts, count(*) - count(reply) AS unanswered
    FROM ({_ATTEMPTS}) GROUP BY ALL HAVING 2 * unanswered >= attempts
),
onsets AS (
    SELECT minute_start AS started_at FROM down
    WHERE minute_start - INTERVAL 1 MINUTE NOT IN (SELECT minute_start FROM down)
)
SELECT started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
       sum(attempts)::BIGINT AS attempts, sum(unanswered)::BIGINT AS unanswered
FROM down ASOF JOIN onsets ON minute_start >= started_at GROUP BY started_at
"""
