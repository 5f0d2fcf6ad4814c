"""What the install-history plans return, in DuckDB's SQL."""

from keelstream.plans.shared_sql import (
    DEVICE_APPS,
    DEVICES,
    INSTALLS,
    NOW,
    install_events_sql,
)

_IS_LIVE = f"(expires_at IS NULL OR expires_at > {NOW})"
_JANUARY_INSTALLS = (
    f"SELECT * FROM ({INSTALLS}) WHERE strftime(installed_at, '%Y-%m') = '2024-01'"
)

INSTALL_HISTORY_JOB = f"""
SELECT store_key, count(DISTINCT app_id) AS app_count,
       coalesce(string_agg(DISTINCT app_id, ',' ORDER BY app_id), '') AS app_list,
       max(expires_at) AS expires_at
FROM (
    SELECT * FROM ({DEVICE_APPS}) WHERE {_IS_LIVE}
    UNION ALL
    SELECT store_key, app_id, expires_at FROM ({_JANUARY_INSTALLS})
) GROUP BY store_key
"""


def _store_after_week_sql(store_relation: str, end_date: str) -> str:
    return f"""
    SELECT * FROM {store_relation}
    QUALIFY coalesce(max(expires_at) OVER (PARTITION BY store_key) > DATE '{end_date}', true)
    UNION ALL
    SELECT store_key, app_id, expires_at FROM ({INSTALLS})
    WHERE installed_at >= DATE '{end_date}' - 7 AND installed_at < DATE '{end_date}'
    """


INSTALL_HISTORY_WEEKLY_RUNS = f"""
WITH week0 AS ({DEVICE_APPS}),
week1 AS ({_store_after_week_sql("week0", "2024-01-11")}),
week2 AS ({_store_after_week_sql("week1", "2024-01-18")}),
week3 AS ({_store_after_week_sql("week2", "2024-01-25")}),
week4 AS ({_store_after_week_sql("week3", "2024-02-01")})
SELECT store_key, count(DISTINCT app_id) AS app_count, max(expires_at) AS expires_at
FROM week4 GROUP BY ALL
"""

INSTALL_HISTORY_BACKFILL = f"""
SELECT store_key, app_count, if(ttl > 0, ttl, NULL) AS ttl_seconds,
       if(ttl > 0, latest, NULL) AS expires_at
FROM (
    SELECT store_key, count(DISTINCT app_id) AS app_count, max(expires_at) AS latest,
           date_diff('second', {NOW}, max(expires_at)) AS ttl
    FROM ({INSTALLS}) WHERE installed_at < {NOW} GROUP BY store_key
) WHERE ttl <> 0
"""

INSTALL_HISTORY_STREAM = f"""
SELECT store_key, count(DISTINCT app_id) AS app_count, max(expires_at) AS expires_at
FROM (
    {DEVICE_APPS}
    UNION ALL
    SELECT 'sp:1:' || dev_id, app_id, date_trunc('second', installed_at) + INTERVAL 365 DAYS
    FROM ({install_events_sql("topic_records")}) WHERE accepted
) WHERE {_IS_LIVE} GROUP BY ALL
"""

INSTALL_OUTCOMES = f"""
WITH calls AS (
    SELECT *, row_number() OVER (ORDER BY received_at, postback_id) AS turn FROM ({_JANUARY_INSTALLS})
),
stored AS (SELECT store_key, apps, expires_at AS stored_expiry FROM ({DEVICES}) WHERE {_IS_LIVE})
SELECT postback_id, store_key,
       if(apps IS NULL AND count(*) OVER earlier = 0, 'OK', 'NOT_CALLED') AS reserve,
       (turn = min(turn) OVER (PARTITION BY store_key, app_id)
        AND NOT coalesce(list_contains(apps, app_id), false))::BIGINT AS inserted,
       coalesce(greatest(stored_expiry, max(expires_at) OVER earlier) < expires_at, true)::BIGINT
           AS expiry_set
FROM calls LEFT JOIN stored USING (store_key)
WINDOW earlier AS (
    PARTITION BY store_key ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

INSTALL_OUTCOME_TALLIES = f"""
UNPIVOT (
    SELECT count(*) AS "tx.attempt",
           count(*) FILTER (reserve = 'OK') AS "bf_reserve.succeeded",
           count(*) FILTER (reserve <> 'OK') AS "bf_reserve.not_call",
           count(*) FILTER (inserted = 1) AS "bf_insert.succeeded",
           count(*) FILTER (inserted = 0) AS "bf_insert.dup",
           count(*) FILTER (expiry_set = 1) AS "ttl.succeeded",
           count(*) FILTER (expiry_set = 0) AS "ttl.bigger_value_set"
    FROM ({INSTALL_OUTCOMES})
) ON COLUMNS(*) INTO NAME metric VALUE total
"""

FIRST_INSTALLS_STREAM = f"""
SELECT store_key, app_id FROM ({INSTALLS}) EXCEPT SELECT store_key, app_id FROM ({DEVICE_APPS})
"""

EXPIRY_SWEEP = f"""
SELECT store_key,
       CASE WHEN expires_at IS NULL THEN 'persistent' WHEN expires_at <= {NOW} THEN 'evicted'
            ELSE 'live' END AS state,
       if(state = 'live', date_sub('second', {NOW}, expires_at), NULL) AS ttl_seconds,
       len(list_distinct(apps)) AS app_count
FROM ({DEVICES})
"""

EXPIRY_FORECAST = f"""
SELECT expires_at::DATE AS day, count(*) AS key_count,
       sum(len(list_distinct(apps)))::BIGINT AS app_total,
       max(len(list_distinct(apps))) AS largest_key
FROM ({DEVICES}) WHERE expires_at > {NOW} GROUP BY ALL
"""

KEY_LIFETIMES = f"""
WITH births AS (
    SELECT *, coalesce(installed_at >= lag(expires_at) OVER (
        PARTITION BY store_key ORDER BY installed_at), true) AS born
    FROM (SELECT DISTINCT * FROM ({INSTALLS}))
),
lives AS (
    SELECT *, count(*) FILTER (born) OVER (PARTITION BY store_key ORDER BY installed_at) AS life_no
    FROM births
)
SELECT store_key, life_no, min(installed_at) AS started_at, max(expires_at) AS expires_at,
       count(*) AS postbacks, count(DISTINCT app_id) AS app_count
FROM lives GROUP BY ALL
"""

HISTORY_RECONCILE = f"""
SELECT store_key, bool_and(apps IS NULL) AS key_missing,
       count(DISTINCT app_id) FILTER (NOT coalesce(list_contains(apps, app_id), false))
           AS missing_apps,
       max(due.expires_at) AS due_expiry,
       coalesce(max(stored.expires_at) < max(due.expires_at), true) AS expiry_wrong
FROM ({INSTALLS}) due LEFT JOIN ({DEVICES}) stored USING (store_key)
WHERE received_at < TIMESTAMP '2024-01-10' AND due.expires_at > TIMESTAMP '2024-01-10'
GROUP BY store_key HAVING missing_apps > 0 OR expiry_wrong
"""

HISTORY_REPAIR = f"""
SELECT store_key, count(DISTINCT app_id) AS app_count, max(expires_at) AS expires_at
FROM (
    {DEVICE_APPS}
    UNION ALL
    SELECT store_key, app_id, expires_at FROM ({INSTALLS})
    WHERE received_at < TIMESTAMP '2024-01-10' AND expires_at > TIMESTAMP '2024-01-10'
) SEMI JOIN ({HISTORY_RECONCILE}) USING (store_key) GROUP BY store_key
"""
