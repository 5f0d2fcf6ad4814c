"""DuckDB reference queries for the lookup plans, including ground truth for the Bloom filters."""

from keelstream.plans.shared_sql import DEVICE_APPS, DEVICES, INSTALLS, NOW

_LOOKUPS = """
SELECT DISTINCT lookup_id, 'sp:1:' || dev_id AS store_key, app_id,
       timezone('UTC', asked_at) AS asked_at
FROM history_lookups
"""

_LIVE_PAIRS = f"""
SELECT store_key, app_id FROM ({DEVICE_APPS}) WHERE expires_at IS NULL OR expires_at > {NOW}
"""

LOOKUP_STREAM = f"""
SELECT lookup_id,
       CASE WHEN store_key IS NULL OR app_id IS NULL THEN 'invalid'
            WHEN apps IS NULL THEN 'no_key' WHEN expires_at <= asked_at THEN 'expired'
            WHEN list_contains(apps, app_id) THEN 'hit' ELSE 'miss' END AS answer
FROM ({_LOOKUPS}) LEFT JOIN ({DEVICES}) USING (store_key)
"""

LOOKUP_AS_OF = f"""
SELECT lookup_id, count(DISTINCT known.app_id) AS known_apps, max(expires_at) AS expires_at,
       coalesce(max(expires_at) > asked_at AND bool_or(known.app_id = asked.app_id), false)
           AS installed
FROM ({_LOOKUPS}) asked LEFT JOIN ({INSTALLS}) known
  ON known.store_key = asked.store_key AND received_at <= asked_at
GROUP BY lookup_id, asked_at
"""

FILTER_CAPACITY_PLAN = """
SELECT (SELECT min(1::BIGINT << power) FROM range(40) powers (power)
        WHERE 1::BIGINT << power >= n) AS capacity,
       count(*) AS key_count, sum(n)::BIGINT AS app_total,
       sum(ceil(n * ln(100) / ln(2) ** 2))::BIGINT AS ideal_bits
FROM (SELECT len(list_distinct(apps)) AS n FROM device_history) GROUP BY capacity
"""

# Bloom filters can return false positives. The queries below compute exact membership.

EXACT_APP_COUNTS = f"""
SELECT store_key, count(DISTINCT app_id) AS app_count FROM ({INSTALLS}) GROUP BY ALL
"""


def _exact_membership_sql(pairs_sql: str) -> str:
    return f"""
    WITH held AS ({pairs_sql})
    SELECT lookup_id, store_key, app_id,
           app_id IS NOT NULL AND EXISTS (FROM held WHERE held.store_key = asked.store_key)
               AS probed,
           EXISTS (FROM held WHERE held.store_key = asked.store_key AND held.app_id = asked.app_id)
               AS member
    FROM ({_LOOKUPS}) asked
    """


EXACT_LIVE_MEMBERSHIP = _exact_membership_sql(_LIVE_PAIRS)

EXACT_GROWN_MEMBERSHIP = _exact_membership_sql(
    f"""SELECT store_key, app_id FROM ({DEVICE_APPS})
        UNION SELECT store_key, app_id FROM ({INSTALLS})"""
)

EXACT_PROBE_COUNTS = f"""
SELECT CASE WHEN len(list_distinct(apps)) < 5 THEN 'small'
            WHEN len(list_distinct(apps)) < 100 THEN 'medium' ELSE 'large' END AS size_class,
       count(*) FILTER (list_contains(apps, app_id)) AS members,
       count(*) FILTER (NOT list_contains(apps, app_id)) AS non_members
FROM (SELECT DISTINCT store_key, app_id FROM ({_LOOKUPS}) WHERE app_id IS NOT NULL)
JOIN device_history USING (store_key) GROUP BY ALL
"""

EXACT_SUPPRESSION = f"""
WITH requested AS (
    SELECT app_id FROM ({_LOOKUPS}) WHERE app_id IS NOT NULL
    GROUP BY app_id ORDER BY count(*) DESC, app_id LIMIT 10
)
SELECT app_id, store_key, list_contains(apps, app_id) AS member FROM (
    SELECT unnest((SELECT list(app_id) FROM requested)) AS app_id, store_key, apps
    FROM ({DEVICES}) WHERE expires_at IS NULL OR expires_at > {NOW}
)
"""
