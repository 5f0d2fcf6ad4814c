"""DuckDB reference queries that define the expected results of the archive plans."""

from keelstream.plans.shared_sql import DECODED_VALUE, DEDUPLICATED_RECORDS

ARCHIVE_BY_DAY_STREAM = f"""
SELECT topic, timezone('UTC', timestamp)::DATE AS day, count(*) AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM ({DEDUPLICATED_RECORDS}) GROUP BY ALL
"""

ARCHIVE_OBJECT_STORAGE = f"""
SELECT stage, topic, count(*) AS row_count, count(*) - count(value) AS null_values,
       coalesce(sum(length({DECODED_VALUE})), 0)::BIGINT AS characters
FROM (SELECT DISTINCT * FROM topic_records), (VALUES ('crashed'), ('final')) stages (stage)
WHERE stage = 'final' OR batch_no < 7 GROUP BY stage, topic
"""

# Expected record count (e) and archived row count (a) per topic and decoded value.
_RECONCILIATION_COUNTS = f"""
SELECT topic, value, sum(e) AS e, sum(a) AS a FROM (
    SELECT topic, {DECODED_VALUE} AS value, 1 AS e, 0 AS a
    FROM ({DEDUPLICATED_RECORDS}) JOIN saved_offsets USING (topic, partition)
    WHERE group_id = 'archiver' AND "offset" < next_offset
    UNION ALL
    SELECT topic, value, 0, 1 FROM archived_records
) GROUP BY ALL
"""

ARCHIVE_RECONCILE = f"""
SELECT topic, sum(e)::BIGINT AS expected, sum(a)::BIGINT AS archived,
       sum(if(e > a, e - a, 0))::BIGINT AS lost,
       sum(if(a > e AND e > 0, a - e, 0))::BIGINT AS doubled,
       sum(if(e = 0, a, 0))::BIGINT AS unmatched
FROM ({_RECONCILIATION_COUNTS}) GROUP BY ALL
"""

ARCHIVE_COMPACTION = (
    "SELECT topic, value, count(*) AS copies FROM archived_records GROUP BY ALL"
)

ARCHIVE_REPAIR = f"""
SELECT topic, value, greatest(e, a)::BIGINT AS copies, if(e > a, e - a, 0)::BIGINT AS restored,
       if(a > e AND e > 0, a - e, 0)::BIGINT AS excess
FROM ({_RECONCILIATION_COUNTS})
"""
