"""DuckDB reference queries for the expected output of the ingest plans."""

from keelstream.plans.shared_sql import DECODED_VALUE, strict_consumer_ctes

_ARCHIVER_CTES = strict_consumer_ctes(
    "VALUES ('archiver', 'statuses'), ('archiver', 'installs')"
)
_HISTORY_CTES = strict_consumer_ctes("VALUES ('history', 'installs')")
_BILLING_AND_MONITOR_CTES = strict_consumer_ctes(
    """VALUES ('billing', 'installs'), ('billing', 'impressions'),
              ('monitor', 'heartbeats'), ('monitor', 'installs')"""
)

ARCHIVE_TOPICS_JOB = (
    f"WITH {_ARCHIVER_CTES} SELECT topic, {DECODED_VALUE} AS value FROM written"
)

# Each restart also skips the rows below the offsets committed so far. Batch 4 is assumed to have no
# overlap, since those rows would have been written before the crash.
ARCHIVE_RESTART = f"""
WITH not_skipped AS (
    SELECT * FROM topic_records later WHERE NOT EXISTS (
        SELECT 1 FROM topic_records earlier
        WHERE earlier.topic = later.topic AND earlier.partition = later.partition
          AND earlier."offset" >= later."offset"
          AND earlier.batch_no
              < CASE WHEN later.batch_no >= 9 THEN 9 WHEN later.batch_no >= 4 THEN 4 END
    )
)
SELECT * FROM (
    WITH topic_records AS (SELECT * FROM not_skipped), {_ARCHIVER_CTES}
    SELECT topic, partition, "offset", octet_length(value) AS value_bytes FROM written
)
"""

FAIL_STOP_STREAM = f"""
WITH {_BILLING_AND_MONITOR_CTES}
SELECT group_id, topic, partition, arg_max(next_offset, saved_by) AS next_offset, broken_batch
FROM saves LEFT JOIN stops USING (group_id)
WHERE broken_batch IS NULL OR saved_by < broken_batch
GROUP BY ALL
"""

COLD_START_STREAM = """
WITH latest AS (
    SELECT topic, partition, max("offset") AS highest
    FROM topic_records WHERE batch_no < 6 GROUP BY ALL
)
SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM topic_records LEFT JOIN latest USING (topic, partition)
WHERE topic IN ('statuses', 'installs') AND (highest IS NULL OR "offset" > highest)
GROUP BY ALL
"""

TOLERANT_INGEST_STREAM = """
WITH ends AS (
    SELECT topic, partition, batch_no, max("offset") + 1 AS reached FROM topic_records GROUP BY ALL
),
positions AS (
    SELECT topic, partition, later.batch_no, max(earlier.reached) AS saved_offset
    FROM ends later JOIN ends earlier USING (topic, partition)
    WHERE earlier.batch_no < later.batch_no GROUP BY ALL
),
classified AS (
    SELECT DISTINCT batch_no, topic, partition, "offset", saved_offset
    FROM topic_records LEFT JOIN positions USING (topic, partition, batch_no)
),
batches AS (
    SELECT topic, partition, batch_no, saved_offset, max("offset") + 1 AS next_offset,
           count(*) AS delivered, count(*) FILTER ("offset" < saved_offset) AS dropped,
           min("offset") FILTER ("offset" >= saved_offset) AS lowest_taken
    FROM classified GROUP BY ALL
)
SELECT topic, partition, max(next_offset) AS next_offset,
       sum(delivered - dropped)::BIGINT AS taken, sum(dropped)::BIGINT AS dropped,
       count(*) FILTER (lowest_taken > saved_offset) AS gaps
FROM batches GROUP BY ALL
"""

CUSTOM_BATCH_SINK_STREAM = f"""
WITH {_HISTORY_CTES}
SELECT batch_no, count(*) AS row_count, count(*) - count(value) AS null_values,
       coalesce(sum(length({DECODED_VALUE})), 0)::BIGINT AS characters
FROM written GROUP BY batch_no
"""
