"""DuckDB reference queries for the expected output of the log audit plans."""

from keelstream.plans.shared_sql import DECODED_VALUE, DEDUPLICATED_RECORDS

BATCH_OFFSET_RANGES = """
SELECT batch_no, topic, partition, min("offset") AS from_offset, max("offset") AS to_offset,
       max("offset") + 1 AS next_offset, count(*) AS row_count
FROM topic_records GROUP BY ALL
"""

MISSING_PARTITIONS = f"""
WITH ranges AS ({BATCH_OFFSET_RANGES})
SELECT * FROM (
    SELECT batch.batch_no, topic, partition, arg_max(next_offset, earlier.batch_no) AS saved_offset
    FROM (SELECT DISTINCT batch_no, topic FROM ranges) batch JOIN ranges earlier USING (topic)
    WHERE earlier.batch_no < batch.batch_no GROUP BY ALL
) ANTI JOIN ranges USING (batch_no, topic, partition)
"""

OFFSET_GAPS_AND_OVERLAPS = f"""
SELECT batch_no, topic, partition,
       lag(next_offset) OVER (PARTITION BY topic, partition ORDER BY batch_no) AS saved_offset,
       from_offset, CASE WHEN from_offset > saved_offset THEN 'gap' ELSE 'overlap' END AS kind,
       abs(from_offset - saved_offset) AS size
FROM ({BATCH_OFFSET_RANGES}) QUALIFY from_offset <> saved_offset
"""

OFFSET_HOLES = f"""
SELECT topic, partition, lag("offset") OVER in_order + 1 AS first_missing,
       "offset" - 1 AS last_missing, "offset" - first_missing AS missing,
       batch_no = lag(batch_no) OVER in_order AS inside_batch
FROM ({DEDUPLICATED_RECORDS})
WINDOW in_order AS (PARTITION BY topic, partition ORDER BY "offset")
QUALIFY missing > 0
"""

REDELIVERED_RECORDS = """
SELECT topic, partition, "offset", count(*) AS deliveries, count(DISTINCT batch_no) AS batches,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM topic_records GROUP BY ALL HAVING count(*) > 1
"""

KEYS_ACROSS_PARTITIONS = f"""
SELECT topic, {DECODED_VALUE} AS key, count(*) AS partitions, sum(n)::BIGINT AS row_count,
       (sum(n) - max(n))::BIGINT AS stray_rows, hex(value) AS key_hex
FROM (SELECT topic, partition, key AS value, count(*) AS n FROM topic_records GROUP BY 1, 2, 3)
WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1
"""

EVENT_TIME_LATENESS = """
WITH timed AS (
    SELECT topic, epoch_us(timestamp) AS sent,
           dense_rank() OVER (PARTITION BY topic ORDER BY batch_no) AS turn
    FROM topic_records
),
marks AS (
    SELECT topic, later.turn, max(sent - ((sent % 1000) + 1000) % 1000) AS mark
    FROM (SELECT DISTINCT topic, turn FROM timed) later JOIN timed earlier USING (topic)
    WHERE earlier.turn <= later.turn - 2 GROUP BY ALL
)
SELECT topic, count(*) AS row_count, count(*) FILTER (behind >= 0) AS late_rows,
       count(*) FILTER (behind >= 60e6) AS over_1_minute,
       count(*) FILTER (behind >= 600e6) AS over_10_minutes,
       count(*) FILTER (behind >= 3600e6) AS over_1_hour,
       greatest(max(behind), 0) // 1000000 AS max_lateness_seconds
FROM (SELECT topic, mark - sent AS behind FROM timed LEFT JOIN marks USING (topic, turn))
GROUP BY topic
"""

DECODE_RECORDS = f"""
SELECT topic, partition, "offset", {DECODED_VALUE} AS value,
       CASE WHEN value IS NOT NULL THEN try(decode(value)) IS NOT NULL END AS valid_utf8
FROM topic_records
"""

TOPIC_THROUGHPUT_STREAM = """
SELECT topic, minute_start, sum(n)::BIGINT AS row_count,
       coalesce(sum(bytes), 0)::BIGINT AS value_bytes, count(*) AS partitions,
       first(partition ORDER BY n DESC, partition) AS busiest_partition, max(n) AS busiest_rows
FROM (
    SELECT topic, partition, date_trunc('minute', timezone('UTC', timestamp)) AS minute_start,
           count(*) AS n, sum(octet_length(value)) AS bytes
    FROM topic_records GROUP BY ALL
) GROUP BY ALL
"""
