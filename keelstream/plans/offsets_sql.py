"""DuckDB reference queries for the offset plans."""

from keelstream.plans.shared_sql import (
    LOG_BOUNDS,
    DEDUPLICATED_RECORDS,
    SUBSCRIPTIONS,
    strict_consumer_ctes,
)

_OFFSET_WRITES = "SELECT * FROM offset_commits WHERE partition IS NOT NULL AND next_offset IS NOT NULL"

_WRITES_AND_RESETS_CTES = f"""
writes AS (
    SELECT commit_id, group_id, topic, partition, next_offset FROM ({_OFFSET_WRITES})
    UNION ALL
    SELECT -9223372036854775807, group_id, topic, partition, next_offset FROM saved_offsets
),
resets AS (
    SELECT commit_id AS reset_id, group_id AS reset_group, topic AS reset_topic
    FROM offset_commits WHERE partition IS NULL OR next_offset IS NULL
)
"""

VERIFY_AND_STORE_ALL_GROUPS = f"""
WITH {strict_consumer_ctes(SUBSCRIPTIONS)}
SELECT group_id,
       (SELECT count(DISTINCT batch_no) FROM ranges WHERE ranges.group_id = g.group_id
        AND (broken_batch IS NULL OR batch_no < broken_batch)) AS good_batches,
       broken_batch,
       (SELECT count(*) - count(from_offset) FROM faults
        WHERE faults.group_id = g.group_id AND batch_no = broken_batch) AS absent_partitions,
       (SELECT count(from_offset) FROM faults
        WHERE faults.group_id = g.group_id AND batch_no = broken_batch) AS misplaced_partitions
FROM consumer_groups g LEFT JOIN stops USING (group_id)
"""

CAPPED_TRIGGER_PLAN = f"""
WITH behind AS (
    SELECT *, log_end - next_offset AS backlog, greatest(max_offsets_per_trigger, 1) AS cap
    FROM saved_offsets JOIN ({SUBSCRIPTIONS}) USING (group_id, topic)
    JOIN ({LOG_BOUNDS}) USING (topic, partition) JOIN consumer_groups USING (group_id)
    WHERE log_end > next_offset
)
SELECT group_id, topic, partition, backlog, next_offset AS from_offset,
       next_offset + least(backlog, greatest(
           1, cap::HUGEINT * backlog // sum(backlog) OVER (PARTITION BY group_id)
       ))::BIGINT AS until_offset
FROM behind
"""

OFFSET_STORE_APPLY = f"""
WITH {_WRITES_AND_RESETS_CTES}
SELECT group_id, topic, partition, arg_max(next_offset, commit_id) AS next_offset
FROM writes WHERE NOT EXISTS (
    SELECT 1 FROM resets WHERE reset_group = group_id AND reset_topic = topic
    AND reset_id > commit_id
) GROUP BY ALL
"""

OFFSET_STORE_RESET = f"""
SELECT group_id, topic, count(*) AS partitions_before, count(subscribed) AS partitions_after
FROM saved_offsets
LEFT JOIN (SELECT *, true AS subscribed FROM ({SUBSCRIPTIONS})) USING (group_id, topic)
GROUP BY ALL
"""

OFFSET_NODES_IMPORT = """
WITH texts AS (
    SELECT string_split(node_path, '/') AS path, try(decode(node_data)) AS data FROM offset_nodes
    WHERE regexp_full_match(node_path, '/consumers/[^/]+/offsets/[^/]+/[^/]+')
),
nodes AS (
    SELECT path[3] AS group_id, path[5] AS topic,
           if(regexp_full_match(path[6], '[+-]?[0-9]+'), try_cast(path[6] AS INT), NULL)
               AS partition,
           if(regexp_full_match(data, '[+-]?[0-9]+'), try_cast(data AS BIGINT), NULL) AS number
    FROM texts
)
SELECT group_id, topic, partition, max(number) AS next_offset FROM nodes
ANTI JOIN (FROM nodes WHERE partition IS NULL OR number IS NULL) USING (group_id, topic)
GROUP BY ALL
"""

OFFSET_NODES_EXPORT = f"""
SELECT concat_ws('/', '/consumers', group_id, 'offsets', topic, partition) AS node_path,
       next_offset::VARCHAR AS node_data
FROM ({OFFSET_STORE_APPLY})
WHERE regexp_full_match(group_id, '[^/]+') AND regexp_full_match(topic, '[^/]+')
"""

LOG_RETENTION_PLAN = f"""
WITH readers AS (
    SELECT * FROM ({SUBSCRIPTIONS}) WHERE group_id IN (
        SELECT group_id FROM saved_offsets JOIN ({SUBSCRIPTIONS}) USING (group_id, topic))
),
needs AS (
    SELECT topic, partition, log_start, log_end, count(group_id) AS readers,
           min(if(group_id IS NULL, log_end, least(greatest(next_offset, log_start), log_end)))
               AS keep_from
    FROM ({LOG_BOUNDS}) LEFT JOIN readers USING (topic)
    LEFT JOIN saved_offsets USING (group_id, topic, partition) GROUP BY ALL
)
SELECT topic, partition, readers, keep_from, keep_from - log_start AS expendable_offsets,
       log_end - keep_from AS needed_offsets
FROM needs
"""

STARTING_OFFSETS_DOCUMENTS = f"""
WITH topics AS (
    SELECT group_id, topic, count(*) AS partitions, to_json(topic)::VARCHAR || ':{{'
           || string_agg('"' || partition || '":' || next_offset, ',' ORDER BY partition)
           || '}}' AS member
    FROM saved_offsets JOIN ({SUBSCRIPTIONS}) USING (group_id, topic) GROUP BY group_id, topic
)
SELECT group_id,
       coalesce('{{' || string_agg(member, ',' ORDER BY topic) || '}}', 'latest')
           AS starting_offsets,
       count(topic) AS topic_count, coalesce(sum(partitions), 0)::BIGINT AS partition_count
FROM consumer_groups LEFT JOIN topics USING (group_id) GROUP BY group_id
"""

DATA_LOSS_CHECK = f"""
SELECT group_id, topic, partition, log_start, log_end,
       CASE WHEN log_start IS NULL THEN 'no_partition' WHEN next_offset < log_start THEN 'aged_out'
            WHEN next_offset > log_end THEN 'beyond_end' ELSE 'ok' END AS status,
       CASE status WHEN 'aged_out' THEN log_start - next_offset WHEN 'no_partition' THEN NULL
            ELSE 0 END AS lost_offsets
FROM saved_offsets LEFT JOIN ({LOG_BOUNDS}) USING (topic, partition)
"""

CONSUMER_LAG = f"""
WITH offset_lags AS (
    SELECT group_id, topic, sum(greatest(log_end - next_offset, 0))::BIGINT AS offset_lag
    FROM saved_offsets LEFT JOIN ({LOG_BOUNDS}) USING (topic, partition) GROUP BY ALL
),
pending AS (
    SELECT * FROM saved_offsets JOIN ({DEDUPLICATED_RECORDS}) USING (topic, partition)
    WHERE "offset" >= next_offset
)
SELECT group_id, topic, offset_lag, count("offset") AS pending_records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS pending_bytes,
       timezone('UTC', min(timestamp)) AS oldest_pending
FROM offset_lags LEFT JOIN pending USING (group_id, topic) GROUP BY ALL
"""

OFFSETS_SEEK_TO_TIME = """
SELECT group_id, topic, partition, next_offset AS old_offset,
       coalesce(min("offset") FILTER (timestamp >= TIMESTAMPTZ '2024-02-01 00:05:00+00'),
                max("offset") + 1, next_offset) AS new_offset
FROM saved_offsets LEFT JOIN topic_records USING (topic, partition)
GROUP BY group_id, topic, partition, next_offset
"""

COMMIT_REWINDS = f"""
WITH {_WRITES_AND_RESETS_CTES},
paired AS (
    SELECT *, lag(commit_id) OVER in_order AS previous_id,
           lag(next_offset) OVER in_order AS previous_offset
    FROM writes WINDOW in_order AS (PARTITION BY group_id, topic, partition ORDER BY commit_id)
)
SELECT commit_id, group_id, topic, partition, previous_offset, next_offset,
       previous_offset - next_offset AS rewound
FROM paired WHERE next_offset < previous_offset AND NOT EXISTS (
    SELECT 1 FROM resets WHERE reset_group = group_id AND reset_topic = topic
    AND reset_id BETWEEN previous_id AND commit_id
)
"""

STALLED_CONSUMERS_STREAM = f"""
SELECT *, last_commit_at >= reached_at + INTERVAL 180 SECONDS AS stalled FROM (
    SELECT group_id, topic, partition, max(next_offset) AS high_offset,
           timezone('UTC', first(committed_at ORDER BY next_offset DESC, committed_at))
               AS reached_at,
           timezone('UTC', max(committed_at)) AS last_commit_at
    FROM ({_OFFSET_WRITES}) GROUP BY ALL
)
"""

CONSUMER_CATCH_UP_FORECAST = f"""
WITH points AS (
    SELECT *, (epoch_us(committed_at) - min(epoch_us(committed_at)) OVER own)::HUGEINT AS x,
           next_offset::HUGEINT - min(next_offset) OVER own AS y
    FROM ({_OFFSET_WRITES}) WINDOW own AS (PARTITION BY group_id, topic, partition)
),
fits AS (
    SELECT group_id, topic, partition, count(*) AS puts, arg_max(next_offset, commit_id) AS reached,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE
           / (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE * 1e6 AS offsets_per_second
    FROM points GROUP BY ALL HAVING count(DISTINCT committed_at) > 1
)
SELECT group_id, topic, partition, puts, offsets_per_second,
       CASE WHEN log_end IS NOT NULL THEN greatest(log_end - reached, 0) END AS backlog,
       CASE WHEN offsets_per_second > 0 THEN backlog / offsets_per_second END AS catch_up_seconds
FROM fits LEFT JOIN ({LOG_BOUNDS}) USING (topic, partition)
"""
