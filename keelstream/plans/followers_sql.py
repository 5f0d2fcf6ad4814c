"""DuckDB reference queries for the expected output of the follower plans."""

from keelstream.plans.shared_sql import (
    DECODED_VALUE,
    DEDUPLICATED_RECORDS,
    json_object_sql,
    json_string_sql,
    strict_consumer_ctes,
)


def _json_type_sql(field: str) -> str:
    return f"coalesce(json_type(document, '$.user.{field}'), 'NULL')"


def _json_integer_sql(field: str) -> str:
    return f"""CASE WHEN {_json_type_sql(field)} IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.user.{field}' AS BIGINT) END"""


def _parsed_statuses_sql(relation: str, text_expr: str = DECODED_VALUE) -> str:
    return f"""
    WITH texts AS (SELECT *, {text_expr} AS text FROM {relation} WHERE topic = 'statuses'),
    documents AS (SELECT *, {json_object_sql("text")} AS document FROM texts)
    SELECT *, {_json_integer_sql("id")} AS id, {_json_integer_sql("followers_count")} AS followers_count,
           {json_string_sql("created_at")} AS created_at,
           CASE WHEN coalesce(text, '') = '' THEN 'empty'
                WHEN document IS NULL THEN 'malformed'
                WHEN {_json_type_sql("id")} = 'NULL' THEN 'no_id'
                WHEN id IS NULL THEN 'bad_id'
                WHEN {_json_type_sql("followers_count")} <> 'NULL' AND followers_count IS NULL
                THEN 'bad_count' END AS reason
    FROM documents
    """


def _valid_statuses_sql(relation: str, text_expr: str = DECODED_VALUE) -> str:
    return f"SELECT * FROM ({_parsed_statuses_sql(relation, text_expr)}) WHERE reason IS NULL"


_LATEST_FIRST = 'ORDER BY batch_no DESC, timestamp DESC, partition DESC, "offset" DESC'


def _upserted_table_sql(relation: str) -> str:
    return f"""
    WITH winners AS (
        SELECT id, followers_count AS follower_cnt, batch_no AS last_batch FROM ({_valid_statuses_sql(relation)})
        QUALIFY row_number() OVER (PARTITION BY id {_LATEST_FIRST}) = 1
    )
    SELECT * FROM winners
    UNION ALL
    SELECT id, follower_cnt, NULL FROM user_followers ANTI JOIN winners USING (id)
    """


FOLLOWER_UPSERT_JOB = f"""
WITH {strict_consumer_ctes("VALUES ('followers', 'statuses')")}
SELECT id, follower_cnt FROM ({_upserted_table_sql("written")})
"""

FOLLOWER_RESTART = f"""
WITH taken AS (
    SELECT topic_records.* FROM topic_records
    LEFT JOIN (FROM saved_offsets WHERE group_id = 'followers') USING (topic, partition)
    QUALIFY "offset" >= greatest("offset", next_offset, 1 + max("offset") OVER (
        PARTITION BY topic, partition ORDER BY batch_no
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)
SELECT * FROM ({_upserted_table_sql("taken")})
"""

FOLLOWER_DATABASE_UPSERT = (
    f"SELECT id, follower_cnt FROM ({_upserted_table_sql('topic_records')})"
)

FOLLOWER_DATABASE_REPAIR = f"""
WITH due AS (
    SELECT id, first(followers_count {_LATEST_FIRST}) AS due_count
    FROM ({_valid_statuses_sql("topic_records")}) GROUP BY id
)
SELECT due.id, if(stored.id IS NULL, 'insert', 'update') AS action,
       stored.follower_cnt AS old_count, due_count AS follower_cnt
FROM due LEFT JOIN user_followers stored ON stored.id = due.id
WHERE stored.id IS NULL OR stored.follower_cnt IS DISTINCT FROM due_count
"""

FOLLOWER_PAIRS = f"SELECT DISTINCT batch_no, id, followers_count FROM ({_valid_statuses_sql('topic_records')})"

FOLLOWER_REJECTS = f"""
SELECT partition, "offset", reason FROM ({_parsed_statuses_sql(f"({DEDUPLICATED_RECORDS})")}) WHERE reason IS NOT NULL
"""

FOLLOWER_CONFLICTS = f"""
SELECT batch_no, id, count(DISTINCT [followers_count]) AS variants,
       min(followers_count) AS min_count, max(followers_count) AS max_count,
       first(followers_count {_LATEST_FIRST}) AS latest_count
FROM ({_valid_statuses_sql("topic_records")}) GROUP BY batch_no, id HAVING variants > 1
"""

FOLLOWER_CHANGE_FEED_STREAM = f"""
WITH counts AS (
    SELECT batch_no, id, first(followers_count {_LATEST_FIRST}) AS new_count
    FROM ({_valid_statuses_sql("topic_records")}) GROUP BY batch_no, id
    UNION ALL
    SELECT NULL, id, follower_cnt FROM user_followers
)
SELECT batch_no, id, if(row_number() OVER in_order = 1, 'insert', 'update') AS change_type,
       lag(new_count) OVER in_order AS old_count, new_count
FROM counts WINDOW in_order AS (PARTITION BY id ORDER BY batch_no NULLS FIRST)
QUALIFY batch_no IS NOT NULL AND (change_type = 'insert' OR old_count IS DISTINCT FROM new_count)
"""

FOLLOWER_EVENT_TIME_STREAM = f"""
SELECT id, followers_count AS follower_cnt, timezone('UTC', timestamp) AS as_of
FROM ({_valid_statuses_sql("topic_records")})
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC, batch_no DESC) = 1
"""

FOLLOWER_BACKFILL_FROM_ARCHIVE = f"""
SELECT id, follower_cnt, false AS restored FROM user_followers
UNION ALL
SELECT id, followers_count, true
FROM ({_valid_statuses_sql("archived_records", "value")}) ANTI JOIN user_followers USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY created_at DESC NULLS LAST, followers_count DESC NULLS LAST) = 1
"""
