"""DuckDB SQL fragments shared by the plans' reference queries.

The queries are test oracles. They define each plan's expected output, favor readability over
scalability, and return all timestamps in UTC.
"""

NOW = "TIMESTAMP '2024-02-01'"

# Matches hex-encoded bytes: one UTF-8 sequence, its longest valid prefix, or else a single byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}?{_UTF8_CONTINUATION_BYTE}?|.."
)
DECODED_VALUE = f"""coalesce(try(decode(value)), array_to_string(list_transform(
    regexp_extract_all(hex(value), '{_UTF8_SEQUENCE}'),
    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))"""

DEDUPLICATED_RECORDS = """
SELECT * FROM topic_records
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY batch_no) = 1
"""

LOG_BOUNDS = """
SELECT topic, partition, min("offset") AS log_start, max("offset") + 1 AS log_end
FROM topic_records GROUP BY ALL
"""

SUBSCRIPTIONS = """
SELECT DISTINCT group_id, unnest(string_split(topics, ',')) AS topic FROM consumer_groups
"""

INSTALLS = """
SELECT postback_id, 'sp:1:' || dev_id AS store_key, advertiser_app_store_id AS app_id,
       timezone('UTC', timestamp) AS installed_at, timezone('UTC', received_at) AS received_at,
       date_trunc('second', installed_at) + INTERVAL 365 DAYS AS expires_at
FROM install_postbacks
WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND timestamp IS NOT NULL
"""

DEVICES = "SELECT store_key, apps, timezone('UTC', expires_at) AS expires_at FROM device_history"

# One row per stored app, plus one with a null app so that every key appears.
DEVICE_APPS = f"""
SELECT store_key, unnest(list_append(apps, NULL)) AS app_id, expires_at FROM ({DEVICES})
"""


def json_object_sql(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a single JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def json_string_sql(field_name: str) -> str:
    """Build SQL that extracts a field from the ``document`` column, or null if not a string."""
    path = f"'$.{field_name}'"
    return f"CASE WHEN json_type(document, {path}) = 'VARCHAR' THEN document ->> {path} END"


def zoned_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a zoned timestamp to UTC, truncated to ms, or null if invalid."""
    zone_pattern = r"(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))"
    return rf"""CASE WHEN regexp_full_match({expr}, '.*T([01]\d|2[0-3])[\d:.]*{zone_pattern}')
        THEN date_trunc('millisecond', timezone('UTC', try_cast({expr} AS TIMESTAMPTZ))) END"""


def install_events_sql(source: str) -> str:
    """Build a query that parses ``installs`` topic records and flags valid ones as ``accepted``."""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"""
    WITH texts AS (SELECT *, {DECODED_VALUE} AS text FROM {source} WHERE topic = 'installs'),
    documents AS (SELECT *, {json_object_sql("text")} AS document FROM texts),
    members AS (
        SELECT *, {json_string_sql("dev_id")} AS dev_id, {json_string_sql("country")} AS country,
               {json_string_sql("advertiser_app_store_id")} AS app_id,
               {json_string_sql("timestamp")} AS stamp
        FROM documents
    )
    SELECT *, CASE WHEN regexp_full_match(stamp, '{timestamp_pattern}') THEN {zoned_timestamp_sql("stamp")} END
              AS installed_at,
           dev_id IS NOT NULL AND app_id IS NOT NULL AND installed_at IS NOT NULL AS accepted
    FROM members
    """


def strict_consumer_ctes(subscriptions_sql: str) -> str:
    """Build CTEs for consumer groups that stop at the first batch with an offset discontinuity.

    For each group they define the offset ``ranges``, the continuity violations (``faults``), the
    first failing batch (``stops``) and the output rows (``written``).
    """
    return f"""
    subscribed (group_id, topic) AS ({subscriptions_sql}),
    unread AS (
        SELECT DISTINCT group_id, topic_records.*
        FROM topic_records JOIN subscribed USING (topic)
        LEFT JOIN saved_offsets USING (group_id, topic, partition)
        WHERE next_offset IS NULL OR "offset" >= next_offset
    ),
    ranges AS (
        SELECT group_id, topic, partition, batch_no,
               min("offset") AS from_offset, max("offset") + 1 AS next_offset
        FROM unread GROUP BY ALL
    ),
    saves AS (
        SELECT group_id, topic, partition, next_offset, batch_no AS saved_by FROM ranges
        UNION ALL
        SELECT group_id, topic, partition, next_offset, -9223372036854775807
        FROM saved_offsets JOIN subscribed USING (group_id, topic)
    ),
    expected AS (
        SELECT group_id, topic, partition, batch_no, arg_max(next_offset, saved_by) AS saved_offset
        FROM (SELECT DISTINCT group_id, topic, batch_no FROM ranges)
        JOIN saves USING (group_id, topic) WHERE saved_by < batch_no GROUP BY ALL
    ),
    faults AS (
        SELECT group_id, batch_no, from_offset
        FROM expected LEFT JOIN ranges USING (group_id, topic, partition, batch_no)
        WHERE from_offset IS DISTINCT FROM saved_offset
    ),
    stops AS (SELECT group_id, min(batch_no) AS broken_batch FROM faults GROUP BY ALL),
    written AS (
        SELECT unread.* FROM unread LEFT JOIN stops USING (group_id)
        WHERE broken_batch IS NULL OR batch_no <= broken_batch
    )
    """
