"""Input schema definitions and DataFrame schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


TOPIC_RECORDS = build_schema(
    topic=STRING,
    partition=INT,
    offset=LONG,
    key=BYTES,
    value=BYTES,
    timestamp=TIMESTAMP,
    batch_no=LONG,
)
ARCHIVED_RECORDS = build_schema(topic=STRING, value=STRING)
CONSUMER_GROUPS = build_schema(
    group_id=STRING, topics=STRING, max_offsets_per_trigger=LONG
)
SAVED_OFFSETS = build_schema(
    group_id=STRING, topic=STRING, partition=INT, next_offset=LONG
)
OFFSET_COMMITS = build_schema(SAVED_OFFSETS, commit_id=LONG, committed_at=TIMESTAMP)
OFFSET_NODES = build_schema(node_path=STRING, node_data=BYTES)
USER_FOLLOWERS = build_schema(id=LONG, follower_cnt=LONG)
INSTALLS = build_schema(
    dev_id=STRING, advertiser_app_store_id=STRING, timestamp=TIMESTAMP
)
INSTALL_POSTBACKS = build_schema(
    INSTALLS,
    postback_id=LONG,
    received_at=TIMESTAMP,
    country=STRING,
    device_time=STRING,
    click_time=STRING,
)
DEVICE_HISTORY = build_schema(
    store_key=STRING, apps=ArrayType(STRING), expires_at=TIMESTAMP
)
HISTORY_LOOKUPS = build_schema(
    lookup_id=LONG, dev_id=STRING, app_id=STRING, asked_at=TIMESTAMP
)
STORE_REPLIES = build_schema(
    call_id=LONG,
    attempt=INT,
    store_key=STRING,
    app_id=STRING,
    ttl_seconds=LONG,
    started_at=TIMESTAMP,
    duration_ms=LONG,
    reply=ArrayType(STRING),
)
COUNTRY_CODES = build_schema(alpha3=STRING, alpha2=STRING)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns, raising ``SchemaError`` if any are missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*schema.names)
