"""Readers for the input tables, each a Parquet file or folder with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from keelstream import schemas

TABLE_SCHEMAS = {
    "archived_records": schemas.ARCHIVED_RECORDS,
    "consumer_groups": schemas.CONSUMER_GROUPS,
    "country_codes": schemas.COUNTRY_CODES,
    "device_history": schemas.DEVICE_HISTORY,
    "history_lookups": schemas.HISTORY_LOOKUPS,
    "install_postbacks": schemas.INSTALL_POSTBACKS,
    "offset_commits": schemas.OFFSET_COMMITS,
    "offset_nodes": schemas.OFFSET_NODES,
    "saved_offsets": schemas.SAVED_OFFSETS,
    "store_replies": schemas.STORE_REPLIES,
    "topic_records": schemas.TOPIC_RECORDS,
    "user_followers": schemas.USER_FOLLOWERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without opening any file up front."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, raising an error if a declared column is missing or has a different type."""
    return schemas.enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name]
    )
