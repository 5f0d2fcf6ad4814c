"""Helpers for building test inputs and comparing results."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelstream.functions.times import parse_utc
from keelstream.schemas import SAVED_OFFSETS, TOPIC_RECORDS
from keelstream.sources.tables import TABLE_SCHEMAS, table_path

NOW = parse_utc("2024-02-01")
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
HORIZON = 365 * DAY


def require_sample_tables(scale):
    """The folder of the sample tables at one scale. A test that lacks them is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order, or from dicts that may omit columns."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, treating naive timestamps as UTC."""

    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return float(f"{value:.12g}") if isinstance(value, float) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(map(normalize, column.to_pylist()) for column in table.columns)))


def to_multiset(result):
    return Counter(result if isinstance(result, list) else collect_tuples(result))


def get_physical_plan(df):
    """Return the formatted physical plan, including all pushed filters and scanned columns."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


class ShuffleStats(NamedTuple):
    columns: list[str]
    rows: int


def collect_shuffle_stats(df):
    """Execute ``df`` and return the columns and row count of each shuffle."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleStats(list(node.schema().fieldNames()), records_written)
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def make_record(topic, partition, offset, batch_no, value=b"x", at=NOW):
    return (topic, partition, offset, None, value, at, batch_no)


def make_record_range(topic, partition, first_offset, last_offset, batch_no):
    """Build one record per offset in the inclusive range, with payload ``topic/partition/offset``."""
    return [
        make_record(
            topic, partition, offset, batch_no, f"{topic}/{partition}/{offset}".encode()
        )
        for offset in range(first_offset, last_offset + 1)
    ]


def status(user_id, followers_count):
    return json.dumps(
        {"user": {"id": user_id, "followers_count": followers_count}}
    ).encode()


def make_log_df(spark, rows):
    return make_df(spark, TOPIC_RECORDS, rows)


def make_offsets_df(spark, rows):
    return make_df(spark, SAVED_OFFSETS, rows)
