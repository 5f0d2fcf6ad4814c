"""Tests for the seen-key table, which deduplicates a stream without using streaming state."""

import pytest
from pyspark.sql import functions as F

from keelstream.schemas import LONG, STRING, build_schema
from keelstream.sinks.keyed_table import TableLayout
from keelstream.sinks.seen_keys import SeenKeyStore
from tests.support import get_physical_plan, make_df, collect_tuples

KEY_SCHEMA = build_schema(id=LONG)
ROW_SCHEMA = build_schema(note=STRING, id=LONG)
TINY_BUCKET_LAYOUT = TableLayout(bucket_bytes=400, changes_per_merge=2, small_bytes=0)
LARGE_KEY_GAP = 1 << 20


def admit_new_ids(spark, store, ids, batch_id):
    with store.admitting(
        make_df(spark, ROW_SCHEMA, [(str(n), n) for n in ids]), batch_id
    ) as new_df:
        return sorted(row_id for _, row_id in collect_tuples(new_df))


@pytest.mark.parametrize("rising", ["id", None])
def test_deduplicates_late_keys_and_replays_idempotently(spark, folder, rising):
    extremes = [-(2**63), 2**63 - 1]
    batches = [
        [1, 1, 3, LARGE_KEY_GAP],
        [],
        [LARGE_KEY_GAP, 2 * LARGE_KEY_GAP, *extremes],
        [1, 2, 2 * LARGE_KEY_GAP, *extremes],
    ]
    expected = [[1, 3, LARGE_KEY_GAP], [], sorted([2 * LARGE_KEY_GAP, *extremes]), [2]]
    for batch_id in (0, 1, 2, 2, 3):
        store = SeenKeyStore(folder, KEY_SCHEMA, rising, TINY_BUCKET_LAYOUT)
        assert (
            admit_new_ids(spark, store, batches[batch_id], batch_id)
            == expected[batch_id]
        )


def test_failed_batch_commits_no_keys(spark, folder):
    store = SeenKeyStore(folder, KEY_SCHEMA)
    with pytest.raises(OSError), store.admitting(
        make_df(spark, ROW_SCHEMA, [("lost", 1)]), 0
    ):
        raise OSError
    assert admit_new_ids(spark, store, [2], 0) == [2]
    assert admit_new_ids(spark, store, [1, 2], 1) == [1]


def test_scan_is_pruned_to_batch_key_range(spark, folder):
    store = SeenKeyStore(folder, KEY_SCHEMA, "id", TINY_BUCKET_LAYOUT)
    admit_new_ids(spark, store, range(0, 40 * LARGE_KEY_GAP, LARGE_KEY_GAP), 0)
    pruned_df = store._near(spark.range(5).withColumn("stretch", F.lit(0).cast("long")))
    assert collect_tuples(pruned_df.select("id")) == [(0,)]
    assert len(pruned_df.inputFiles()) == 1 < len(store._table.read().inputFiles())
    assert "LessThanOrEqual(id,4)" in get_physical_plan(pruned_df)
