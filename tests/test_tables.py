"""Tests for durable storage: write-once folders, keyed tables and the offset store."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from keelstream import folders
from keelstream.folders import Folder
from keelstream.schemas import LONG, OFFSET_COMMITS, build_schema
from keelstream.sinks.keyed_table import (
    ConcurrentUpdateError,
    KeyedTable,
    TableLayout,
    upsert_strategy,
    sum_strategy,
    list_superseded_folders,
)
from keelstream.sinks.offset_store import OffsetStore
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    get_physical_plan,
    make_df,
    make_offsets_df,
    collect_tuples,
)

COUNT_SCHEMA = build_schema(id=LONG, n=LONG)


@pytest.fixture
def counts(spark):
    return lambda values: make_df(spark, COUNT_SCHEMA, list(values.items()))


def content(table):
    return dict(collect_tuples(table.read()))


def test_partition_is_published_only_once(folder, counts, tmp_path):
    assert folder.add_once("batch=1", counts({1: 1}))
    assert not folder.add_once("batch=1", counts({2: 2}))
    assert collect_tuples(folder.read(COUNT_SCHEMA)) == [(1, 1)]
    assert len(list(tmp_path.glob("batch=1/*"))) == 1


@pytest.mark.parametrize("read_directly", [0, 64])
def test_readers_ignore_partially_written_partition(
    folder, counts, monkeypatch, read_directly
):
    monkeypatch.setattr(folders, "_ENTRIES_READ_DIRECTLY", read_directly)
    for batch_id in range(2):
        staging_dir = folder.draft(f"batch={batch_id}")
        staging_dir.store(counts({9: 9}))
        (staging_dir / "part-cut-short.parquet").write_bytes(b"PAR1 damaged on purpose")
        assert sorted(collect_tuples(folder.read(COUNT_SCHEMA))) == [
            (n, 1) for n in range(batch_id)
        ]
        folder.add_once(f"batch={batch_id}", counts({batch_id: 1}))
    assert sorted(collect_tuples(folder.read(COUNT_SCHEMA))) == [(0, 1), (1, 1)]


@pytest.mark.parametrize("scheme", ["file", "hdfs", "s3a"])
def test_file_is_claimed_only_once_for_each_storage_scheme(folder, monkeypatch, scheme):
    monkeypatch.setattr(Folder, "scheme", lambda _: scheme)
    entry = folder / "log" / "1"
    assert [entry.claim(b"first"), entry.claim(b"second")] == [True, False]
    assert (entry.read_bytes(), (folder / "log").names()) == (b"first", ["1"])


def test_failed_write_leaves_no_files(folder, counts, tmp_path):
    failing_df = counts({1: 1, 2: 2}).filter(
        F.assert_true(F.col("id") == 1, "broken").isNull()
    )
    with pytest.raises(Exception, match="broken"):
        folder.add_once("batch=1", failing_df)
    assert not [entry for entry in tmp_path.rglob("*") if entry.is_file()]


def test_upsert_keeps_latest_value_across_snapshots(folder, counts):
    table = KeyedTable(
        folder, COUNT_SCHEMA, upsert_strategy("id"), TableLayout(changes_per_merge=2)
    )
    expected = {}
    assert content(table) == expected
    for changes in [{1: 1, 2: 2}, {2: None}, {3: 3}, {}, {1: 0, 3: None}]:
        previous_df = table.read()
        expected_previous = dict(expected)
        table.update(counts(changes))
        expected |= changes
        assert (
            content(KeyedTable(folder, COUNT_SCHEMA, upsert_strategy("id"))) == expected
        )
        assert dict(collect_tuples(previous_df)) == expected_previous

    assert collect_tuples(table.read(only=counts({1: 9}).select("id"))) == [(1, 0)]
    active_files = table.read().inputFiles()
    assert list_superseded_folders(folder)
    assert not [
        old
        for old in list_superseded_folders(folder)
        if any(f"{old}/" in file for file in active_files)
    ]


def make_large_table(spark, folder, merge_strategy, **layout_options):
    table = KeyedTable(
        folder,
        COUNT_SCHEMA,
        merge_strategy,
        TableLayout(bucket_bytes=200_000, **layout_options),
    )
    table.replace(spark.range(100_000).select("id", F.xxhash64("id").alias("n")))
    return table


@pytest.mark.parametrize("updates", [1, 3])
def test_small_update_rewrites_no_files_and_read_shuffles_only_updated_keys(
    spark, folder, counts, updates
):
    table = make_large_table(spark, folder, upsert_strategy("id"))
    snapshot_files = set(table.read().inputFiles())
    for i in range(updates):
        table.update(counts({7: i, -1: None}))
    assert snapshot_files < set(table.read().inputFiles())
    assert table.read().count() == 100_001
    assert dict(collect_tuples(table.read().filter("id IN (7, -1)"))) == {
        7: updates - 1,
        -1: None,
    }

    plan_tree = get_physical_plan(table.read()).partition("\n\n")[0]
    snapshot_joins = re.findall(
        r"BroadcastHashJoin Left\w+ .*\n.*Scan parquet", plan_tree
    )
    assert len(snapshot_joins) == (1 if updates == 1 else 2)
    assert "SortMergeJoin" not in plan_tree


def test_key_lookup_reads_only_matching_buckets(spark, folder, counts):
    table = make_large_table(spark, folder, sum_strategy("id"), small_bytes=100_000)
    table.update(counts({-1: 1, -2: 2}))
    keys_df = counts({-1: 0}).select("id")
    scanned_dirs = {
        file.split("/")[-2] for file in table.covering(keys_df).inputFiles()
    }
    assert len([name for name in scanned_dirs if name.startswith("bucket=")]) == 1
    assert collect_tuples(table.read(only=keys_df)) == [(-1, 1)]
    assert table.read(only=keys_df.limit(0)).isEmpty()


def test_incremental_compaction_does_not_drop_or_duplicate_rows(spark, folder):
    layout = TableLayout(
        bucket_bytes=60_000, changes_per_merge=2, small_bytes=0, compaction_ratio=0.1
    )
    table = KeyedTable(folder, COUNT_SCHEMA, sum_strategy("id"), layout)
    expected = dict.fromkeys(range(60_000), 1)
    table.replace(make_df(spark, COUNT_SCHEMA, list(expected.items())))
    rng = random.Random(0)
    saw_partial_compaction = False
    for _ in range(10):
        keys = rng.sample(range(70_000), 800)
        table.update(
            make_df(spark, COUNT_SCHEMA, [(key, 1) for key in keys]).coalesce(1)
        )
        expected |= {key: expected.get(key, 0) + 1 for key in keys}
        assert content(table) == expected
        write_dirs = {
            file.split("/")[-3]
            for file in table.read().inputFiles()
            if "bucket=" in file
        }
        saw_partial_compaction |= len(write_dirs) > 1
    assert saw_partial_compaction

    table.compact()
    assert content(table) == expected
    assert "Exchange" not in get_physical_plan(table.read())
    active_files = table.read().inputFiles()
    assert not [
        old
        for old in list_superseded_folders(folder)
        if any(f"{old}/" in file for file in active_files)
    ]


def test_versioned_update_is_idempotent_and_rejects_version_gaps(folder, counts):
    table = KeyedTable(
        folder, COUNT_SCHEMA, sum_strategy("id"), TableLayout(changes_per_merge=2)
    )
    for version in [1, 1, 2, 2, 3]:
        table.update(counts({1: 10}), version)
    with pytest.raises(ValueError, match="cannot take 5"):
        table.update(counts({1: 10}), 5)
    assert content(table) == {1: 30}


def test_error_during_write_preserves_existing_rows(folder, counts):
    table = KeyedTable(folder, COUNT_SCHEMA, upsert_strategy("id"))
    table.replace(counts({1: 1}))
    for transaction in (
        table.updating(counts({1: 2})),
        table.replacing(counts({}), table.version()),
    ):
        with pytest.raises(TimeoutError), transaction:
            raise TimeoutError
    assert content(table) == {1: 1}


def test_replace_does_not_overwrite_concurrent_update(folder, counts):
    table = KeyedTable(folder, COUNT_SCHEMA, upsert_strategy("id"))
    with pytest.raises(ConcurrentUpdateError), table.replacing(
        counts({1: 1}), table.version()
    ):
        KeyedTable(folder, COUNT_SCHEMA, upsert_strategy("id")).update(counts({2: 2}))
    assert content(table) == {2: 2}


def test_concurrent_writers_do_not_lose_updates(folder, counts):
    def write_updates(writer_id):
        table = KeyedTable(
            folder, COUNT_SCHEMA, sum_strategy("id"), TableLayout(changes_per_merge=5)
        )
        for _ in range(5):
            table.update(counts({writer_id: 1}))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write_updates, range(4)))
    assert content(
        KeyedTable(folder, COUNT_SCHEMA, sum_strategy("id"))
    ) == dict.fromkeys(range(4), 5)


def test_version_lookup_is_thread_safe(folder, counts, monkeypatch):
    KeyedTable(folder, COUNT_SCHEMA, sum_strategy("id")).update(counts({1: 1}))
    shared_table = KeyedTable(folder, COUNT_SCHEMA, sum_strategy("id"))
    barrier = Barrier(2)
    original_exists = Folder.exists

    def exists_after_barrier(entry):
        barrier.wait(timeout=30)
        return original_exists(entry)

    monkeypatch.setattr(Folder, "exists", exists_after_barrier)
    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(KeyedTable.version, [shared_table, shared_table])) == [
            1,
            1,
        ]


def test_offset_store_put_get_and_reset(spark, folder):
    store = OffsetStore(folder)
    store.put(
        make_offsets_df(spark, [("g", "t", 0, 5), ("g", "t", 1, 6), ("g", "u", 0, 7)])
    )
    store.put(make_offsets_df(spark, [("g", "t", 0, 2), ("h", "t", 0, 8)]))
    assert to_multiset(store.get("g", ["t"])) == to_multiset(
        [("g", "t", 0, 2), ("g", "t", 1, 6)]
    )

    store.reset(
        make_df(spark, "group_id string, topic string", [("g", "t"), ("g", "unsaved")])
    )
    store.put(make_offsets_df(spark, [("g", "t", 1, 1)]))
    assert to_multiset(store.read()) == to_multiset(
        [("g", "t", 1, 1), ("g", "u", 0, 7), ("h", "t", 0, 8)]
    )


def test_commit_log_can_be_applied_incrementally_and_replayed(spark, folder):
    tables = generate_edge_case_tables()
    commits_df = make_df(spark, OFFSET_COMMITS, tables["offset_commits"])
    full_store = OffsetStore(folder / "whole")
    incremental_store = OffsetStore(folder / "pieces")
    for store in (full_store, incremental_store):
        store.put(make_offsets_df(spark, tables["saved_offsets"]))
    full_store.apply(commits_df)
    for predicate in ("commit_id < 300", "commit_id >= 300", "true"):
        incremental_store.apply(commits_df.filter(predicate))
    assert to_multiset(incremental_store.read()) == to_multiset(full_store.read())


def test_corrupt_offset_store_raises_instead_of_returning_empty(
    spark, folder, tmp_path
):
    store = OffsetStore(folder)
    store.put(make_offsets_df(spark, [("g", "t", 0, 5)]))
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.get("g").collect()
