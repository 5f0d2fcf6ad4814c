"""Tests for the install history jobs on the device store and for per-call outcomes."""

from operator import itemgetter

import pytest

from keelstream.jobs.install_history import (
    RunReport,
    load_install_history,
    merge_range,
    redrive,
    repair,
    evict_expired_keys,
)
from keelstream.operators import outcomes
from keelstream.operators.devices import find_keys_to_repair
from keelstream.operators.filters import check_filter_membership
from keelstream.operators.postbacks import extract_installs
from keelstream.options import OptionError
from keelstream.schemas import (
    DEVICE_HISTORY,
    INSTALL_POSTBACKS,
    INSTALLS,
    STORE_REPLIES,
)
from keelstream.sinks.device_store import DeviceStore
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    DAY,
    HORIZON,
    NOW,
    SECOND,
    to_multiset,
    make_df,
    collect_tuples,
)

YESTERDAY = NOW - DAY
STORED_HISTORY = [
    ("sp:1:expired", ["old"], NOW),
    ("sp:1:lasting", ["a"], NOW + 2 * HORIZON),
    ("sp:1:persistent", ["a"], None),
    ("sp:1:untouched", ["a"], None),
]
POSTBACKS = [
    ("expired", "a", YESTERDAY + SECOND / 2),
    ("lasting", "b", YESTERDAY),
    ("lasting", "b", YESTERDAY),
    ("persistent", "a", YESTERDAY),
    ("too-late", "a", NOW),
    (None, "a", YESTERDAY),
]


@pytest.fixture
def store(spark, folder):
    device_store = DeviceStore(folder / "store")
    device_store.replace(make_df(spark, DEVICE_HISTORY, STORED_HISTORY))
    return device_store


def content(store):
    """Return each key's apps and expiry, asserting that its filter contains all of those apps."""
    store_df = store.read()
    membership_df = check_filter_membership(
        store_df.select("store_key", "filter"), store_df.select("store_key", "apps")
    )
    assert all(apps == found for _, apps, found, _ in collect_tuples(membership_df))
    return {
        key: (sorted(apps), expiry)
        for key, apps, expiry in collect_tuples(store_df.drop("filter"))
    }


def test_load_merges_installs_reports_counts_and_is_idempotent(spark, store):
    source_df = make_df(spark, INSTALLS, POSTBACKS)
    options = {"Start": "2024-01-31", "END": NOW, "now": NOW, "store": store.folder}
    expected = {
        "sp:1:expired": (["a"], YESTERDAY + HORIZON),
        "sp:1:lasting": (["a", "b"], NOW + 2 * HORIZON),
        "sp:1:persistent": (["a"], YESTERDAY + HORIZON),
        "sp:1:untouched": (["a"], None),
    }
    assert load_install_history(source_df, options) == RunReport(
        start=YESTERDAY,
        end=NOW,
        succeeded=4,
        failed=1,
        new_apps=2,
        repeated_apps=2,
        created_keys=1,
        raised_expiries=2,
        stored_keys=4,
        keys_without_expiry=1,
    )
    assert content(store) == expected

    rerun_report = load_install_history(source_df, options)
    assert (
        rerun_report.new_apps,
        rerun_report.created_keys,
        rerun_report.raised_expiries,
    ) == (0, 0, 0)
    assert content(store) == expected

    runs_df = spark.read.parquet(f"{store.folder}/runs").orderBy("version")
    assert collect_tuples(runs_df.select("start", "end", "new_apps")) == [
        (YESTERDAY, NOW, n) for n in (2, 0)
    ]


def test_incremental_merge_writes_only_affected_keys(spark, store):
    snapshot_files = set(store.read().inputFiles())
    source_df = make_df(spark, INSTALLS, POSTBACKS[1:2])
    report = merge_range(source_df, store, YESTERDAY, NOW, NOW, count_store=False)
    assert (report.new_apps, report.stored_keys) == (1, None)
    new_files = set(store.read().inputFiles()) - snapshot_files
    assert collect_tuples(spark.read.parquet(*new_files).select("store_key")) == [
        ("sp:1:lasting",)
    ]
    assert snapshot_files < set(store.read().inputFiles())


@pytest.mark.parametrize("compacted", [False, True])
def test_expired_key_is_recreated_without_old_apps(spark, store, compacted):
    store.update(
        make_df(spark, DEVICE_HISTORY, [("sp:1:brief", ["a"], NOW + DAY)]), now=NOW
    )
    assert "sp:1:expired" not in content(store)
    if compacted:
        store.compact()
        assert spark.read.parquet(*store.read().inputFiles()).count() == len(
            STORED_HISTORY
        )
    new_expiry = NOW + HORIZON
    store.update(
        make_df(spark, DEVICE_HISTORY, [("sp:1:expired", ["new"], new_expiry)])
    )
    store.update(
        make_df(spark, DEVICE_HISTORY, [("sp:1:brief", ["b"], new_expiry)]),
        now=NOW + DAY,
    )
    after = content(store)
    assert (after["sp:1:expired"], after["sp:1:brief"]) == (
        (["new"], new_expiry),
        (["b"], new_expiry),
    )


def test_rejected_merge_leaves_store_unchanged(spark, store):
    def reject(report):
        raise ValueError(f"{report.failed} rows failed")

    before = content(store)
    with pytest.raises(ValueError, match="1 rows failed"):
        merge_range(
            make_df(spark, INSTALLS, POSTBACKS), store, None, NOW, NOW, approve=reject
        )
    assert content(store) == before


def test_installs_past_retention_add_app_without_setting_expiry(spark, store):
    past_cutoff = NOW - HORIZON - SECOND
    at_cutoff = NOW - HORIZON
    rows = [
        ("new", "a", past_cutoff),
        ("gone", "a", at_cutoff),
        ("lasting", "b", at_cutoff),
    ]
    merge_range(make_df(spark, INSTALLS, rows), store, None, NOW, NOW)
    after = content(store)
    assert after["sp:1:new"] == (["a"], None)
    assert after["sp:1:lasting"] == (["a", "b"], NOW + 2 * HORIZON)
    assert "sp:1:gone" not in after


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"now": None, "store": ""}, "missing required options: now, store"),
        ({"start": "yesterday"}, "start must be an ISO 8601 time"),
        ({"end": "2020-01-01"}, "end lies before start"),
    ],
)
def test_load_rejects_invalid_options(spark, folder, change, message):
    options = {"start": YESTERDAY, "end": NOW, "now": NOW, "store": folder}
    with pytest.raises(OptionError, match=message):
        load_install_history(make_df(spark, INSTALLS, []), options | change)


def test_eviction_is_idempotent(store):
    assert ("sp:1:expired", "evicted", None, 1) in collect_tuples(
        evict_expired_keys(store, NOW)
    )
    assert sorted(content(store)) == [key for key, _, _ in STORED_HISTORY[1:]]
    assert evict_expired_keys(store, NOW).filter("state = 'evicted'").isEmpty()


def test_repair_fixes_all_inconsistent_keys(spark, store):
    source_df = make_df(
        spark, INSTALL_POSTBACKS, generate_edge_case_tables()["install_postbacks"]
    )
    assert not find_keys_to_repair(source_df, store.read(), NOW).isEmpty()
    repair(source_df, store, NOW)
    assert find_keys_to_repair(source_df, store.read(), NOW).isEmpty()
    assert content(store)["sp:1:untouched"] == (["a"], None)


def test_redrive_is_idempotent(spark, folder, store):
    call = {
        "call_id": 1,
        "store_key": "sp:1:persistent",
        "app_id": "b",
        "ttl_seconds": 60,
    }
    attempts = [call | {"attempt": n, "started_at": NOW + n * SECOND} for n in (0, 1)]
    for run, expected_added in enumerate([1, 0]):
        result_df = redrive(
            make_df(spark, STORE_REPLIES, attempts), store, folder / f"failed-{run}"
        )
        assert collect_tuples(result_df) == [
            ("sp:1:persistent", 1, expected_added, NOW + 60 * SECOND)
        ]
        assert content(store)["sp:1:persistent"] == (["a", "b"], NOW + 60 * SECOND)


def test_call_outcomes_match_sequential_execution(spark, monkeypatch):
    monkeypatch.setattr(outcomes, "_COPIES_PER_TASK", 7)
    tables = generate_edge_case_tables(seed=2)
    apps_by_key = {key: set(apps) for key, apps, _ in tables["device_history"]}
    expiry_by_key = {key: expiry for key, _, expiry in tables["device_history"]}
    expected = []
    for row in sorted(
        tables["install_postbacks"], key=itemgetter("received_at", "postback_id")
    ):
        device, app, installed_at = (row[name] for name in INSTALLS.names)
        if None in (device, app, installed_at):
            continue
        key, expiry = f"sp:1:{device}", installed_at.replace(microsecond=0) + HORIZON
        reserve_status = "NOT_CALLED" if key in apps_by_key else "OK"
        inserted = app not in apps_by_key.setdefault(key, set())
        expiry_extended = expiry_by_key.get(key) is None or expiry_by_key[key] < expiry
        apps_by_key[key].add(app)
        if expiry_extended:
            expiry_by_key[key] = expiry
        expected.append(
            (
                row["postback_id"],
                key,
                reserve_status,
                int(inserted),
                int(expiry_extended),
            )
        )

    calls_df = extract_installs(
        make_df(spark, INSTALL_POSTBACKS, tables["install_postbacks"])
    )
    history_df = make_df(spark, DEVICE_HISTORY, tables["device_history"])
    assert to_multiset(
        outcomes.compute_call_outcomes(calls_df, history_df)
    ) == to_multiset(expected)
