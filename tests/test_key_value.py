"""Tests for exporting the device store to a key-value server, using a fake client."""

import io
import time

import pytest

from keelstream.jobs.install_history import export_range
from keelstream.schemas import DEVICE_HISTORY, INSTALLS
from keelstream.sinks.key_value import (
    send_calls,
    build_store_commands,
    write_bulk_files,
)
from tests.support import DAY, NOW, to_multiset, make_df, collect_tuples


def parse_resp_commands(data):
    stream = io.BytesIO(data)
    while header := stream.readline():
        args = []
        for _ in range(int(header.removeprefix(b"*"))):
            args.append(stream.read(int(stream.readline().removeprefix(b"$"))).decode())
            assert stream.read(2) == b"\r\n"
        yield tuple(args)


def test_bulk_files_encode_all_apps_and_expiries_exactly(spark, folder, tmp_path):
    edge_case_apps = ["é", "", "a\r\nb", None, "é"]
    devices = [("k", edge_case_apps, NOW), ("lasting", ["a"], None), ("no", [], NOW)]
    commands_df = build_store_commands(
        make_df(spark, DEVICE_HISTORY, devices), apps_per_call=2
    )
    write_bulk_files(commands_df, folder / "bulk")

    written_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("bulk/part-*"))
    expire_commands = [
        ("PEXPIREAT", "k", "1706745600000", condition) for condition in ("NX", "GT")
    ]
    assert to_multiset(list(parse_resp_commands(written_bytes))) == to_multiset(
        [
            ("BF.INSERT", "k", "CAPACITY", "3", "ERROR", "0.01", "ITEMS", "", "a\r\nb"),
            ("BF.INSERT", "k", "CAPACITY", "3", "ERROR", "0.01", "ITEMS", "é"),
            ("BF.INSERT", "lasting", "CAPACITY", "1", "ERROR", "0.01", "ITEMS", "a"),
            *expire_commands * 2,
        ]
    )


@pytest.fixture
def unreliable_client():
    class FakeClient:
        """Fails its first pipeline with a connection error and always rejects the key 'wrong-type'."""

        pipelines = 0

        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def pipeline(self, transaction):
            self.pipelines += 1
            self.keys = []
            return self

        def execute_command(self, _name, key, *_):
            self.keys.append(key)

        def execute(self, raise_on_error):
            if self.pipelines == 1:
                raise ConnectionError("reset")
            return [
                ValueError("refused") if key == "wrong-type" else 1 for key in self.keys
            ]

    return FakeClient


def test_failed_calls_are_retried_and_then_reported(spark, unreliable_client):
    devices = [("a", ["x"], NOW), ("wrong-type", ["x"], None), ("z", ["x"], NOW)]
    commands_df = build_store_commands(make_df(spark, DEVICE_HISTORY, devices))
    outcomes_df = send_calls(
        commands_df, unreliable_client, connections=1, retry_pause_seconds=0
    )
    assert sorted(collect_tuples(outcomes_df)) == [
        ("a", 0, 2, None),
        ("wrong-type", 0, 3, "ValueError('refused')"),
        ("z", 0, 2, None),
    ]


def test_rate_limit_applies_across_all_connections(spark, unreliable_client):
    devices = [(f"key-{i}", ["x"], None) for i in range(60)]
    commands_df = build_store_commands(make_df(spark, DEVICE_HISTORY, devices))
    start_time = time.monotonic()
    outcomes = collect_tuples(
        send_calls(commands_df, unreliable_client, connections=4, calls_per_second=30)
    )
    assert (
        sum(attempts for _, _, attempts, _ in outcomes)
        / (time.monotonic() - start_time)
        <= 30
    )


def test_export_range_sends_one_call_per_device(
    spark, folder, monkeypatch, unreliable_client
):
    monkeypatch.setattr(
        "keelstream.sinks.key_value.connector", lambda url: unreliable_client
    )
    rows = [
        ("d", "a", NOW - DAY),
        ("d", "b", NOW - DAY),
        ("e", "a", NOW - DAY),
        ("f", "a", NOW),
    ]
    options = {"start": NOW - DAY, "end": NOW, "now": NOW, "connections": 1}
    options |= {"url": "redis://store.invalid", "outcomes": folder / "outcomes"}
    assert export_range(make_df(spark, INSTALLS, rows), options) == {
        "succeeded": 2,
        "failed": 0,
    }
