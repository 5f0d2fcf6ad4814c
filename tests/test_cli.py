"""Tests for the CLI and job state locations."""

import json
from types import SimpleNamespace

import pytest

from keelstream.cli import EXIT_BROKEN_BATCH, EXIT_REFUSED, main
from keelstream.options import OptionError
from keelstream.schemas import ARCHIVED_RECORDS, INSTALLS, OFFSET_NODES
from keelstream.session import get_shared_folder
from keelstream.sinks.offset_store import OffsetStore
from keelstream.sources.log import DataLossError
from tests.support import (
    DAY,
    NOW,
    make_df,
    make_log_df,
    make_offsets_df,
    require_sample_tables,
    make_record_range,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def own_time_zone(spark):
    """Restore the shared session's time zone so the CLI's UTC setting does not leak between tests."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def test_merges_options_from_config_file_spark_conf_and_cli_args(
    spark, tmp_path, capsys
):
    make_df(spark, INSTALLS, [("d", "a", NOW - DAY)]).write.parquet(
        f"{tmp_path}/postbacks"
    )
    config_path = tmp_path / "job.properties"
    config_path.write_text(
        f"# one month\nStart = 2024-01-01\nend=2024-01-02\nstore={tmp_path}/store\n"
    )
    args = [
        "--config",
        str(config_path),
        "END=2024-02-01",
        f"postbacks={tmp_path}/postbacks",
    ]
    assert main(["install-history", *args]) == EXIT_REFUSED

    spark.conf.set("spark.keelstream.now", "2024-02-01")
    try:
        assert main(["install-history", *args]) == 0
    finally:
        spark.conf.unset("spark.keelstream.now")
    assert json.loads(capsys.readouterr().out)["created_keys"] == 1

    assert main(["sweep", *args, "now=2026-01-01"]) == 0
    assert json.loads(capsys.readouterr().out) == {"evicted": 1}

    assert main(["list-superseded", f"table={tmp_path}/store"]) == 0
    assert len(json.loads(capsys.readouterr().out)) == 1


def test_offset_gap_returns_broken_batch_exit_code(spark, tmp_path):
    make_log_df(
        spark, make_record_range("t", 0, 0, 1, 0) + make_record_range("t", 0, 5, 6, 1)
    ).write.parquet(f"{tmp_path}/log")
    option_names = ["path", "offsetsPath", "checkpointLocation"]
    path_options = [f"{name}={tmp_path}/{name}" for name in option_names]
    options = [
        f"recordedLog={tmp_path}/log",
        "kafka.group.id=g",
        "topics=t",
        "availableNow=true",
    ]
    assert main(["archive", *options, *path_options]) == EXIT_BROKEN_BATCH


def test_data_loss_fails_job_unless_explicitly_tolerated(spark, folder):
    make_log_df(spark, make_record_range("t", 0, 5, 6, 0)).write.parquet(
        f"{folder}/log"
    )
    OffsetStore(folder / "offsetsPath").put(make_offsets_df(spark, [("g", "t", 0, 2)]))
    options = [
        f"{name}={folder}/{name}"
        for name in ("path", "offsetsPath", "checkpointLocation")
    ]
    options += [
        f"recordedLog={folder}/log",
        "kafka.group.id=g",
        "topics=t",
        "availableNow=true",
    ]
    with pytest.raises(DataLossError):
        main(["archive", *options])
    assert (
        main(["archive", *options, "failOnDataLoss=false", "continuity=tolerant"]) == 0
    )


def test_repeated_compaction_preserves_duplicate_counts(spark, folder):
    records_df = make_df(spark, ARCHIVED_RECORDS, [("007", "a")] * 5 + [("", None)] * 2)
    (folder / "0").add_once("batch=0", records_df)
    for step in range(2):
        path_options = [f"path={folder}/{step}", f"output={folder}/{step + 1}"]
        assert main(["compact-archive", *path_options]) == 0
    named_topic_df = spark.read.parquet(f"{folder}/2/topic=007")
    assert collect_tuples(named_topic_df.select("value", "copies")) == [("a", 5)]
    unnamed_topic_df = spark.read.parquet(f"{folder}/2").filter("exact_name = ''")
    assert collect_tuples(unnamed_topic_df.select("value", "copies")) == [(None, 2)]


def test_import_seek_export_and_reset_offsets(spark, tmp_path, capsys):
    nodes = [("/consumers/g/offsets/t/0", b"9"), ("/consumers/other/offsets/t/0", b"8")]
    make_df(spark, OFFSET_NODES, nodes).write.parquet(f"{tmp_path}/nodes")
    make_log_df(spark, make_record_range("t", 0, 5, 9, 0)).write.parquet(
        f"{tmp_path}/log"
    )

    def run_cli(command, **options):
        options |= {
            "offsetsPath": tmp_path / "offsets",
            "kafka.group.id": "g",
            "topics": "*",
        }
        assert (
            main([command, *(f"{name}={value}" for name, value in options.items())])
            == 0
        )
        return capsys.readouterr().out

    run_cli("import-offsets", nodes=tmp_path / "nodes", refused=tmp_path / "refused")
    assert json.loads(run_cli("show-offsets")) == {"t": {"0": 9}}

    run_cli("seek-offsets", recordedLog=tmp_path / "log", to=NOW)
    run_cli("export-offsets", nodes=tmp_path / "dump")
    assert sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/dump"))) == [
        (nodes[0][0], b"5"),
        nodes[1],
    ]

    run_cli("reset-offsets")
    assert json.loads(run_cli("show-offsets")) == {}


def test_runs_plan_by_name(spark, tmp_path):
    options = [f"data={require_sample_tables('sf0.001')}", f"output={tmp_path}/report"]
    assert main(["plan", "name=unknown", *options]) == EXIT_REFUSED
    assert main(["plan", "name=delivery_report", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/report").count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OptionError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert get_shared_folder(configured_spark).path == "hdfs:///c/keelstream"
