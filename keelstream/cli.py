"""Command-line interface: ``JOB [--config FILE] [NAME=VALUE ...]``.

Options are read from, in increasing order of precedence: the config file (one NAME=VALUE per
line), the Spark configuration (``spark.keelstream.NAME``), and the command line.
"""

import argparse
import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelstream import schemas
from keelstream.folders import Folder
from keelstream.jobs import archive, install_history, offsets
from keelstream.jobs.followers import repair_database, upsert_followers
from keelstream.operators.consumers import offsets_to_json
from keelstream.options import OptionError, Options
from keelstream.plans.catalog import discover_plans
from keelstream.session import session_builder, get_session_options
from keelstream.sinks import delivery, key_value
from keelstream.sinks.device_store import DeviceStore
from keelstream.sinks.keyed_table import list_superseded_folders
from keelstream.sinks.named_folders import (
    decode_partition_values,
    has_encoded_partition_values,
    to_storage_schema,
)
from keelstream.sinks.offset_store import OffsetStore
from keelstream.sources.database import DatabaseTable, scan_installs
from keelstream.sources.kafka import KafkaLog
from keelstream.sources.log import LogSource, RecordedLog, Subscription
from keelstream.streaming.consumer import ContinuityError

log = logging.getLogger("keelstream")

EXIT_BROKEN_BATCH = 1
EXIT_REFUSED = 2

COMPACTED_SCHEMA = schemas.build_schema(schemas.ARCHIVED_RECORDS, copies=schemas.LONG)


def _folder(spark: SparkSession, options: Options, option_name: str) -> Folder:
    return Folder(spark, options.require(option_name)[option_name])


def _read_input(
    spark: SparkSession, options: Options, option_name: str, schema: StructType
) -> DataFrame:
    return schemas.enforce_schema(
        spark.read.parquet(options.require(option_name)[option_name]), schema
    )


def _create_log_source(spark: SparkSession, options: Options) -> LogSource:
    if "recordedLog" in options:
        log_df = _read_input(spark, options, "recordedLog", schemas.TOPIC_RECORDS)
        return RecordedLog(
            log_df, fail_on_data_loss=options.flag("failOnDataLoss", default=True)
        )
    return KafkaLog(options)


def _read_postbacks(spark: SparkSession, options: Options) -> DataFrame:
    if options.under("jdbc."):
        source_table = DatabaseTable.from_options(options)
        start = options.instant("start")
        end = options.instant("end")
        return scan_installs(spark, source_table, start, end, keep_incomplete=True)
    return _read_input(spark, options, "postbacks", schemas.INSTALLS)


def _open_device_store(spark: SparkSession, options: Options) -> DeviceStore:
    store = DeviceStore(_folder(spark, options, "store"))
    if not store.version():
        raise OptionError(f"there is no store in {store.folder}")
    return store


def _get_group_offsets(store: OffsetStore, options: Options) -> DataFrame:
    group_id = options.require("kafka.group.id", "topics")["kafka.group.id"]
    return store.get(group_id, Subscription.from_options(options).topics)


def _archive(spark: SparkSession, options: Options) -> None:
    """append topics to a Parquet archive"""
    archive.archive_topics(spark, _create_log_source(spark, options), options)


def _compact_archive(spark: SparkSession, options: Options) -> None:
    """rewrite an archive into a few files per topic"""
    folder = _folder(spark, options, "path")
    if not (parts := folder.published()):
        raise OptionError(f"there is no archive in {folder}")
    archive_df = spark.read.parquet(*map(str, parts))
    if has_encoded_partition_values(archive_df):
        archive_df = decode_partition_values(
            folder.read(to_storage_schema(COMPACTED_SCHEMA)), "topic"
        )
    schema = (
        COMPACTED_SCHEMA if "copies" in archive_df.columns else schemas.ARCHIVED_RECORDS
    )
    archive.compact(
        schemas.enforce_schema(archive_df, schema), _folder(spark, options, "output")
    )


def _upsert_followers(spark: SparkSession, options: Options) -> None:
    """upsert follower counts from JSON statuses"""
    upsert_followers(spark, _create_log_source(spark, options), options)


def _repair_followers(spark: SparkSession, options: Options) -> dict:
    """bring a SQL table of follower counts in line with the log"""
    log_df = _read_input(
        spark, options.require("topic"), "recordedLog", schemas.TOPIC_RECORDS
    )
    repairs_df = repair_database(
        log_df.filter(log_df.topic == options["topic"]), options
    )
    return dict(repairs_df.groupBy("action").count().collect())


def _load_install_history(spark: SparkSession, options: Options) -> dict:
    """merge a time range of postbacks into the device store"""
    return asdict(
        install_history.load_install_history(_read_postbacks(spark, options), options)
    )


def _stream_installs(spark: SparkSession, options: Options) -> None:
    """keep the device store current from JSON install events"""
    install_history.stream_install_history(
        spark, _create_log_source(spark, options), options
    )


def _evict_expired(spark: SparkSession, options: Options) -> dict:
    """evict the expired keys from the device store"""
    states_df = install_history.evict_expired_keys(
        _open_device_store(spark, options), options.instant("now")
    )
    return dict(states_df.groupBy("state").count().collect())


def _export(spark: SparkSession, options: Options) -> dict:
    """send the device store, or a time range of postbacks, to a key-value server"""
    if "store" in options:
        return install_history.export(
            _open_device_store(spark, options).read(), options
        )
    return install_history.export_range(_read_postbacks(spark, options), options)


def _deliver(spark: SparkSession, options: Options) -> dict:
    """make one call to a key-value server per postback, and log every attempt"""
    num_connections = options.positive("connections") or key_value.CONNECTIONS
    redis_store = delivery.RedisStore(
        key_value.connector(options.require("url")["url"]), num_connections
    )
    schema = schemas.build_schema(schemas.INSTALLS, postback_id=schemas.LONG)
    postbacks_df = _read_input(spark, options, "postbacks", schema)
    return asdict(install_history.deliver_range(postbacks_df, redis_store, options))


def _list_superseded(spark: SparkSession, options: Options) -> list[str]:
    """print the folders of a keyed table or store that may be removed"""
    return list_superseded_folders(_folder(spark, options, "table"))


def _show_offsets(spark: SparkSession, options: Options) -> dict:
    """print a group's saved offsets"""
    offsets_df = _get_group_offsets(OffsetStore.from_options(spark, options), options)
    return json.loads(offsets_to_json(offsets_df).first().starting_offsets)


def _reset_offsets(spark: SparkSession, options: Options) -> None:
    """forget a group's saved offsets"""
    store = OffsetStore.from_options(spark, options)
    store.reset(_get_group_offsets(store, options))


def _seek_offsets(spark: SparkSession, options: Options) -> None:
    """move a group's saved offsets to a point in time"""
    store = OffsetStore.from_options(spark, options)
    log_df = _read_input(spark, options, "recordedLog", schemas.TOPIC_RECORDS)
    offsets.seek(
        store, log_df, options.instant("to"), _get_group_offsets(store, options)
    )


def _import_offsets(spark: SparkSession, options: Options) -> None:
    """fill the offset store from a dump of a tree-shaped one"""
    nodes_df = _read_input(spark, options, "nodes", schemas.OFFSET_NODES)
    rejects_folder = _folder(spark, options, "refused")
    offsets.import_nodes(
        nodes_df, OffsetStore.from_options(spark, options), rejects_folder
    )


def _export_offsets(spark: SparkSession, options: Options) -> None:
    """write the offset store as a dump for a tree-shaped one"""
    rejects_folder = (
        _folder(spark, options, "refused") if "refused" in options else None
    )
    store = OffsetStore.from_options(spark, options)
    offsets.export_nodes(store, _folder(spark, options, "nodes"), rejects_folder)


def _run_plan(spark: SparkSession, options: Options) -> None:
    """run a ready-made plan over a folder of tables"""
    plans = discover_plans()
    plan_name = options.require("name", "data").choice("name", list(plans), "")
    result_df = plans[plan_name](spark, options["data"])
    if "output" in options:
        result_df.write.parquet(options["output"])
    else:
        result_df.show()


JOBS = {
    "archive": _archive,
    "compact-archive": _compact_archive,
    "followers": _upsert_followers,
    "repair-followers": _repair_followers,
    "install-history": _load_install_history,
    "install-stream": _stream_installs,
    "sweep": _evict_expired,
    "export": _export,
    "deliver": _deliver,
    "list-superseded": _list_superseded,
    "show-offsets": _show_offsets,
    "reset-offsets": _reset_offsets,
    "seek-offsets": _seek_offsets,
    "import-offsets": _import_offsets,
    "export-offsets": _export_offsets,
    "plan": _run_plan,
}


def _read_options(lines: Iterable[str]) -> Options:
    settings = {}
    for line_number, line in enumerate(map(str.strip, lines), start=1):
        if line and not line.startswith("#"):
            name, separator, value = line.partition("=")
            if not separator:
                raise OptionError(f"option {line_number} is not written as NAME=VALUE")
            settings[name.strip()] = value.strip()
    return Options(settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelstream",
        description="Run an ingestion job.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:18}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("options", nargs="*", metavar="NAME=VALUE")
    parser.add_argument(
        "--config", type=Path, help="a file with one NAME=VALUE per line"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its report (if any) as JSON, and return the exit code."""
    args = _build_parser().parse_intermixed_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder(f"keelstream {args.job}").getOrCreate()
    try:
        file_options = _read_options(
            args.config.read_text().splitlines() if args.config else []
        )
        options = (
            file_options | get_session_options(spark) | _read_options(args.options)
        )
        if "logLevel" in options:
            spark.sparkContext.setLogLevel(options["logLevel"])
        report = JOBS[args.job](spark, options)
    except (OptionError, schemas.SchemaError) as error:
        log.error("%s", error)
        return EXIT_REFUSED
    except ContinuityError as error:
        log.error("%s", error)
        return EXIT_BROKEN_BATCH
    if report is not None:
        print(json.dumps(report, default=str))
    return 0
