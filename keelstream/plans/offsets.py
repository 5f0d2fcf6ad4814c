"""Plans that manage the offset store and monitor the consumer groups that use it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.functions.times import parse_utc
from keelstream.jobs import offsets
from keelstream.jobs.monitors import consumer_status_table, monitor_consumers
from keelstream.operators import commits, consumers, triggers
from keelstream.plans.settings import (
    build_ordered_backlog,
    seed_offset_store,
    get_offset_store,
)
from keelstream.session import new_run_folder
from keelstream.sources.tables import load

SEEK_TARGET = parse_utc("2024-02-01 00:05:00")


def verify_and_store_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each group's offsets to its last valid batch and report where it has to stop."""
    run_dir = new_run_folder(spark, "verify-groups")
    return offsets.advance_all_groups(
        load(spark, data_dir, "topic_records"),
        load(spark, data_dir, "consumer_groups"),
        seed_offset_store(run_dir, data_dir),
        run_dir / "report",
    )


def capped_trigger_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the per-partition offset ranges of each group's next trigger, within its rate limit."""
    return triggers.plan_next_trigger(
        load(spark, data_dir, "topic_records"),
        load(spark, data_dir, "consumer_groups"),
        load(spark, data_dir, "saved_offsets"),
    )


def offset_store_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the commit log of puts and resets to the offset store and return all saved offsets."""
    store = seed_offset_store(new_run_folder(spark, "offset-store-apply"), data_dir)
    store.apply(load(spark, data_dir, "offset_commits"))
    return store.read()


def offset_store_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the offsets of unsubscribed topics and count saved partitions before and after."""
    store = seed_offset_store(new_run_folder(spark, "offset-store-reset"), data_dir)
    return offsets.reset_unsubscribed_topics(
        store, load(spark, data_dir, "consumer_groups")
    )


def offset_nodes_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a dump of a legacy hierarchical store, rejecting topics with a malformed node."""
    run_dir = new_run_folder(spark, "offset-nodes-import")
    store = get_offset_store(run_dir)
    offsets.import_nodes(
        load(spark, data_dir, "offset_nodes"), store, run_dir / "refused"
    )
    return store.read()


def offset_nodes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all commits and export the offsets as nodes, for rollback to a hierarchical store."""
    run_dir = new_run_folder(spark, "offset-nodes-export")
    store = seed_offset_store(run_dir, data_dir)
    store.apply(load(spark, data_dir, "offset_commits"))
    nodes_df = offsets.export_nodes(store, run_dir / "nodes", run_dir / "refused")
    return nodes_df.withColumn("node_data", F.col("node_data").cast("string"))


def starting_offsets_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's starting offsets as a deterministic JSON string, or 'latest'."""
    return consumers.starting_positions(
        load(spark, data_dir, "consumer_groups"), load(spark, data_dir, "saved_offsets")
    )


def data_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the log can serve every saved offset, and list the groups that must not resume."""
    return offsets.check_before_resuming(
        load(spark, data_dir, "saved_offsets"),
        load(spark, data_dir, "topic_records"),
        new_run_folder(spark, "data-loss-check"),
    )


def log_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each partition can be trimmed without any consumer losing data."""
    return consumers.safe_trim_offsets(
        load(spark, data_dir, "topic_records"),
        load(spark, data_dir, "consumer_groups"),
        load(spark, data_dir, "saved_offsets"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and topic, in offsets, records, bytes and time."""
    return consumers.compute_consumer_lag(
        load(spark, data_dir, "saved_offsets"), load(spark, data_dir, "topic_records")
    )


def offsets_seek_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seek all saved offsets so that consumers read every record from 2024-02-01 00:05 UTC on."""
    store = seed_offset_store(new_run_folder(spark, "offsets-seek"), data_dir)
    return offsets.seek(store, load(spark, data_dir, "topic_records"), SEEK_TARGET)


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that moved an offset backwards, causing records to be reprocessed."""
    return commits.find_rewinds(
        load(spark, data_dir, "saved_offsets"), load(spark, data_dir, "offset_commits")
    )


def stalled_consumers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor commits across a restart to detect running consumers whose offsets have stalled."""
    run_dir = new_run_folder(spark, "stalled-consumers")
    status_table = consumer_status_table(run_dir / "status")
    commits_df = load(spark, data_dir, "offset_commits")
    for stream in build_ordered_backlog(
        commits_df, "commit_id", run_dir
    ).in_two_parts():
        monitor_consumers(stream, status_table)
    return status_table.read()


def consumer_catch_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each consumer's rate from its commits and forecast when it reaches the log end."""
    return commits.catch_up_forecast(
        load(spark, data_dir, "offset_commits"), load(spark, data_dir, "topic_records")
    )
