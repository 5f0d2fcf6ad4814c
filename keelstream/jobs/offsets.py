"""Administrative jobs for the offset store.

Stop the affected consumers before changing the store, and restart them with a new checkpoint. A
stream with an existing checkpoint resumes from it and would ignore rewound offsets.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.operators import commits, consumers, verification
from keelstream.operators.consumers import ASSIGNMENT_KEY, SUBSCRIPTION_KEY
from keelstream.options import OptionError
from keelstream.schemas import OFFSET_NODES, SAVED_OFFSETS
from keelstream.sinks.offset_store import OffsetStore

log = logging.getLogger(__name__)


def advance_all_groups(
    log_df: DataFrame, groups_df: DataFrame, store: OffsetStore, report_folder: Folder
) -> DataFrame:
    """Commit each group's offsets as of its last valid batch and return its verification result.

    The results and their underlying offset ranges are written to ``report_folder``, a new folder.
    """
    offsets_df = store.read()
    ranges_df = (report_folder / "ranges").write(
        verification.compute_group_ranges(log_df, groups_df, offsets_df)
    )
    results_df = (report_folder / "verdicts").write(
        verification.verify_groups(ranges_df, groups_df, offsets_df)
    )
    store.put(verification.compute_verified_offsets(ranges_df, results_df))
    return results_df


def reset_unsubscribed_topics(store: OffsetStore, groups_df: DataFrame) -> DataFrame:
    """Reset unsubscribed topics and return partition counts for all topics before and after."""

    def count_partitions(alias: str) -> DataFrame:
        return store.read().groupBy(*SUBSCRIPTION_KEY).agg(F.count("*").alias(alias))

    before_df = count_partitions("partitions_before")
    store.reset(consumers.find_unsubscribed_topics(store.read(), groups_df))
    return before_df.join(
        count_partitions("partitions_after"), SUBSCRIPTION_KEY, "left"
    ).fillna(0)


def import_nodes(
    nodes_df: DataFrame, store: OffsetStore, rejected_folder: Folder
) -> None:
    """Import offsets from a dump of a hierarchical store.

    Topics with unreadable nodes are skipped, and those nodes are written to ``rejected_folder``.
    If two paths parse to the same partition number, the higher offset is used.
    """
    parsed_df = commits.parse_offset_nodes(nodes_df)
    grouped_offsets = parsed_df.filter("importable").groupBy(*ASSIGNMENT_KEY)
    store.put(grouped_offsets.agg(F.max("next_offset").alias("next_offset")))

    unreadable_df = parsed_df.filter(~F.col("readable")).select(
        *SUBSCRIPTION_KEY, "node_path", "node_data"
    )
    if count := rejected_folder.write(unreadable_df).count():
        log.warning(
            "the topics of %d unreadable nodes were not imported; see %s",
            count,
            rejected_folder,
        )


def export_nodes(
    store: OffsetStore, dump_folder: Folder, rejected_folder: Folder | None = None
) -> DataFrame:
    """Export the offsets as a dump for rolling back to a hierarchical store; return the nodes.

    Offsets whose names are not valid in a path are written to ``rejected_folder``. Without that
    folder they fail the export, since their groups would otherwise silently start at the end of
    the log.
    """
    nodes_df = commits.to_offset_nodes(store.read())
    has_path = F.col("node_path").isNotNull()
    invalid_df = nodes_df.filter(~has_path).select(*SAVED_OFFSETS.names)
    if count := (
        rejected_folder.write(invalid_df) if rejected_folder else invalid_df
    ).count():
        if not rejected_folder:
            raise OptionError(
                f"{count} offsets do not fit in a path; name a folder as refused"
            )
        log.warning("%d offsets do not fit in a path; see %s", count, rejected_folder)
    return dump_folder.write(nodes_df.filter(has_path).select(*OFFSET_NODES.names))


def check_before_resuming(
    offsets_df: DataFrame, log_df: DataFrame, report_folder: Folder
) -> DataFrame:
    """Check saved offsets for data loss and write the blocked groups to ``report_folder``."""
    checked_df = (report_folder / "offsets").write(
        consumers.check_data_loss(offsets_df, log_df)
    )
    blocked_folder = report_folder / "blocked-groups"
    if count := blocked_folder.write(consumers.blocked_groups(checked_df)).count():
        log.warning("%d groups must not resume; see %s", count, blocked_folder)
    return checked_df


def seek(
    store: OffsetStore,
    log_df: DataFrame,
    timestamp: datetime,
    subset_df: DataFrame | None = None,
) -> DataFrame:
    """Seek all saved offsets, or just ``subset_df``, to a timestamp; return old and new offsets."""
    before_df = store.read() if subset_df is None else subset_df
    new_offsets_df = consumers.seek_offsets_to_timestamp(before_df, log_df, timestamp)
    store.put(new_offsets_df.withColumnRenamed("new_offset", "next_offset"))
    after_df = store.last_update().withColumnRenamed("next_offset", "new_offset")
    return before_df.withColumnRenamed("next_offset", "old_offset").join(
        after_df, ASSIGNMENT_KEY
    )
