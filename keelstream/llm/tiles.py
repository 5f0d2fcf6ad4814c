"""Tiled pairwise comparison of the rows in a bucket, with bounded task size.

A large bucket is split into blocks, and each pair of blocks is a *tile* that can run in any task.
Every pair of rows in a bucket is compared in exactly one tile. Pairs are never materialized.

The number of tiles is quadratic in the bucket size. Rows already known to be mutually similar, a
*clique*, therefore get separate blocks, which are paired only with blocks of non-clique rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.joins import lookup_join
from keelstream.llm.workspace import Workspace, shuffle_partitions

TILE_KEY = ["bucket", "low_block", "high_block"]


def repartition_by_tile(
    members: DataFrame,
    bucket_sizes: DataFrame,
    rows_per_block: int,
    workspace: Workspace,
) -> DataFrame:
    """Shuffle ``members`` (bucket, node, ...) so that each tile is contiguous in one partition.

    ``bucket_sizes`` (bucket, size) may be estimates: they only balance the tasks and never change
    which rows are compared. If ``members`` has a ``clique`` column, ``bucket_sizes`` must include
    each bucket's ``main_clique`` and its ``clique_size``; pairs within that clique may be skipped.

    Adds ``block``, ``low_block`` and ``high_block``. Within a tile, the low block sorts first.
    """
    large_buckets = workspace.save(
        "large-buckets", bucket_sizes.filter(F.col("size") > rows_per_block)
    )
    in_clique, clique_size = F.lit(False), F.lit(0)
    if "clique" in members.columns:
        in_clique = F.col("clique") == F.col("main_clique")
        clique_size = F.col("clique_size")

    def count_blocks(num_rows: Column, min_blocks: int) -> Column:
        return F.greatest(F.ceil(num_rows / rows_per_block), F.lit(min_blocks)).cast(
            "int"
        )

    regular_blocks = count_blocks(F.col("size") - clique_size, 1)
    clique_blocks = count_blocks(clique_size, 0)
    block = F.when(in_clique, regular_blocks + F.pmod(F.hash("node"), clique_blocks))
    num_partners = F.when(in_clique, regular_blocks).otherwise(
        regular_blocks + clique_blocks
    )
    tiled = (
        lookup_join(members, large_buckets, "bucket", "size", F.col("node"))
        .select(
            *members.columns,
            block.otherwise(F.pmod(F.hash("node"), regular_blocks)).alias("block"),
            F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("partner")
    )
    num_partitions = shuffle_partitions(members.sparkSession)
    return tiled.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block"
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign a task's batches to tile boundaries and yield each with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = [rows[name].to_numpy() for name in TILE_KEY]
        key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        offsets = np.concatenate(([0], np.flatnonzero(key_changed) + 1))
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None and len(pending):
        yield pending, np.array([0, len(pending)])
