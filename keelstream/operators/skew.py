"""Skew-aware running aggregates, joins and repartitioning.

A placeholder device ID or one busy partition can account for a third of a table, and a plain
window or join would send all of it to a single task. These operators detect hot keys from a
bounded sample, then spread only those keys across multiple tasks. Sampling affects where rows
are processed, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions.arrays import large_literal, let
from keelstream.session import cached

MIN_SLICE_ROWS_SETTING = "spark.keelstream.skew.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 2_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 25
# Spark adds the partition index to the seed, so keep the second sample's seed far from the first.
_SEED = 1 << 40

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    like: DataFrame | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, or null if there are none.

    Each aggregate is ``name=(F.sum | F.min | F.max, column)``. The ``order_by`` columns must be
    non-null integers; ties are ordered arbitrarily. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with a similar key and order distribution as ``like`` to sample instead.

    Each hot key is range-partitioned into slices that are scanned in parallel. Each slice's
    results are then combined with the aggregate of all preceding slices.
    """
    boundaries = _compute_slice_boundaries(
        rows if like is None else like, keys, order_by
    )
    if not boundaries:
        return rows.withColumns(_build_preceding_aggregates(aggregates, keys, order_by))

    is_hot = F.xxhash64(*keys).isin(sorted({boundary[0] for boundary in boundaries}))
    slice_id = F.when(
        is_hot, _count_boundaries_at_or_before(boundaries, _position(keys, order_by))
    ).otherwise(-1)
    sliced_df = rows.withColumn("_slice", slice_id)
    slice_keys = [*keys, "_slice"]

    slice_totals_df = (
        sliced_df.filter(is_hot)
        .groupBy(*slice_keys)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
    )
    prefix_aggregates = {
        f"_carried_{name}": (agg_func, name)
        for name, (agg_func, _) in aggregates.items()
    }
    prefix_df = slice_totals_df.withColumns(
        _build_preceding_aggregates(prefix_aggregates, keys, ["_slice"])
    ).select(F.struct(*slice_keys).alias("_carried_to"), *prefix_aggregates)
    combined_columns = {
        name: _COMBINERS[agg_func](F.col(name), F.col(prefix_column))
        for prefix_column, (agg_func, name) in prefix_aggregates.items()
    }
    # Safe to broadcast: one row per hot-key slice, so at most 2 * _MAX_SLICES rows.
    return (
        sliced_df.withColumns(
            _build_preceding_aggregates(aggregates, slice_keys, order_by)
        )
        .join(
            F.broadcast(prefix_df),
            F.struct(*slice_keys) == F.col("_carried_to"),
            "left",
        )
        .withColumns(combined_columns)
        .select(*rows.columns, *aggregates)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join distinct ``rows``, which may have hot keys, to ``lookup_df`` with one row per key.

    ``how`` is "left" or "inner". Hot-key rows are salted with a hash of their content, which is
    deterministic across task retries, and the key's lookup row is replicated for each salt.
    """
    max_salt = compute_max_salt(rows if like is None else like, keys)
    if max_salt is None:
        return rows.join(lookup_df, list(keys), how)

    salted_df = rows.withColumn("_salt", _hash_to_salt(rows, max_salt))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def compute_salt(
    rows: DataFrame, keys: Sequence[str], *, like: DataFrame | None = None
) -> Column:
    """Return a salt that spreads a hot key's distinct rows across slices; 0 for other keys."""
    max_salt = compute_max_salt(rows if like is None else like, keys)
    return F.lit(0) if max_salt is None else _hash_to_salt(rows, max_salt)


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], *, like: DataFrame | None = None
) -> DataFrame:
    """Repartition distinct ``rows`` by key, spreading only hot keys over multiple partitions."""
    num_partitions = get_shuffle_partitions(rows)
    base_partition = F.pmod(F.hash(*keys), F.lit(num_partitions))
    return rows.repartitionById(
        num_partitions,
        (base_partition + compute_salt(rows, keys, like=like)) % num_partitions,
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_max_salt(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the maximum salt for each row's key (0 unless hot), or None if no key is hot."""
    boundary_counts = Counter(
        boundary[0] for boundary in _compute_slice_boundaries(rows, keys, [])
    )
    if not boundary_counts:
        return None
    key_hash = F.xxhash64(*keys)
    max_salt = large_literal(boundary_counts, "map<string, int>")[
        key_hash.cast("string")
    ]
    return F.when(key_hash.isin(sorted(boundary_counts)), max_salt).otherwise(0)


def _hash_to_salt(rows: DataFrame, max_salt: Column) -> Column:
    return F.pmod(F.hash(*rows.columns), max_salt + 1)


def _build_preceding_aggregates(
    aggregates: dict[str, Aggregate], keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg_func(value).over(preceding_window)
        for name, (agg_func, value) in aggregates.items()
    }


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.array(F.xxhash64(*keys), *(F.col(name).cast("long") for name in order_by))


def _compute_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[list[int]]:
    """Return sorted boundary positions that split each hot key into roughly equal slices."""
    conf = rows.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    # Sample once at the rate needed for the minimum slice size, then downsample.
    sample_rate = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    with cached(
        rows.select(_position(keys, order_by)).sample(fraction=sample_rate, seed=0)
    ) as sample_df:
        sample_count = sample_df.count()
        max_slices = min(get_shuffle_partitions(rows) * _SLICES_PER_TASK, _MAX_SLICES)
        num_slices = min(max_slices, int(sample_count / sample_rate) // min_slice_rows)
        if num_slices < 2:
            return []
        downsampled_df = sample_df.sample(
            fraction=min(1.0, num_slices * _SAMPLES_PER_SLICE / sample_count),
            seed=_SEED,
        )
        positions = sorted(position for (position,) in downsampled_df.collect())
    positions_per_slice = len(positions) // num_slices + 1
    boundaries = []
    key_counts = Counter()
    for position in positions:
        key_hash = position[0]
        if key_counts[key_hash] and key_counts[key_hash] % positions_per_slice == 0:
            boundaries.append(position)
        key_counts[key_hash] += 1
    return boundaries


def _count_boundaries_at_or_before(
    boundaries: list[list[int]], position: Column
) -> Column:
    """Count the boundaries at or before ``position`` using binary search."""
    boundary_array = large_literal(boundaries, "array<array<bigint>>")
    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(boundary_array, index + step) <= target
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(position, binary_search)
