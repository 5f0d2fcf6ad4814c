"""Mixing sources to target weights by Poisson replication, in built-in expressions only.

A source's repetition rate is the amount that its weight entitles it to, divided by the amount
that it has. Each document draws its number of copies from a Poisson distribution with that mean,
by inverting the distribution at a hash of the document. Nothing is random, so a retried task
draws the same copies, and so does a later run with the same seed.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.joins import lookup_join, quoted, row_as_struct
from keelstream.llm.workspace import Workspace, shuffle_partitions

_COPIES_PER_RUN = 1024
_MAX_RATE_IN_PLACE = 16


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``probability``.

    The masses are summed over nine standard deviations about the mean, which holds all that a
    double can resolve. They are taken relative to the first, so no mean is too large.
    """
    reach = 9 * F.sqrt(mean) + 16
    low = F.greatest(F.floor(mean - reach), F.lit(0))
    counts = F.sequence(low + 1, F.ceil(mean + reach))

    def accumulate(limit: Column) -> Column:
        def state(count: Column, mass: Column, total: Column, limit: Column) -> Column:
            fields = {"count": count, "mass": mass, "total": total, "limit": limit}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def step(before: Column, count: Column) -> Column:
            mass = before["mass"] * mean / count
            after = state(count, mass, before["total"] + mass, before["limit"])
            return F.when(before["total"] > before["limit"], before).otherwise(after)

        return F.aggregate(counts, state(low, F.lit(1.0), F.lit(1.0), limit), step)

    return accumulate(probability * accumulate(F.lit(math.inf))["total"])["count"]


def _hash_to_uniform(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to, but not including, 1, in the same order."""
    return F.shiftright(hashed, 11) / 2.0**53 + 0.5


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """One row per source: source, documents, amount, weight (summing to 1) and rate.

    A source's amount is the sum of ``size`` over its rows, or their number; a null or negative
    size counts as 0. The mixture has ``epochs`` times the total amount. ``weights`` names each
    source's share: one that it leaves out gets none, and the share of one without any amount goes
    to the others. Without it, shares follow amount ** (1 / temperature). Null is a source too.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "weights and epochs cannot be negative, and temperature must be positive"
        )
    workspace = Workspace(docs.sparkSession, "mixing")
    amount = F.greatest((F.lit(1) if size is None else size).cast("double"), F.lit(0.0))
    sources = (
        docs.select(
            quoted(source_column).cast("string").alias("source"), amount.alias("amount")
        )
        .groupBy("source")
        .agg(F.count("*").alias("documents"), F.sum("amount").alias("amount"))
    )
    if weights is None:
        claim = F.pow("amount", 1 / temperature)
    else:
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        table = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"),
            F.lit(list(named.values())).cast("array<double>"),
        )
        claim = F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(table, "source")
        )
    claim = F.coalesce(F.when(F.col("amount") > 0, claim), F.lit(0.0))
    sources = workspace.save("sources", sources.withColumn("claim", claim))
    total_amount, total_claim = sources.agg(F.sum("amount"), F.sum("claim")).first()
    weight = F.col("claim") / (total_claim or 1.0)
    rate = F.try_divide(weight * (epochs * (total_amount or 0.0)), F.col("amount"))
    return sources.select(
        "source",
        "documents",
        "amount",
        weight.alias("weight"),
        F.coalesce(rate, F.lit(0.0)).alias("rate"),
    )


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The shuffled mixture: ``row`` (a struct of all columns), rate, copy, copies and shuffle_key.

    Rows come in ascending ``shuffle_key`` across all partitions. The key is a uniform hash, so its
    ranges are dealt to tasks directly, with one shuffle, no sampling pass and no skew. A source
    that is repeated more than 16 times is first dealt to all tasks, since the few that read it
    would otherwise make its whole share of the mixture.

    The draw depends on the seed, id and text, any of which may be null or empty. Repeated rows
    each get the same copies. A source without a rate gets none, and an empty table gives no rows.
    """
    tasks = shuffle_partitions(docs.sparkSession)
    # As a struct, a null source joins like any other.
    keyed = docs.select(
        F.struct(quoted(source_column).cast("string").alias("source")).alias("key"),
        F.xxhash64(F.lit(seed), quoted(id_column), quoted(text_column)).alias("draw"),
        row_as_struct(docs),
    )
    table = rates.select(F.struct("source").alias("key"), "documents", "rate")
    rated = lookup_join(keyed, table, "key", "documents", F.col("draw")).filter(
        F.col("rate") > 0
    )
    count = poisson_quantile(_hash_to_uniform(F.col("draw")), F.col("rate"))
    copies, first = F.col("copies"), F.col("first")
    # Copies are numbered in runs, so that a huge count needs no huge array.
    runs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_RUN)))
    run = F.sequence(first, F.least(first + _COPIES_PER_RUN, copies) - 1)
    counted = rated.select(
        "row", "rate", "draw", F.explode(F.array(count)).alias("copies")
    )
    begun = counted.withColumn("first", F.explode(runs))
    swells = F.col("rate") > _MAX_RATE_IN_PLACE
    if not rates.filter(swells).isEmpty():
        begun = begun.filter(~swells).union(
            begun.filter(swells).repartition(tasks, "draw", "first")
        )
    mixed = begun.withColumn("copy", F.explode(run)).select(
        "row", "rate", "copy", "copies", F.xxhash64("draw", "copy").alias("shuffle_key")
    )
    task = F.floor(_hash_to_uniform(F.col("shuffle_key")) * tasks).cast("int")
    return mixed.repartitionById(tasks, task).sortWithinPartitions("shuffle_key")
