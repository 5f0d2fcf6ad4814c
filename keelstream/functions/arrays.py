"""Helpers for array expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    Spark inlines a plain expression into every filter that references it, but does not push those
    filters through a generator. The result must be selected as a top-level column.
    """
    return F.explode_outer(F.array(value))


def force_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Make all branches of a query plan reuse the same shuffle of an aggregated DataFrame.

    Predicate pushdown and column pruning would otherwise give each branch its own scan. A generator
    blocks both, so the subplans below it stay identical and Spark reuses the exchange.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def large_literal(value: object, data_type: str) -> Column:
    """Build a literal that is sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def distinct_values(values: Column) -> Column:
    """Return the distinct non-null elements of an array."""
    return F.array_distinct(F.array_compact(values))


def count_distinct_values(values: Column) -> Column:
    """Count the distinct non-null elements of an array."""
    return F.size(distinct_values(values)).cast("long")
