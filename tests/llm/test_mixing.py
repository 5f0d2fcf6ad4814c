"""Test Poisson replication: sampling, repetition rates and shuffling."""

import math
import re
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from keelstream.llm.mixing import poisson_quantile, repetition_rates, replicate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    nothing_fits_a_broadcast,
    generate_text,
)
from tests.support import to_multiset, get_physical_plan, make_df, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_poisson_quantile(probability, mean):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if cdf > probability:
            return k


def skewed(spark):
    sources = ["hot"] * 8 + ["small", None]
    return make_documents_df(
        spark,
        [(n, f"text {n}", sources[n % 10]) for n in range(10_000)],
        SOURCE_DOCUMENT_SCHEMA,
    )


def test_poisson_quantile_is_exact_for_small_and_large_means(spark):
    probabilities = [1e-9, 0.01, 0.3678, 0.3679, 0.5, 0.99, 0.999999]
    cases = [
        (p, mean)
        for p in probabilities
        for mean in (1e-6, 0.2, 1.0, 7.5, 120.0, 900.0, 50_000.0)
    ]
    cases_df = make_df(spark, "p double, mean double", cases)
    actual_df = cases_df.withColumn("k", poisson_quantile(F.col("p"), F.col("mean")))
    assert to_multiset(actual_df) == to_multiset(
        [(p, mean, reference_poisson_quantile(p, mean)) for p, mean in cases]
    )


def test_rates_scale_source_sizes_to_target_weights(spark):
    rows = [
        (1, "aaa", "a"),
        (2, "a", "a"),
        (3, "bb", None),
        (4, "cc", "c"),
        (5, None, "d"),
    ]
    weights = {"a": 1, None: 3, "d": 4, "absent": 5}
    docs_df = make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    rates_df = repetition_rates(docs_df, weights, epochs=2, size=F.length("text"))
    assert to_multiset(rates_df) == to_multiset(
        [
            ("a", 2, 4, 0.25, 1),
            (None, 1, 2, 0.75, 6),
            ("c", 1, 2, 0, 0),
            ("d", 1, 0, 0, 0),
        ]
    )


def test_temperature_flattens_source_weights(spark):
    docs_df = make_documents_df(
        spark, [(n, "", "b" if n else "a") for n in range(10)], SOURCE_DOCUMENT_SCHEMA
    )
    rates_df = repetition_rates(docs_df, temperature=2).select("source", "weight")
    assert sorted(collect_tuples(rates_df)) == [("a", 0.25), ("b", 0.75)]


def test_mixture_matches_weights_and_shuffles_with_single_exchange(spark):
    docs_df = skewed(spark)
    mixed_df = replicate(
        docs_df, repetition_rates(docs_df, {"hot": 2, "small": 5, None: 3})
    )
    plan = get_physical_plan(mixed_df)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)

    rows = collect_tuples(
        mixed_df.select("row.doc_id", "row.source", "copy", "copies", "shuffle_key")
    )
    source_counts = Counter(row[1] for row in rows)
    for source, expected_count in {"hot": 2000, "small": 5000, None: 3000}.items():
        assert abs(source_counts[source] - expected_count) < 4 * math.sqrt(
            expected_count
        )
    assert [row[4] for row in rows] == sorted(row[4] for row in rows)
    assert sum(prev_row[0] == row[0] for prev_row, row in pairwise(rows)) < 15
    copies_by_id = {row[0]: row[3] for row in rows}
    assert sorted((row[0], row[2]) for row in rows) == [
        (doc_id, copy)
        for doc_id in sorted(copies_by_id)
        for copy in range(copies_by_id[doc_id])
    ]
    small_source_copies = [
        copies_by_id.get(doc_id, 0) for doc_id in range(8, 10_000, 10)
    ]
    assert sum((n - 5) ** 2 for n in small_source_copies) / len(
        small_source_copies
    ) == pytest.approx(5, rel=0.2)


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    docs_df = skewed(spark)
    rates_df = repetition_rates(docs_df, temperature=2)
    baseline = collect_tuples(replicate(docs_df, rates_df).select("row.doc_id"))
    with nothing_fits_a_broadcast(spark):
        assert (
            collect_tuples(
                replicate(docs_df.repartition(5), rates_df).select("row.doc_id")
            )
            == baseline
        )
    assert (
        collect_tuples(replicate(docs_df, rates_df, seed=1).select("row.doc_id"))
        != baseline
    )


def test_edge_case_and_duplicate_rows_are_replicated_unchanged(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "x", None)
    ] * 2
    docs_df = make_documents_df(
        spark, [*rows, (9, generate_text(0, 50_000), "long")], SOURCE_DOCUMENT_SCHEMA
    )
    mixed_df = replicate(
        docs_df, repetition_rates(docs_df, {None: 1000, "long": 1}, epochs=1500)
    )
    assert mixed_df.select("row.*").dtypes == docs_df.dtypes
    row_counts = to_multiset(mixed_df.select("row.*"))
    assert set(row_counts) == set(collect_tuples(docs_df))
    assert all(
        n % 2 == 0 and n > 3000 for row, n in row_counts.items() if row[0] is None
    )


def test_empty_input_gives_empty_mixture_and_negative_weights_are_rejected(spark):
    docs_df = make_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert replicate(docs_df, repetition_rates(docs_df)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        repetition_rates(docs_df, {"a": -1})


def test_heavily_upsampled_source_is_repartitioned_before_replication(
    spark, monkeypatch
):
    rows = [(n, f"text {n}", "large" if n else "tiny") for n in range(5000)]
    docs_df = make_documents_df(spark, rows, "doc_id long, text string, source string")
    rates_df = repetition_rates(docs_df, {"tiny": 1, "large": 1})
    repartitioned_df = replicate(docs_df, rates_df).select("row.doc_id", "copy")
    monkeypatch.setattr("keelstream.llm.mixing._MAX_RATE_IN_PLACE", 10_000)
    in_place_df = replicate(docs_df, rates_df).select("row.doc_id", "copy")
    assert [
        "hashpartitioning(draw" in get_physical_plan(df)
        for df in (repartitioned_df, in_place_df)
    ] == [True, False]
    assert collect_tuples(repartitioned_df) == collect_tuples(in_place_df)
