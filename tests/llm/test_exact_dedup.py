"""Test exact deduplication and the Bloom filter that lets unique rows skip the shuffle."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelstream.llm import repeats
from keelstream.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from keelstream.llm.repeats import MAX_FILTER_BYTES, RepeatFilter
from tests.llm.support import make_documents_df, nothing_fits_a_broadcast, generate_text
from tests.support import to_multiset, collect_tuples

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    *[(5, "a b"), (3, "ab"), (4, "a\tb"), (9, "a b"), (10, "A b")],
    *[(1, None), (2, ""), (8, " \n\x0b\x0c\r")],
    *[(6, "twice"), (6, "twice"), (None, "twice")],
    *[(11, LONG_TEXT), (12, LONG_TEXT + "x"), (13, LONG_TEXT + " ")],
]
EXPECTED_GROUPS = [
    *[
        (5, 4, 3, False),
        (3, 4, 3, False),
        (4, 4, 3, True),
        (9, 9, 1, True),
        (10, 10, 1, True),
    ],
    *[(1, 8, 3, False), (2, 8, 3, False), (8, 8, 3, True)],
    *[(6, 6, 3, True), (6, 6, 3, False), (None, 6, 3, False)],
    *[(11, 13, 2, False), (12, 12, 1, True), (13, 13, 2, True)],
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    groups = collect_tuples(duplicate_groups(make_documents_df(spark, ROWS)))
    assert to_multiset([row[:4] for row in groups]) == to_multiset(EXPECTED_GROUPS)
    assert (5, 4, 3, False, hashlib.sha256(b"ab").hexdigest()) in groups


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    retained_ids = {
        doc_id for doc_id, _, _, is_retained in EXPECTED_GROUPS if is_retained
    }
    assert to_multiset(deduped_df) == to_multiset(
        list({row for row in collect_tuples(docs_df) if row[0] in retained_ids})
    )


def test_groups_are_correct_with_hot_key_and_saturated_filter(spark):
    docs_df = make_documents_df(
        spark, [(n, "hot" if n % 3 == 0 else f"text {n}") for n in range(30_000)]
    )
    with nothing_fits_a_broadcast(spark):
        groups = collect_tuples(
            duplicate_groups(docs_df, max_filter_bytes=1).drop("text_sha256")
        )
    expected = [
        (n, n, 1, True) if n % 3 else (n, 0, 10_000, n == 0) for n in range(30_000)
    ]
    assert sorted(groups) == expected


def test_empty_input_has_no_duplicates(spark):
    assert duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("max_bytes", "most_suspected"), [(MAX_FILTER_BYTES, 0.01), (1, 1.0)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_suspected
):
    keys_df = spark.range(50_000, numPartitions=5).select(
        (F.col("id") % 49_000).alias("key")
    )
    is_candidate = RepeatFilter(keys_df, F.col("key"), max_bytes=max_bytes).may_repeat(
        F.col("key")
    )
    candidate_keys = {key for (key,) in collect_tuples(keys_df.filter(is_candidate))}
    assert candidate_keys >= set(range(1000))
    assert len(candidate_keys) - 1000 <= most_suspected * 48_000


@pytest.mark.parametrize(
    ("repeated", "most_suspected"), [(0, 0), (1000, 0.01), (8000, 0.45)]
)
def test_false_positives_stay_bounded_when_input_far_exceeds_filter_size(
    spark, repeated, most_suspected
):
    num_distinct = 100_000 - repeated
    keys_df = spark.range(100_000, numPartitions=5).select(
        (F.col("id") % num_distinct).alias("key")
    )
    is_candidate = RepeatFilter(keys_df, F.col("key"), max_bytes=2048).may_repeat(
        F.col("key")
    )
    candidate_keys = {key for (key,) in collect_tuples(keys_df.filter(is_candidate))}
    assert candidate_keys >= set(range(repeated))
    assert len(candidate_keys) - repeated <= most_suspected * (num_distinct - repeated)


def test_drop_duplicates_keeps_same_rows_with_undersized_filter(spark):
    docs_df = make_documents_df(spark, ROWS)
    assert to_multiset(
        drop_exact_duplicates(docs_df, max_filter_bytes=1)
    ) == to_multiset(drop_exact_duplicates(docs_df))


def test_fold_flags_only_bits_set_at_least_twice():
    rng = np.random.default_rng(0)
    word_indices = rng.integers(0, 40, 300).astype(np.uint64)
    masks = np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    expected = {}
    for word_index, mask in zip(word_indices.tolist(), masks.tolist()):
        seen_once, seen_twice = expected.get(word_index, (0, 0))
        expected[word_index] = (seen_once | mask, seen_twice | (seen_once & mask))
    folded = repeats._fold(word_indices, masks, np.zeros_like(masks))
    assert {
        word_index: (seen_once, seen_twice)
        for word_index, seen_once, seen_twice in folded.T.tolist()
    } == expected
