"""Test that license scans detect intact and modified templates without false positives."""

import random
import re

import pytest

from keelstream.llm.license_templates import standard_templates
from keelstream.llm.licenses import ScanConfig, find_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, get_physical_plan, collect_tuples


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def make_shingles(text):
    return set(zip(split_words(text), split_words(text)[1:], split_words(text)[2:]))


def test_detects_standard_templates_at_each_offset_without_extra_matches(spark):
    cases = [
        (name, text, offset)
        for name, text in standard_templates()
        for offset in (0, 5, 10, 19)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, offset)}\n{text.upper() if n % 2 else text}\n{generate_text(-n, n % 9)}",
        )
        for n, (_, text, offset) in enumerate(cases)
    ]
    matches_df = find_licenses(make_documents_df(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    assert sorted(collect_tuples(matches_df.drop("shared_shingles"))) == [
        (n, name, 1.0, offset, offset + len(split_words(text)))
        for n, (name, text, offset) in enumerate(cases)
    ]


def test_modified_templates_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    # Synthetic templates of varying length, with too many shingles to index in one batch.
    templates = [
        (f"terms-{size}", generate_text(size, size, "bb")) for size in (8, 15, 40, 150)
    ]
    rows, expected = [], []
    for doc_id in range(400):
        name, text = templates[doc_id % 4]
        modified_words = [
            word if rng.random() > 0.07 else "changed" for word in text.split()
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id % 37),
                        *modified_words,
                        generate_text(-doc_id, 30),
                    ]
                ),
            )
        )
        containment = len(make_shingles(text) & make_shingles(rows[-1][1])) / len(
            make_shingles(text)
        )
        if containment >= 0.8:
            expected.append((doc_id, name, pytest.approx(containment)))
    matches_df = find_licenses(
        make_documents_df(spark, rows), templates, index_shingles=150
    )
    assert 100 < len(expected) < 300
    assert (
        sorted(collect_tuples(matches_df.select("doc_id", "license", "containment")))
        == expected
    )


def test_handles_edge_case_rows_and_ignores_fragmented_templates(spark):
    mit_words = dict(reversed(standard_templates()))["MIT"].split()
    fragments = (" ".join(mit_words[start : start + 22]) for start in range(0, 90, 20))
    fragmented_text = f" {generate_text(0, 400)} ".join(fragments)
    notice = "Released under the MIT License."
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, fragmented_text]),
        (20, notice),
        (20, notice),
        (None, notice),
    ]
    rows.append(
        (21, f"{notice} {generate_text(1, 30_000)} {notice} All rights reserved.")
    )
    matches_df = find_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "license", "start_word"
    )
    rights_reserved_match = (21, "LicenseRef-All-Rights-Reserved", 30_010)
    assert to_multiset(matches_df) == to_multiset(
        [(20, "MIT", 1), (None, "MIT", 1), (21, "MIT", 1), rights_reserved_match]
    )


def test_empty_input_has_no_matches_and_too_short_templates_are_rejected(spark):
    assert find_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="shingles"):
        find_licenses(make_documents_df(spark, []), [("short", "two words")])


@pytest.mark.parametrize(
    "scan", [ScanConfig(), ScanConfig(0.5, 0.99, window=6, stride=2, max_rows=2)]
)
def test_banding_meets_target_collision_probability(scan):
    sizes = range(1, 300)
    for size, (rows_per_band, num_bands) in zip(sizes, scan.banding(sizes)):
        assert (
            1 - (1 - scan.similarity(size) ** rows_per_band) ** num_bands
            >= scan.collision_probability
        )


def test_longer_templates_use_more_rows_per_band():
    assert ScanConfig().banding([1, 3, 100]) == [(1, 52), (2, 46), (3, 29)]
