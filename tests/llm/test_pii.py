"""Test PII detection: base spans against reference regexes, and spans added by weak supervision.

Every name, address, number and key in this file is synthetic test data.
"""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelstream.llm import pii, weak_supervision
from keelstream.llm.pii import find_personal_data
from tests.llm.brute_force import reference_base_spans
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_physical_plan

FRAGMENTS = [
    *" .-@+_()\n😀éa0",
    *[
        "a@b.c",
        "x.y@mail.example",
        "10.0.0.255",
        "1.2.3.256",
        "0000001.2.3.4",
        "25",
        "555",
    ],
    *["4111 1111 1111 1111", "4111111111111112", "30569309025904", "+1 (212) 555-0100"],
]
EXTENDED_PII_CASES = [
    ("Please call (212) 555-0147 today.", "local_phone", "(212) 555-0147"),
    ("Her SSN is 219-09-9999.", "ssn", "219-09-9999"),
    ("Pay to DE89 3704 0044 0532 0130 00 soon.", "iban", "DE89 3704 0044 0532 0130 00"),
    ("He was born on 1980-02-29 there.", "birth_date", "1980-02-29"),
    ("It lies at 12 Maple Street, they say.", "street_address", "12 Maple Street"),
    ('token = "0123456789abcdef0123456789abcdef"', "secret", "0123456789abcdef" * 2),
    ("Ask jo [at] example [dot] org.", "spelled_email", "jo [at] example [dot] org"),
    ("Yesterday Alice Quorn came.", "name", "Alice Quorn"),
    ("Dear Zorblax Quux, welcome.", "name", "Zorblax Quux"),
]
NON_PII_TEXTS = [
    "Order 212-555-0147 was sent on 2024-01-02 from New York by Quiet Harbour.",
    "See commit 0123456789abcdef0123456789abcdef and DE00 3704 0044 0532 0130 00.",
    "card 4111111111111112 and ip 1.2.3.256",
    generate_text(0, 2000),
    *EDGE_CASE_TEXTS,
]
PATHOLOGICAL_TEXTS = [
    "1" * 300_000,
    "a" * 300_000 + "@",
    "a@" + "b." * 100_000 + "c",
    "a@b.c " * 65_536,
]


def generate_fuzz_texts():
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]


@pytest.fixture(scope="module")
def spans_of(spark):
    texts = [
        *generate_fuzz_texts(),
        *(text for text, _, _ in EXTENDED_PII_CASES),
        *NON_PII_TEXTS,
        *PATHOLOGICAL_TEXTS,
    ]
    texts.append("Call +1 (212) 555-0100.")
    spans_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(spans_df))
    return {
        texts[row["doc_id"]]: row["spans"] for row in spans_df.toArrow().to_pylist()
    }


def test_base_spans_match_reference_regexes(spans_of):
    for text in generate_fuzz_texts():
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans_of[text]
            if span["base"]
        ]
        assert base_spans == reference_base_spans(text)


@pytest.mark.parametrize(("text", "kind", "value"), EXTENDED_PII_CASES)
def test_classifier_adds_spans_supported_by_labeling_functions(
    spans_of, text, kind, value
):
    assert [
        (span["kind"], text[span["start"] : span["end"]]) for span in spans_of[text]
    ] == [(kind, value)]


def test_clean_texts_and_near_misses_have_no_spans(spans_of):
    assert [spans_of[text] for text in NON_PII_TEXTS] == [[]] * len(NON_PII_TEXTS)


def test_match_inside_base_span_is_not_reported_again(spans_of):
    assert [span["kind"] for span in spans_of["Call +1 (212) 555-0100."]] == ["phone"]


def test_handles_long_character_runs_and_many_matches(spans_of):
    assert [len(spans_of[text]) for text in PATHOLOGICAL_TEXTS] == [0, 0, 1, 65_536]
    assert [span["start"] for span in spans_of[PATHOLOGICAL_TEXTS[3]]] == list(
        range(0, 6 * 65_536, 6)
    )


def test_prefix_sums_are_correct_for_varying_array_lengths(spark):
    array_col = F.slice(F.sequence(F.lit(1), F.lit(70)), 1, F.col("id").cast("int"))
    for values, prefix_sums in (
        spark.range(70).select(array_col, pii._prefix_sums(array_col)).collect()
    ):
        assert prefix_sums == list(accumulate(values, initial=0))


@pytest.mark.parametrize("copies", [0, 2])
def test_returns_one_output_row_per_input_row(spark, copies):
    rows = find_personal_data(
        make_documents_df(spark, [(None, "a@b.c")] * copies)
    ).collect()
    assert [(row.doc_id, len(row.spans)) for row in rows] == [(None, 1)] * copies


def test_label_model_recovers_accuracies_without_ground_truth_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = weak_supervision.estimate_accuracies(patterns, counts)
    assert estimates == pytest.approx(accuracies, abs=0.02)

    soft_labels = weak_supervision.posterior(patterns, estimates)
    weights = weak_supervision.fit_logistic(patterns.astype(float), soft_labels, counts)
    prediction_accuracies = [
        (np.sign(votes @ w) == true_labels[:, 0]).mean() for w in (weights, np.ones(5))
    ]
    assert prediction_accuracies[0] > prediction_accuracies[1] + 0.05
