"""Test PPM code lengths against a reference implementation, and accuracy on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keelstream.llm import language_id, ppm
from keelstream.llm.batches import flatten
from keelstream.llm.language_id import LanguageModel, code_lengths, filter_by_language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def build_context_tree(texts, order):
    data, offsets = flatten(pa.array(texts))
    ngrams = ppm.extract_ngrams(data, offsets, 0, len(data), order)
    return ppm.ContextTree(*np.unique(ngrams, return_counts=True), order)


def reference_ppm_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for sample in map(str.encode, training_texts):
        for pos, byte in enumerate(sample):
            for depth in range(min(order, pos) + 1):
                context_counts[sample[pos - depth : pos]][byte] += 1
    data, bits = (text or "").encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for depth in reversed(range(min(order, pos) + 1)):
            counts = context_counts[data[pos - depth : pos]]
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                bits -= math.log2(counts[byte] / total)
                break
            if counts:
                bits -= math.log2(len(counts) / total)
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4, 6])
@pytest.mark.parametrize("portion", [3, 1 << 20])
def test_code_lengths_match_reference_ppm_with_exclusion(monkeypatch, order, portion):
    monkeypatch.setattr(language_id, "_PORTION_BYTES", portion)
    training_texts = [
        generate_text(1, 300),
        "a",
        "",
        generate_text(2, 50, "bb"),
        "\x00\x00\x00",
    ]
    texts = [generate_text(3, 30), generate_text(4, 10, "cc"), *EDGE_CASE_TEXTS, "th"]
    actual = code_lengths(
        pa.array(texts), [build_context_tree(training_texts, order)], order
    ).ravel()
    assert actual == pytest.approx(
        [reference_ppm_bits(training_texts, text, order) for text in texts]
    )


def test_next_byte_probabilities_sum_to_one():
    tree = build_context_tree([generate_text(1, 300)], 3)
    for context in (b"", b"t", b"ing", b"zzz", b"zth"):
        ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, language), language)
        for n in range(30)
        for language in SYLLABLES
    ]
    rows += [
        (100, generate_text(0, 500, "cc"), None),
        (101, None, "aa"),
        (102, None, "without-text"),
    ]
    return LanguageModel.fit(
        make_documents_df(spark, rows, LABELLED_SCHEMA), documents_per_language=20
    )


def predict_languages(spark, model, texts):
    docs_df = make_documents_df(spark, enumerate(texts))
    predictions_df = docs_df.select(
        "doc_id", model.predict(docs_df.text).alias("found")
    )
    return [
        row[1:]
        for row in sorted(collect_tuples(predictions_df.select("doc_id", "found.*")))
    ]


def test_predicts_language_of_held_out_texts(spark, model):
    labels = [language for _ in range(40) for language in SYLLABLES]
    texts = [
        generate_text(1000 + n, 100_000 if n == 0 else 5, language)
        for n, language in enumerate(labels)
    ]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == ["aa", "bb", "cc"]
    assert [language for language, _, _ in predictions] == labels
    assert all(0.9 < score <= 1 and bit_rate < 4 for _, score, bit_rate in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(predict_languages(spark, model, [None, "", " \n", "12 ?! 😀"])) == {
        ("und", 0.0, None)
    }


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    texts = [
        generate_text(1, 20),
        generate_text(1, 20),
        generate_text(2, 20, "bb"),
        "совсем другой язык",
        None,
        "42",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    filtered_df = filter_by_language(docs_df, model, languages=["aa", "cc"])
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row[0] for row in collect_tuples(filtered_df)) == [0, 1]


def test_model_respects_max_grams_and_breaks_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark,
        [(1, generate_text(1, 200), "zz"), (2, generate_text(1, 200), "yy")],
        LABELLED_SCHEMA,
    )
    small_model = LanguageModel.fit(docs_df, max_grams=200)
    assert all(len(tree.levels[-1].grams) <= 100 for tree in small_model.trees.value)
    [(language, score, _)] = predict_languages(
        spark, small_model, [generate_text(2, 50)]
    )
    assert (language, score) == ("yy", pytest.approx(0.5))


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], LABELLED_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert predict_languages(spark, model, ["text"]) == [("und", 0.0, None)]
    assert filter_by_language(empty_df, model).isEmpty()
