"""Test the predefined plans on the sample tables against SQL or pure-Python references."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from keelstream.llm import plans, plans_sql
from tests.llm.brute_force import reference_base_spans, reference_simhash_groups
from tests.llm.support import token_ids
from tests.support import to_multiset, require_sample_tables, collect_tuples


@pytest.fixture(scope="module")
def data_dir():
    return require_sample_tables("sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def checksum(tokens):
    return zlib.crc32(np.array(tokens, "<u4").tobytes())


def test_exact_duplicate_groups_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(plans_sql.EXACT_DUPLICATE_GROUPS).to_arrow_table()
    actual_df = plans.exact_duplicate_groups(spark, data_dir)
    assert (actual_df.columns, to_multiset(actual_df)) == (
        expected.column_names,
        to_multiset(expected),
    )


def test_pii_counts_and_digests_match_reference_base_spans(spark, data_dir, docs):
    def build_expected_row(doc):
        spans = reference_base_spans(doc["text"])
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return (
            doc["doc_id"],
            *(counts[kind] for kind in ("email", "ip", "card", "phone")),
            digest,
        )

    actual_df = plans.personal_data_spans(spark, data_dir).drop("spans")
    assert sorted(collect_tuples(actual_df)) == list(map(build_expected_row, docs))


def test_matches_only_documents_with_license_notice(spark, data_dir, docs):
    keywords = ("license", "rights reserved")
    expected_ids = [
        doc["doc_id"]
        for doc in docs
        if any(keyword in doc["text"].lower() for keyword in keywords)
    ]
    assert expected_ids
    assert (
        sorted(
            {row[0] for row in collect_tuples(plans.license_matches(spark, data_dir))}
        )
        == expected_ids
    )


def test_token_file_index_reports_offset_and_checksum_per_document(
    spark, data_dir, docs
):
    encoded_docs = list(
        map(token_ids("word_bpe_49k.json"), (doc["text"] for doc in docs))
    )
    entries = zip(docs, accumulate(map(len, encoded_docs), initial=0), encoded_docs)
    expected = [
        (doc["doc_id"], start, len(tokens), checksum(tokens))
        for doc, start, tokens in entries
    ]
    assert sorted(collect_tuples(plans.token_file_index(spark, data_dir))) == expected


def test_packed_piece_checksums_match_token_ids(spark, data_dir, docs):
    encode = token_ids("byte_bpe_50k.json")
    tokens_by_doc = {doc["doc_id"]: encode(doc["text"]) for doc in docs}
    pieces = collect_tuples(plans.packed_pieces(spark, data_dir))
    assert sum(piece[2] for piece in pieces) == sum(map(len, tokens_by_doc.values()))
    for doc_id, start, length, crc, *_ in pieces:
        assert crc == checksum(tokens_by_doc[doc_id][start : start + length])


def test_predicts_language_of_held_out_documents(spark, data_dir, docs):
    predictions = sorted(collect_tuples(plans.language_predictions(spark, data_dir)))
    is_held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    assert [row[1] for row in predictions] == is_held_out
    is_correct = [
        row[2] == doc["lang"] for row, doc in zip(predictions, docs) if row[1]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_simhash_groups_match_brute_force(spark, data_dir, docs):
    expected = reference_simhash_groups([(doc["doc_id"], doc["text"]) for doc in docs])
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert sorted(collect_tuples(plans.simhash_groups(spark, data_dir))) == expected_hex


@pytest.mark.parametrize(
    ("plan", "table"),
    [(plans.warc_revisits, "pages"), (plans.embedding_groups, "embeddings")],
)
def test_returns_one_output_row_per_input_row(spark, data_dir, plan, table):
    ids = pq.read_table(f"{data_dir}/{table}.parquet").column(0).to_pylist()
    assert sorted(row[0] for row in collect_tuples(plan(spark, data_dir))) == sorted(
        ids
    )


def test_mixture_size_approximates_corpus_size(spark, data_dir, docs):
    assert plans.source_mixture(spark, data_dir).count() == pytest.approx(
        len(docs), rel=0.25
    )
