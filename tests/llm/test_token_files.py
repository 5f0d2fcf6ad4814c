"""Test token file round trips and the Elias-Fano encoding of document offsets."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelstream.llm.elias_fano import EliasFano
from keelstream.llm.token_files import Shard, read_token_files, write_token_files
from keelstream.llm.tokens import Vocabulary, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    token_ids,
)
from tests.support import collect_tuples

TOKENIZER_FILE = "word_bpe_49k.json"


def read_token_rows(folder):
    rows = sorted(collect_tuples(read_token_files(folder)), key=lambda row: row[1])
    return [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20)).map(sorted))
def test_select_returns_every_value(values):
    encoded, end_offset = EliasFano.from_bytes(
        EliasFano.encode(values).to_bytes() + b"more"
    )
    assert encoded.select(np.arange(len(values))).tolist() == values
    assert end_offset == len(encoded.to_bytes())


def test_encoded_offsets_use_near_optimal_space():
    lengths = np.random.default_rng(0).geometric(1 / 1300, 100_000)
    lengths[500] = 3_000_000
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets)
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.2 + math.log2(
        offsets[-1] / len(offsets)
    )


def test_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


def test_documents_round_trip_in_doc_id_order(spark, folder, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(n, n) for n in range(200)),
    ]
    rows = [
        (-(2**63), "first"),
        *zip(range(-50, 5000, 7), texts),
        *[(2**63 - 1, "twice")] * 2,
    ]
    rows.append((None, "without an id"))
    docs_df = make_documents_df(spark, random.Random(0).sample(rows, len(rows)))
    manifest_df = write_token_files(
        docs_df, Vocabulary.load(spark, tokenizer_file(TOKENIZER_FILE), 1), folder, 16
    )
    (tmp_path / "shard-00000-lostattempt.ids").write_bytes(b"left by a task that died")

    encoded_docs = list(map(token_ids(TOKENIZER_FILE), (text for _, text in rows)))
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert read_token_rows(folder) == [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, encoded_docs)
    ]

    shard_names = [
        name for (name,) in collect_tuples(manifest_df.orderBy("shard").select("name"))
    ]
    assert len(shard_names) > 10
    all_tokens = np.concatenate(
        [np.fromfile(tmp_path / f"{name}.ids", "<u2") for name in shard_names]
    )
    assert all_tokens.tolist() == [token for tokens in encoded_docs for token in tokens]
    shard = Shard(f"{tmp_path}/{shard_names[0]}")
    assert shard.token_ids(*shard.offsets(4, 5).tolist()).tolist() == encoded_docs[4]


def test_hot_and_null_doc_ids_are_split_across_shards_in_order(spark, folder):
    doc_ids = [[n, 100, None][n % 3] for n in range(900)]
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {n}") for n, doc_id in enumerate(doc_ids)]
    )
    manifest_df = write_token_files(
        docs_df, Vocabulary.load(spark, tokenizer_file(TOKENIZER_FILE), 1), folder, 50
    )
    assert (
        max(size for (size,) in collect_tuples(manifest_df.select("documents"))) <= 110
    )
    expected_ids = (
        sorted(doc_id for doc_id in doc_ids if doc_id is not None) + [None] * 300
    )
    assert [row[0] for row in read_token_rows(folder)] == expected_ids


def test_token_ids_exceeding_uint16_are_stored_as_uint32(spark, folder):
    vocabulary = Vocabulary.load(spark, tokenizer_file(TOKENIZER_FILE), 70_000)
    write_token_files(make_documents_df(spark, [(None, None)]), vocabulary, folder)
    assert read_token_rows(folder) == [(None, 0, 1, [70_000])]


def test_empty_input_writes_no_shards(spark, folder):
    vocabulary = Vocabulary.load(spark, tokenizer_file(TOKENIZER_FILE), 1)
    assert write_token_files(make_documents_df(spark, []), vocabulary, folder).isEmpty()
    assert read_token_rows(folder) == []
