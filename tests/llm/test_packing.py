"""Test that harmonic packing keeps every token, respects the length limit and adds little padding."""

import random
from collections import defaultdict

import numpy as np
import pytest

from keelstream.llm.packing import (
    HarmonicBins,
    Piece,
    split_lengths,
    pack_sequences,
    explode_pieces,
)
from keelstream.llm.tokens import Vocabulary, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    token_ids,
)
from tests.support import get_physical_plan, collect_tuples

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, tokenizer_file(TOKENIZER_FILE), 1)


@pytest.mark.parametrize(
    ("length", "slack", "pieces"),
    [
        (1, 16, [1]),
        (2048, 16, [2048]),
        (2032, 16, [2032]),
        (1500, 16, [1024, 409, 67]),
        (4097, 16, [2048, 2048, 1]),
        (3548, 2048, [2048, 1500]),
    ],
)
def test_documents_are_split_at_size_class_boundaries(length, slack, pieces):
    assert list(split_lengths(length, 2048, slack)) == pieces


def test_bin_closes_at_piece_count_of_its_size_class():
    bins = HarmonicBins(12)
    closed_bins = [
        s
        for n in (5, 4, 7, 6, 4, 3, 4, 5, 2)
        for s in bins.add(Piece(0, n, 0, np.ones(n)))
    ]
    assert [[len(piece.ids) for piece in pieces] for pieces in closed_bins] == [
        [7],
        [5, 6],
        [4, 4, 4],
    ]
    assert [[len(piece.ids) for piece in pieces] for pieces in bins.drain()] == [
        [5, 3, 2]
    ]


def test_every_token_is_packed_exactly_once(spark, vocabulary):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(n, rng.randrange(900)) for n in range(600)),
    ]
    sequences_df = pack_sequences(
        make_documents_df(spark, enumerate(texts)), vocabulary
    )
    assert "Exchange" not in get_physical_plan(sequences_df)
    pieces = explode_pieces(sequences_df).toArrow().to_pylist()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["token_ids"], "<u4"
        ).tolist()
    assert tokens_by_doc == dict(enumerate(map(token_ids(TOKENIZER_FILE), texts)))
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)
    assert (
        dict(collect_tuples(sequences_df.select("sequence_id", "n_tokens")))
        == sequence_lengths
    )


@pytest.mark.parametrize(
    ("copies", "expected"), [(0, []), (3, [(3, 13)]), (4, [(4, 0)])]
)
def test_duplicate_rows_are_all_packed_and_power_of_two_lengths_are_not_padded(
    spark, vocabulary, copies, expected
):
    docs_df = make_documents_df(spark, [(None, None)] * copies).coalesce(1)
    assert (
        collect_tuples(
            pack_sequences(docs_df, vocabulary, 16).select("n_tokens", "padding")
        )
        == expected
    )
