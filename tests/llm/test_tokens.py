"""Tests that word-level encoding produces the same token IDs as full-text encoding."""

import json
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from keelstream.llm import tokens
from keelstream.llm.tokens import Encoder, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, token_ids

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  .,!?'\"<|>asT1éΣİ×́語😀",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def encoders(name):
    return Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), 1
    ), token_ids(name)


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        text_ids.tolist()
        for _, ids, offsets in chunks
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_random_text_matches_reference_tokenizer(name, texts):
    encoder, reference_encode = encoders(name)
    assert encode_texts(encoder, texts) == [reference_encode(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_small_chunk_and_cache_sizes_do_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(tokens, "_WORDS_PER_PAGE", 20)
    encoder, reference_encode = encoders(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 30 * n, "bb").title() for n in range(12)),
        "x" * 5000,
    ]
    assert encode_texts(encoder, texts) == [reference_encode(text) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(tokenizer_file(TOKENIZER_FILES[1])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encode_texts(Encoder(json.dumps(config), 1), [text]) == [[*expected, 1]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_uncached_alphabetic_words_skip_per_word_normalization_and_splitting(name):
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"), 1)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    texts = [
        generate_text(1, 300),
        generate_text(2, 300, "bb").title(),
        generate_text(3, 300, "cc").upper() + " Слово x1",
    ]
    reference_encode = token_ids(name)
    assert encode_texts(encoder, texts) == [reference_encode(text) for text in texts]
    calls = encoder._tokenizer.encode_batch_fast.call_args_list
    assert [word for call in calls for word in call.args[0]] == [" x1"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_characters_match_reference_tokenizer_at_any_word_position(name):
    encoder, reference_encode = encoders(name)
    texts = [f"{c} {c}he T{c}e\nÜb{c} {c}{c}\tЖ{c}Σ" for c in map(chr, range(0x600))]
    assert encode_texts(encoder, texts) == [reference_encode(text) for text in texts]


@pytest.mark.parametrize(
    "rule",
    [
        normalizers.Replace("the", "a"),
        normalizers.Sequence(
            [normalizers.NFD(), normalizers.Replace(Regex("in[gk]"), "")]
        ),
        normalizers.Sequence([normalizers.NFKD(), normalizers.StripAccents()]),
        normalizers.NFD(),
        pre_tokenizers.Split("her", "isolated"),
        pre_tokenizers.Split(Regex(r" ?\p{Lu}*\p{Ll}+"), "isolated"),
        pre_tokenizers.Split(Regex(r" ?\p{L}{1,13}"), "isolated"),
        "ather",
    ],
)
def test_applies_tokenizer_rules_within_words(rule):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[1]))
    if isinstance(rule, normalizers.Normalizer):
        tokenizer.normalizer = rule
    elif isinstance(rule, pre_tokenizers.PreTokenizer):
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [rule, tokenizer.pre_tokenizer]
        )
    else:
        tokenizer.add_tokens([rule])
    text = "gathering YouTube cafés internationalization"
    assert encode_texts(Encoder(tokenizer.to_str(), 1), [text]) == [
        [*tokenizer.encode(text).ids, 1]
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_hash_collisions_do_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 500)
    monkeypatch.setattr(tokens, "_SLOT_BITS", 5)
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"), 1)
    # Start near the 32-bit limit so the word indices wrap around during this test.
    encoder._learned = (1 << 32) - 100
    texts = [generate_text(n % 4, 60, "cc") for n in range(12)]
    reference_encode = token_ids(name)
    assert encode_texts(encoder, texts) == [reference_encode(text) for text in texts]


def test_cached_words_are_reused_in_a_different_context(monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_PER_PAGE", 2)
    encoder = Encoder(
        Path(tokenizer_file(TOKENIZER_FILES[0])).read_text(encoding="utf-8"), 1
    )
    encode_texts(encoder, [" one two"])
    encode_texts(encoder, [" a incomprehensibilities"])
    encoder._tokenize = Mock(wraps=encoder._tokenize)
    text = " incomprehensibilities two new a one"
    assert encode_texts(encoder, [text]) == [token_ids(TOKENIZER_FILES[0])(text)]
    encoder._tokenize.assert_called_once_with([" new"])
