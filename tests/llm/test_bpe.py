"""Tests that the trie-based BPE encoder and the decoder match the ``tokenizers`` library."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers.models import BPE

from riskframe.llm import tokenizer_files
from riskframe.llm.bpe import (
    BytePairCodec,
    Decoder,
    Encoder,
    MergeTable,
    decode_documents,
    encode_documents,
)
from riskframe.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    make_edited_text,
    generate_words,
    edge_case_text_strategy,
    add_clashing_columns,
)
from tests.support import rows

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@pytest.fixture(scope="module")
def tokenizer(library_tokenizer):
    return library_tokenizer(TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def decoder(tokenizer):
    return Decoder(tokenizer.to_str())


@deterministic_settings
@given(texts=strategies.lists(edge_case_text_strategy, min_size=1, max_size=3))
def test_encoding_matches_library_and_round_trips(tokenizer, encoder, decoder, texts):
    encoded = encoder(pa.array(texts))
    assert encoded.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoder(encoded).to_pylist() == texts


@deterministic_settings
@given(
    ids=strategies.lists(
        strategies.integers(90, 260) | strategies.integers(50_250, 50_260), max_size=12
    )
)
def test_decoding_matches_library_for_invalid_utf8_and_unknown_ids(
    tokenizer, decoder, ids
):
    decoded = decoder(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_encoding_matches_library_for_entire_vocabulary(tokenizer, encoder):
    text = tokenizer.decode(
        list(range(tokenizer.get_vocab_size())), skip_special_tokens=False
    )
    assert encoder(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_encoding_matches_library_for_overlapping_tied_and_unreachable_merges():
    merges = [
        ("b", "c"),
        ("a", "a"),
        ("a", "b"),
        ("ab", "c"),
        ("aa", "a"),
        ("c", "a"),
        ("aa", "aa"),
        ("bc", "aaa"),
    ]
    vocabulary = {text: n for n, text in enumerate([*"abc", *map("".join, merges)])}
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("abc", repeat=length)
    ]
    reference_bpe = BPE(vocabulary, merges)
    expected = {
        word: [token.id for token in reference_bpe.tokenize(word)] for word in words
    }
    assert MergeTable(vocabulary, merges).encode_words(words) == expected


def test_shared_prefix_is_computed_once(monkeypatch):
    merge_table = MergeTable({"a": 0, "b": 1}, [])
    prefixes = []
    original_extend = merge_table._extend

    def spy_extend(word, end, last_tokens, open_starts):
        prefixes.extend(word[:depth] for depth in range(len(last_tokens), end + 1))
        original_extend(word, end, last_tokens, open_starts)

    monkeypatch.setattr(merge_table, "_extend", spy_extend)
    merge_table.encode_words(["abab", "abaa", "ab", "b"])
    assert sorted(prefixes) == ["a", "ab", "aba", "abaa", "abab", "b"]


def test_full_cache_recomputes_uncached_pieces(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "_MEMO_BYTES", 10)
    cache_misses = []
    cache = tokenizer_files.PieceCache(
        lambda pieces: cache_misses.extend(pieces) or list(map(len, pieces)),
        pa.int32(),
        2,
    )
    for pieces in (["ccc", "a", "bb"], ["dddd", "a"], ["bb", "dddd"]):
        assert cache(pa.array(pieces)).to_pylist() == list(map(len, pieces))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "dddd"]


def test_edge_case_and_long_documents_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_edited_text(generate_words(1, 50_000)),
        "".join(generate_words(2, 20_000)),
    ]
    codec = BytePairCodec(spark, TRAINING_TOKENIZER)
    encoded_df = encode_documents(
        add_clashing_columns(documents(spark, texts), "token_ids").coalesce(2), codec
    )
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [(n, ids[n], len(ids[n]), text or "") for n, text in enumerate(texts)]
    assert (
        rows(
            decode_documents(encoded_df, codec),
            "doc_id",
            "token_ids",
            "n_tokens",
            "text",
        )
        == expected
    )
    assert_clashing_columns_preserved(encoded_df)
    assert (
        rows(decode_documents(encode_documents(documents(spark, []), codec), codec))
        == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, COUNTING_TOKENIZER)
