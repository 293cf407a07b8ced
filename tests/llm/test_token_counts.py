"""Tests that chunked token counting matches the reference tokenizer run on the full text."""

from functools import cache
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings

from riskframe.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from riskframe.llm.token_counts import TokenCounter, count_tokens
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


@pytest.fixture(scope="module")
def tokenizer_and_counter(library_tokenizer):
    @cache
    def load(name, chunk_size, overlap):
        tokenizer = library_tokenizer(name)
        return tokenizer, TokenCounter(tokenizer.to_str(), chunk_size, overlap)

    return load


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (23, 4), (10_000, 64)])
@settings(deadline=None, derandomize=True, database=None)
@given(text=edge_case_text_strategy)
def test_chunked_tokenization_preserves_token_ids(
    tokenizer_and_counter, name, chunk, overlap, text
):
    tokenizer, counter = tokenizer_and_counter(name, chunk, overlap)
    expected_ids = tokenizer.encode(text * 5, add_special_tokens=False).ids
    assert list(chain.from_iterable(counter.spliced_ids(text * 5))) == expected_ids
    assert counter(pa.array(["", text * 5])).to_pylist() == [0, len(expected_ids)]


def test_overlap_grows_for_very_long_word_then_resets(tokenizer_and_counter):
    tokenizer, counter = tokenizer_and_counter(COUNTING_TOKENIZER, 200, 32)
    text = "the " * 500 + "".join(generate_words(1, 400)) + " the" * 3_000
    chunks = list(counter.spliced_ids(text))
    assert (
        list(chain.from_iterable(chunks))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert (
        len(chunks[0]) < 70 and len(chunks[-2]) < 70 and max(map(len, chunks)) > 1_000
    )


def test_counts_tokens_in_edge_case_and_very_long_documents(spark, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_edited_text(generate_words(2, 100_000)),
        " " * 40_000,
    ]
    tokenizer = library_tokenizer(COUNTING_TOKENIZER)
    counts_df = count_tokens(
        add_clashing_columns(documents(spark, texts), "N_Tokens").coalesce(2),
        COUNTING_TOKENIZER,
    )
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        (
            n,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for n, text in enumerate(texts)
    ]
    assert_clashing_columns_preserved(counts_df)
    assert rows(count_tokens(documents(spark, []), COUNTING_TOKENIZER)) == []


def test_ignores_truncation_and_padding_in_tokenizer_file(
    spark, library_tokenizer, tmp_path
):
    tokenizer = library_tokenizer(COUNTING_TOKENIZER)
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=2)
    tokenizer.save(str(tmp_path / "limited.json"))
    counts_df = count_tokens(
        documents(spark, ["a", "a b c"]).coalesce(1),
        (tmp_path / "limited.json").as_uri(),
    )
    assert rows(counts_df, "n_tokens") == [(1,), (3,)]
