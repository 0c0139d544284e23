"""Test chunked token counts against encoding each text in a single call."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import to_multiset, make_documents_df, edge_case_rows

# Fragments whose tokenization depends on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    *"a the ' 's 'll l s ! | < 7 42 İ Σ é e 日 🙂".split(),
    *[
        " ",
        "  ",
        "\n",
        "\v",
        "\x1c",
        "\u00a0",
        "\u0301",
        "\u0323",
        "\u0338",
        "\u1100",
        "\u1161",
    ],
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "x" * 70,
        " " * 90,
        "!" * 50,
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counter(request, vocabularies):
    return TokenCounter(
        (vocabularies / request.param).read_text(), chunk=96, overlap=24
    )


def count_tokens_unchunked(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(0, 150))
def test_chunk_boundaries_do_not_change_token_count(counter, rng, n_fragments):
    text = "".join(
        rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 12)), k=n_fragments)
    )
    assert counter.count(pa.array([text])).to_pylist() == [
        count_tokens_unchunked(counter.tokenizer, text)
    ]


def test_overlap_expands_only_around_very_long_word(counter, monkeypatch):
    chunk_sizes, original_encode = [], counter._encode
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda text, start, end: chunk_sizes.append(end - start)
        or original_encode(text, start, end),
    )
    text = "some words " * 500 + "z" * 600 + " more words" * 500
    assert counter.spliced(text) == count_tokens_unchunked(counter.tokenizer, text)
    assert 600 < max(chunk_sizes) < len(text) / 4
    assert sorted(chunk_sizes)[len(chunk_sizes) // 2] == counter.chunk


def test_handles_edge_case_rows(spark, vocabularies):
    path = str(vocabularies / queries.COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = edge_case_rows()
    counts_df = count_tokens(make_documents_df(spark, rows), path).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, count_tokens_unchunked(tokenizer, text)) for doc_id, text in rows
    )


def test_job_matches_tokenizers_library_on_sample(
    spark, medium, sample_docs, vocabularies
):
    tokenizer = Tokenizer.from_file(str(vocabularies / queries.COUNTING_TOKENIZER))
    expected_counts = [
        (doc_id, len(text.encode()), count_tokens_unchunked(tokenizer, text))
        for doc_id, text in sample_docs
    ]
    assert to_multiset(queries.token_counts(spark, medium)) == to_multiset(
        (*row, row[2] > 2048) for row in expected_counts
    )
