"""Test word hashes, edit distances and corpus-wide key counts against plain Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.distinct_texts import DistinctTexts
from forecourt.llm.words import edit_distance, infix_edit_distance, tokenize_words
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=80)


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉİ1 ,\n_日の🙂\u0301\x00", max_size=30), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets, starts, ends = tokenize_words(texts)
    expected = [word for text in texts for word in plain.words(text)]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    for text, low, high in zip(texts, offsets, offsets[1:]):
        assert hashes[low:high].tolist() == tokenize_words([text]).hashes.tolist()
        span_words = [plain.words(text[starts[i] : ends[i]]) for i in range(low, high)]
        assert span_words == [[word] for word in expected[low:high]]


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_edit_distances_match_reference(query, source):
    assert edit_distance(query, source) == plain.edit_distance(query, source)
    assert not query or infix_edit_distance(query, source) == plain.edit_distance(
        query, source, True
    )


def test_key_counts_span_blocks_and_count_duplicate_texts_once(spark):
    rows = edge_case_rows(500) + [(n, random_text(n % 50, 40)) for n in range(120)]

    def extract_keys(strings: pa.Array) -> np.ndarray:
        return tokenize_words(strings.to_pylist()).hashes

    def build_counts_batch(batch: pa.RecordBatch, lookup_counts) -> pa.RecordBatch:
        keys = extract_keys(batch["text"])
        return pa.record_batch(
            {"key": keys.view(np.int64), "count": lookup_counts(keys)}
        )

    texts = DistinctTexts.of(make_documents_df(spark, rows), block_bytes=1000)
    keys = (
        extract_keys(pa.array({text or "" for _, text in rows})).view(np.int64).tolist()
    )
    expected = Counter(keys)
    counts_df = texts.with_key_counts(
        extract_keys, build_counts_batch, "key long, count double"
    )
    assert texts.blocks > 15
    assert to_multiset(counts_df) == to_multiset((key, expected[key]) for key in keys)
