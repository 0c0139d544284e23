"""Test merged BWT shards and byte-level dedup against a brute-force index of all byte windows."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import arrays, burrows_wheeler, corpus, queries, repeated_bytes
from forecourt.llm.repeated_bytes import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_text,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(
    bytes
)


def run_byte_dedup(spark, rows, *args):
    results = remove_repeated_bytes(make_documents_df(spark, rows), *args).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(row.spans), bytes(row.kept)) for row in results
    )


def test_bwt_of_banana():
    (shard,) = burrows_wheeler.build_bwt_shards(
        *arrays.to_byte_buffer(pa.array(["banana"]))
    )
    assert shard.symbols.tobytes() == b"annb\xffaa"
    assert shard.positions.tolist() == [6, 5, 3, 1, 0, 4, 2]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=12),
    st.integers(1, 8),
    st.integers(1, 80),
)
def test_merged_shards_return_repeats_in_sorted_order(strings, length, shard_size):
    data, offsets = arrays.to_byte_buffer(pa.array(strings))
    starts_by_window = defaultdict(list)
    for start in arrays.window_starts(offsets, length):
        starts_by_window[data[start : start + length].tobytes()].append(start)
    shards = burrows_wheeler.build_bwt_shards(data, offsets, shard_size)
    positions, intervals = burrows_wheeler.find_repeated_intervals(shards, length)
    actual = [sorted(positions[low:high]) for low, high in pairwise(intervals)]
    assert actual == [
        starts for _, starts in sorted(starts_by_window.items()) if len(starts) > 1
    ]


def test_handles_boundaries_and_edge_case_rows(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = edge_case_rows() + [
        (1, text),
        (2, f"<{text[:49]}>"),
        (3, f"<{text[:50]}>"),
        (4, text[100:150] + text[:50]),
        (5, text[:50]),
        (6, "é" + text[::-1] + "é" + text[::-1]),
        (7, "©" + text[::-1] + "è"),
    ]
    assert run_byte_dedup(spark, rows) == to_multiset(
        plain.without_repeated_bytes(rows, 50)
    )


@pytest.mark.parametrize("length", [8, 50])
def test_frequent_passages_are_split_across_groups_without_losing_matches(
    spark, length
):
    frequent_passage = random_text(0, 25)
    rows = [
        (
            n,
            f"{random_text(n % 40, 9)} {apply_random_edits(frequent_passage, n % 3, n)} {random_text(n, 5)}",
        )
        for n in range(1, 150)
    ]
    assert run_byte_dedup(spark, rows, length, 20) == to_multiset(
        plain.without_repeated_bytes(rows, length)
    )


def test_common_line_is_not_materialized_per_window(spark, monkeypatch):
    def stored_spy(df, *args):
        stored_df = corpus.stored(df, *args)
        row_counts.append(stored_df.count())
        return stored_df

    row_counts, line = [], random_text(0, 100)
    monkeypatch.setattr(repeated_bytes, "stored", stored_spy)
    rows = [
        (n, f"{random_text(n, 3)} {line} {random_text(n + 100, 3)}")
        for n in range(1, 61)
    ]
    assert run_byte_dedup(spark, rows, 50, 20) == to_multiset(
        plain.without_repeated_bytes(rows, 50)
    )
    assert max(row_counts) < len(rows) * len(line) / 5


def test_job_matches_brute_force_on_sample(spark, medium, sample_docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in plain.without_repeated_bytes(
            sample_docs, 50
        )
    ]
    assert to_multiset(queries.suffix_array_dedup(spark, medium)) == to_multiset(
        expected
    )
