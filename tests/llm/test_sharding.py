"""Test that shards are balanced, colocate identical texts and number their rows contiguously."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.sharding import assign_shards, assign_by_differencing
from tests.llm.corpora import to_multiset, make_documents_df, edge_case_rows


def validate_and_get_shard_sizes(assignments, rows) -> list[int]:
    """Assert the invariants that hold for any input and return the sorted shard sizes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = to_multiset(
        (doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded
    )
    assert (
        to_multiset((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    distinct_texts = {data for _, data in encoded}
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        distinct_texts
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def test_differencing_outperforms_greedy_assignment():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(assign_by_differencing(sizes, np.zeros(2)), sizes)) == [
        14,
        16,
    ]


def test_differencing_balances_existing_loads():
    sizes = np.array([1, 5, 3])
    loads = np.array([2, 6, 4, 7])
    assert assign_by_differencing(sizes, loads).tolist() == [1, 0, 2]


def test_job_balances_shards_on_sample(spark, medium, sample_docs):
    assignments = queries.sharding(spark, medium).collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, sample_docs)
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    assert {row.shard for row in assignments} == set(range(24))
    assert shard_sizes[-1] - shard_sizes[0] <= 50


def test_skewed_input_is_balanced_across_waves_and_blocks_regardless_of_order(spark):
    rng = random.Random(0)
    rows = [(n, f"{n}" + "x" * int(rng.lognormvariate(5, 1))) for n in range(2000)]
    rows += [(n, "copy" * 60) for n in range(2000, 3000)]
    assignments = assign_shards(
        make_documents_df(spark, rows), shards=6, block_cells=600
    ).collect()
    *other_sizes, hot_shard_size = validate_and_get_shard_sizes(assignments, rows)
    assert hot_shard_size == 1000 * 248
    assert other_sizes[-1] - other_sizes[0] <= 0.003 * other_sizes[0]
    assert to_multiset(
        assign_shards(make_documents_df(spark, rows[::-1]), shards=6, block_cells=600)
    ) == to_multiset(assignments)


@pytest.mark.parametrize("shards", [1, 24])
def test_handles_edge_case_rows(spark, shards):
    assignments = assign_shards(
        make_documents_df(spark, edge_case_rows()), shards
    ).collect()
    assert len(validate_and_get_shard_sizes(assignments, edge_case_rows())) == min(
        shards, len({text or "" for _, text in edge_case_rows()})
    )
