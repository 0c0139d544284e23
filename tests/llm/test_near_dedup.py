"""Test near-duplicate clusters against exact all-pairs similarity."""

import random

import numpy as np
import pytest

from forecourt.llm import arrays, queries
from forecourt.llm.components import connected_components
from forecourt.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from forecourt.llm.weighted_sets import WeightedSets, weighted_minhash
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_text,
)


@pytest.mark.parametrize(
    "size, spread", [(3, 1.0), (200, 0.2), (200, 1.5), (4000, 0.3)]
)
def test_minhash_collision_rate_matches_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    weights_a = rng.lognormal(0, 1, size)
    weights_b = weights_a * rng.lognormal(0, spread, size)
    elements = np.tile(np.sort(arrays.splitmix64(np.arange(size))), 2)
    sets = WeightedSets(
        elements, np.r_[weights_a, weights_b], np.array([0, size, 2 * size])
    )
    collision_rate = np.equal(*weighted_minhash(sets, 3000)).mean()
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (600, 600),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 400), 500)
    ]
    assert to_multiset(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == to_multiset(expected)


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark):
    texts = [
        apply_random_edits(random_text(0, 200), 1 + n % 6, n) for n in range(90)
    ] + [random_text(1, 200)] * 40
    edited_text = random_text(2, 200)
    for step in range(12):
        texts.append(edited_text := apply_random_edits(edited_text, 3, 100 + step))
    texts += [
        "Few words.",
        "few WORDS",
        "few words more",
        random_text(3, 30),
        f"{random_text(3, 30)} " * 3,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows()
    rows.append((911, apply_random_edits(rows[-1][1], 200, 0)))

    actual = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(tile_shingles=3000)
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        plain.cluster_near_duplicates(rows)
    )
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def test_keeps_exactly_one_unchanged_row_per_cluster(spark):
    rows = edge_case_rows(300) + [
        (5, random_text(1, 200)),
        (4, apply_random_edits(random_text(1, 200), 1, 0)),
    ]
    rows.append((4, random_text(1, 200).upper()))
    docs_df = make_documents_df(spark, rows)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    expected_ids = [-(2**63), 4, 901, 903, 904, 905, 905, 906, 907, 908, 909, 910, None]
    assert (
        sorted((row.doc_id for row in deduplicated_rows), key=plain.place)
        == expected_ids
    )
    assert to_multiset(deduplicated_rows) <= to_multiset(docs_df)


def test_job_matches_brute_force_on_sample_data(spark, medium, sample_docs):
    actual_df = queries.minhash_near_dedup(spark, medium).select("doc_id", "class_id")
    assert to_multiset(actual_df) == to_multiset(
        plain.cluster_near_duplicates(sample_docs)
    )
