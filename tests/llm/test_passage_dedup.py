"""Test seed chaining against a quadratic reference and passage dedup against known duplicates."""

from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm import chaining, corpus, passage_dedup, queries, seed_search
from forecourt.llm.passage_dedup import remove_repeated_passages
from forecourt.llm.words import tokenize_words
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_text,
    words,
)

SEED = 3
SEED_MATCHES = st.tuples(
    st.integers(0, 90), st.integers(0, 90), st.sampled_from([SEED, SEED, 9])
)


def gap_cost(left, right) -> float:
    gap_length = right.ours + right.theirs - left.ours - left.theirs - 2 * left.length
    return chaining.GAP_COST * gap_length


def covered(matches) -> set[int]:
    return {start + offset for start, _, length in matches for offset in range(length)}


@settings(max_examples=300, deadline=None)
@given(st.lists(SEED_MATCHES, min_size=1, max_size=40))
def test_first_chain_is_optimal_and_each_run_is_in_one_chain(seeds):
    runs = chaining.merge_seed_runs(seeds)
    best_scores = {}
    assert covered(runs) == covered(seeds)
    for run in runs:
        distances = {
            prev: min(run.ours - prev.ours, run.theirs - prev.theirs)
            for prev in best_scores
        }
        predecessors = [
            prev for prev in best_scores if distances[prev] > prev.length - SEED
        ]
        best_scores[run] = run.length + max(
            [0, *(best_scores[prev] - gap_cost(prev, run) for prev in predecessors)]
        )
    first_chain, *other_chains = chaining.chains(runs, SEED)
    score = sum(run.length for run in first_chain) - sum(
        gap_cost(*pair) for pair in pairwise(first_chain)
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(other_chains, first_chain)) == runs


@pytest.fixture(scope="module")
def planted(spark):
    passage = random_text(1, 120)
    shared_words = words(2, 70)
    texts = {
        1: f"{random_text(11, 40)} {passage} {random_text(12, 40)}",
        2: f"Déjà vu: {passage.upper().replace(' ', ', ')}. The end",
        3: "before " + " ".join(passage.split()[:50]) + " after",
        4: "before " + " ".join(passage.split()[60:109]) + " after",
        5: " ".join(
            [*passage.split()[:55], random_text(13, 30), *passage.split()[55:]]
        ),
        6: " ".join(shared_words[:48]),
        7: " ".join(shared_words[22:]),
        8: f"first {' '.join(shared_words)} last",
        9: f"start {' '.join(shared_words)} stop",
        10: f"{random_text(14, 60)} {random_text(14, 60)}",
        11: "tick tock " * 5000,
        12: "so " + "tick tock " * 4000 + "and so on",
    }
    for n in range(100, 400):
        texts[n] = (
            f"{random_text(n, 30)} {apply_random_edits(passage, n % 13, n)} {random_text(n + 1000, 30)}"
        )
    deduped_df = remove_repeated_passages(make_documents_df(spark, list(texts.items())))
    return texts, {row.doc_id: row for row in deduped_df.collect()}


def test_keeps_first_occurrences_short_repeats_and_repeats_within_a_document(planted):
    texts, results = planted
    for doc_id in (1, 4, 6, 7, 8, 10):
        assert (results[doc_id].text, results[doc_id].passages) == (texts[doc_id], [])


def test_removes_passage_at_exact_byte_offsets(planted):
    _, results = planted
    assert results[2].text == "Déjà vu: . The end"
    assert results[3].text == "before  after"
    assert [match[2:] for match in results[3].passages] == [(50, 0, 1)]


def test_keeps_new_text_between_duplicate_passages(planted):
    assert planted[1][5].text.split() == words(13, 30)


def test_earlier_partial_matches_do_not_mask_full_match(planted):
    assert [match[2:] for match in planted[1][9].passages] == [(70, 0, 8)]


def test_removes_periodic_text_entirely(planted):
    assert planted[1][12].text.split() == "so and so on".split()


def test_finds_all_near_duplicates_of_frequent_passage(planted):
    removed_counts = [
        row.n_removed_words for doc_id, row in planted[1].items() if doc_id >= 100
    ]
    assert 100 <= min(removed_counts) and max(removed_counts) <= 132


def make_numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}w{i}" for i in range(count)]


def test_finds_near_duplicate_despite_many_partial_matches(spark, monkeypatch):
    # Synthetic words. There are more excerpts than fit in a tile, so seed occurrences are split.
    monkeypatch.setattr(seed_search, "TILE_ROWS", 8)
    passage = make_numbered_words("p", 60)
    texts = {n: [f"own{n}", *passage[:48]] for n in range(1, 40)} | {40: passage}
    texts |= {n: [*passage[:29], f"own{n}", *passage[30:]] for n in range(41, 60)}
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    results = remove_repeated_passages(docs_df).collect()
    assert {row.doc_id: [match[2:] for match in row.passages] for row in results} == {
        n: [(60, 1, 40)] if n > 40 else [] for n in texts
    }


def test_hot_seed_is_searched_in_waves_without_losing_matches(spark, monkeypatch):
    # Synthetic words. Only the seed search finds the duplicates; its tiles exceed an Arrow batch.
    def stored_spy(df, *args):
        stored_df = corpus.stored(df, *args)
        if "source_position" in df.columns:
            hits_per_wave.append(stored_df.count())
        return stored_df

    hits_per_wave = []
    monkeypatch.setattr(seed_search, "stored", stored_spy)
    monkeypatch.setattr(seed_search, "TILE_ROWS", 8)
    bytes_per_block = 250_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(passage_dedup, "WAVE_BYTES_PER_BLOCK", bytes_per_block)
    passage = make_numbered_words("p", 60)
    texts = {n: [f"own{n}", *passage[:48]] for n in range(1, 40)} | {40: passage}
    texts |= {n: [*passage[:29], f"own{n}", *passage[30:]] for n in range(41, 60)}
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    with corpus.session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "11"
    ):
        results = remove_repeated_passages(docs_df).collect()
    assert {row.doc_id: [match[2:] for match in row.passages] for row in results} == {
        n: [(60, 1, 40)] if n > 40 else [] for n in texts
    }
    assert 0 < max(hits_per_wave) < sum(hits_per_wave)


def test_seed_in_common_line_is_replicated_linearly_without_losing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(seed_search, "TILE_ROWS", 8)
    prev_words = dict.fromkeys(range(200), 7) | {30: 5, 90: 0, 120: 0, 150: 5}
    seeds_df = spark.createDataFrame(
        [(1, n, n, 0, word) for n, word in prev_words.items()],
        "seed long, seniority long, text_no long, position int, previous int",
    )
    occurrences_df = seed_search._assign_parts(
        seed_search._find_seed_occurrences(seeds_df, seeds_df)
    )
    occurrences_df = occurrences_df.withColumn("context", lit(b""))
    waves = [
        seed_search._replicate_to_tiles(occurrences_df, wave, 3).collect()
        for wave in range(3)
    ]
    pair_counts = Counter(
        (source.text_no, query.text_no)
        for replicas in waves
        for source, query in product(replicas, repeat=2)
        if query.asks and not source.asks and query[:3] == source[:3]
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(prev_words, 2)
        if not prev_words[a] == prev_words[b] != 0
    ]
    assert {pair_counts[pair] for pair in expected_pairs} == {1}
    assert sum(map(len, waves)) < 3 * len(prev_words)


def test_common_prefix_adds_no_alignment_steps(monkeypatch):
    # Synthetic words. Each pair shares a prefix, differs in two words and then shares three more.
    def next_band_spy(*args, original=seed_search._next_band):
        calls.append(1)
        return original(*args)

    calls, prefix_lengths = [], [0, 1, 45, 95]
    monkeypatch.setattr(seed_search, "_next_band", next_band_spy)
    query_words = np.uint8(
        [[*range(1, length + 6), *[0] * (95 - length)] for length in prefix_lengths]
    )
    source_words = query_words.copy()
    for row, length in enumerate(prefix_lengths):
        source_words[row, length : length + 2] = 255
    aligned_lengths = seed_search._banded_alignment_lengths(
        query_words, source_words, 20
    )
    assert aligned_lengths.T.tolist() == [
        [length] * 2 + [length + 5] * 19 for length in prefix_lengths
    ]
    assert len(calls) == 6


def test_hash_collision_does_not_mask_true_match(spark):
    # Synthetic words. One candidate's hash has the same low byte as the passage's last word's hash.
    passage = make_numbered_words("p", 50)
    candidates = make_numbered_words("twin", 5000)
    target_byte, *candidate_bytes = (
        tokenize_words([passage[-1], *candidates]).hashes % 256
    )
    texts = [[*passage[:49], candidates[candidate_bytes.index(target_byte)]], passage]
    texts.append([*passage[:20], "changed", *passage[21:47], "too", *passage[48:]])
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )
    assert [
        (row.doc_id, *match[2:])
        for row in deduped_df.collect()
        for match in row.passages
    ] == [(2, 50, 2, 1)]


def test_finds_all_short_passages_with_many_edits(spark):
    # Synthetic words, with edits at random positions between the first word and the last.
    rows, cases = [], {}
    for length, edit_percent, edit_types in product(
        (50, 60, 80, 100), (10, 15, 20), ("r", "rid")
    ):
        for _ in range(100):
            n = len(rows)
            first, *middle, last = make_numbered_words(f"p{n}", length)
            edited = apply_random_edits(
                " ".join(middle), length * edit_percent // 100, n, edit_types
            )
            for doc_id, text in ((n, edited), (n + 1, " ".join(middle))):
                rows.append(
                    (doc_id, f"before{doc_id} {first} {text} {last} after{doc_id}")
                )
            cases[n + 1] = length, edit_percent
    results = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert dict(Counter(cases[row.doc_id] for row in results)) == dict(
        Counter(cases.values())
    )
    texts = dict(rows)
    for row in results:
        for start, end, n_words, n_edits, source_id in row.passages:
            passage = texts[row.doc_id][start:end].split()
            source = texts[source_id].split()
            assert len(passage) == n_words >= max(50, 5 * n_edits)
            assert plain.edit_distance(passage, source, anywhere=True) <= n_edits


def test_finds_duplicate_from_single_seed(spark):
    # Synthetic words. Every fifth is replaced, leaving a single five-word match at the start.
    rows = []
    for n in range(0, 40, 2):
        passage = make_numbered_words(f"p{n}", 54)
        edited = [
            f"new{n}" if i and i % 5 == 0 else word for i, word in enumerate(passage)
        ]
        rows += [
            (n, f"{random_text(n, 5)} {' '.join(passage)}"),
            (n + 1, " ".join(edited)),
        ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed_words"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(n, 54 * (n % 2)) for n in range(40)]
    )


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    rows.append((911, f"{rows[-1][1]} more"))
    deduped_texts = {(None, random_text(902, 70)): "", rows[-1]: " more"}
    expected = [
        (row[0], len(plain.words(row[1])), deduped_texts.get(row, row[1] or ""))
        for row in rows
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert to_multiset(deduped_df.select("doc_id", "n_words", "text")) == to_multiset(
        expected
    )


def test_job_finds_exact_duplicates_in_sample_without_false_positives(
    spark, medium, sample_docs
):
    results = {
        row.doc_id: row for row in queries.substring_dedup(spark, medium).collect()
    }
    texts, first_doc_by_window = dict(sample_docs), {}
    for doc_id, text in sorted(sample_docs):
        doc_words = plain.words(text)
        starts = range(len(doc_words) - 49)
        first_doc_ids = [
            first_doc_by_window.setdefault(
                hash(tuple(doc_words[pos : pos + 50])), doc_id
            )
            for pos in starts
        ]
        duplicate_starts = [pos for pos in starts if first_doc_ids[pos] < doc_id]
        assert results[doc_id].n_removed_words >= len(
            {pos + i for pos in duplicate_starts for i in range(50)}
        )
        for start, end, n_words, n_edits, source_id in results[doc_id].passages:
            passage = plain.words(text.encode()[start:end].decode())
            assert source_id < doc_id and len(passage) == n_words >= max(
                50, 5 * n_edits
            )
            if n_words < 200:
                source = plain.words(texts[source_id])
                assert plain.edit_distance(passage, source, anywhere=True) <= n_edits
