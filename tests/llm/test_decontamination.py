"""Test matches against brute-force edit distance, and recall on injected benchmark items."""

import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.decontamination import LeakCriteria, drop_contaminated, find_leaks
from forecourt.llm.edit_index import EditIndex
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEMS = [
    random_text(size, size) for size in (5, 7, 10, 14, 15, 18, 25, 30, 44, 59, 120, 700)
]


@pytest.fixture(scope="module")
def index():
    return EditIndex(BENCHMARK_ITEMS, edit_share=0.2, recall=0.99, min_words=5)


@pytest.mark.parametrize("kinds", ["r", "i", "d", "rid"])
def test_recall_at_max_edit_distance(index, kinds):
    injected_ids = [i % len(BENCHMARK_ITEMS) for i in range(660)]
    texts = []
    for seed, item_id in enumerate(injected_ids, 1000):
        edited = apply_random_edits(
            BENCHMARK_ITEMS[item_id],
            len(BENCHMARK_ITEMS[item_id].split()) // 5,
            seed,
            kinds,
        )
        texts.append(
            f"{random_text(seed, seed % 3 * 10)} {edited} {random_text(-seed, seed % 2 * 10)}"
        )
    assert len(index.search(texts).keys() & set(enumerate(injected_ids))) >= 0.98 * len(
        injected_ids
    )


def test_search_returns_exact_distances_only_within_threshold(index):
    texts = [
        f"{random_text(n, 8)} {apply_random_edits(BENCHMARK_ITEMS[7], n % 12, n)} {random_text(-n, 8)}"
        for n in range(200, 320)
    ]
    distances = [
        plain.edit_distance(BENCHMARK_ITEMS[7].split(), text.split(), True)
        for text in texts
    ]
    assert index.search(texts) == {
        (n, 7): edits for n, edits in enumerate(distances) if edits <= 6
    }


def test_matches_do_not_span_documents(index):
    item_tokens = BENCHMARK_ITEMS[8].split()
    assert index.search([" ".join(item_tokens[:22]), " ".join(item_tokens[22:])]) == {}


@pytest.mark.parametrize(
    "leak",
    [LeakCriteria(), LeakCriteria(index_chars=400)],
    ids=["one index", "in parts"],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, leak):
    items = [
        (1, BENCHMARK_ITEMS[6]),
        (1, BENCHMARK_ITEMS[6]),
        (2, random_text(903, 80)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    items.append((None, "die große Straße führt hinaus"))
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows = edge_case_rows() + [
        (
            1,
            f"{BENCHMARK_ITEMS[6]}? {apply_random_edits(random_text(903, 80), 3, 0, 'r')}",
        ),
        (2, "»DIE GROSSE STRASSE, FÜHRT\nHINAUS«"),
    ]
    expected_leaks = {1: ((1, 0), (2, 3)), 2: ((None, 0),), 905: ((2, 0),)}
    docs_df = make_documents_df(spark, rows)
    result_rows = find_leaks(docs_df, benchmark_df, leak).collect()
    actual = to_multiset((row.doc_id, tuple(row.leaks)) for row in result_rows)
    assert actual == to_multiset(
        (doc_id, expected_leaks.get(doc_id, ())) for doc_id, _ in rows
    )
    clean_rows = [row for row in docs_df.collect() if row.doc_id not in expected_leaks]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df, leak)) == to_multiset(
        clean_rows
    )


def test_job_finds_benchmark_items_in_sample_data(spark, medium, sample_docs):
    benchmark_rows = pq.read_table(f"{medium}/benchmark.parquet").to_pylist()
    items = {
        item["item_id"]: plain.words(item["text"].casefold()) for item in benchmark_rows
    }
    actual = {
        row.doc_id: row for row in queries.decontamination(spark, medium).collect()
    }
    for doc_id, text in sample_docs:
        doc_vocab = set(doc_tokens := plain.words(text.casefold()))
        missing_counts = {
            n: sum(word not in doc_vocab for word in item) for n, item in items.items()
        }
        candidate_ids = [
            n for n, item in items.items() if 5 * missing_counts[n] <= len(item)
        ]
        distances = [
            (n, plain.edit_distance(items[n], doc_tokens, anywhere=True))
            for n in candidate_ids
        ]
        expected = sorted(
            (n, edits) for n, edits in distances if 5 * edits <= len(items[n])
        )
        assert actual[doc_id][1:] == (bool(expected), len(expected), expected)
    assert any(row.contaminated for row in actual.values())
