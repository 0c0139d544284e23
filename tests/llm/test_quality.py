"""Test the base counts against brute force and the quality model against held-out labels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import quality, queries
from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.corpus import read_table
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)

TEXT_FRAGMENTS = ["a ", "b ", "a b c d e f g h ", "\r\n", "é#", *"\n\t\v\x1c\u00a0| "]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=5
    )
)
def test_counts_match_brute_force(texts):
    counts = quality.compute_text_counts(pa.array(texts, pa.string()))
    actual = list(zip(*(counts[name] for name in quality.COUNT_COLUMNS)))
    assert actual == [plain.compute_base_counts(text)[:5] for text in texts]


def test_job_counts_match_brute_force_on_sample(spark, medium, sample_docs):
    scored_rows = queries.quality_rules(spark, medium).collect()
    expected = to_multiset(
        (doc_id, *plain.compute_base_counts(text)) for doc_id, text in sample_docs
    )
    assert to_multiset(row[:7] for row in scored_rows) == expected
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_model_rejects_held_out_low_quality_docs_that_pass_base_rules(spark, samples):
    docs_df, labels_df = (
        read_table(spark, f"{samples}/sf0.1", name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1500
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    outcome_counts = to_multiset(
        quality.score_quality(held_out_df, model).select(
            "base_failed", "quality", "kept"
        )
    )
    assert outcome_counts[False, 0, False] > 20 * outcome_counts[False, 0, True]
    assert outcome_counts[False, 1, True] > 200 * outcome_counts[False, 1, False]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + features[:, 0]
        + np.sin(9 * features[:, 1])
        + np.sin(9 * features[:, 2])
    )
    labels = signal + rng.normal(0, 0.3, len(features)) > 1
    model = BoostedTrees.fit(features, labels, [1, -1, 0])

    def compute_deltas(feature: int) -> np.ndarray:
        sweep = [
            np.where(np.arange(3) == feature, value, features[:200])
            for value in np.linspace(0, 1, 60)
        ]
        return np.diff([model.chances(batch) for batch in sweep], axis=0)

    assert compute_deltas(0).min() >= -1e-12 < 0.05 < compute_deltas(0).max()
    assert compute_deltas(1).max() <= 1e-12
    assert compute_deltas(2).min() < -0.05 < 0.05 < compute_deltas(2).max()
    unconstrained_model = BoostedTrees.fit(features[:3000], labels[:3000], [0, 0, 0])
    assert (
        (unconstrained_model.chances(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.88


def test_handles_edge_case_rows_and_labels(spark):
    rows = edge_case_rows() + [(n, random_text(n, 30 + n)) for n in range(30)]
    rows += [(n, random_text(n, n).replace(" ", " ## ")) for n in range(30, 60)]
    label_rows = [(n, int(n < 30)) for n in range(60)]
    label_rows += [(None, 1), (1, None), (31, 1), (777, 0), (905, 1)]
    docs_df = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.train_quality_model(docs_df, labels_df)
    scored_df = quality.score_quality(docs_df, model).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed"
    )
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, *plain.compute_base_counts(text)) for doc_id, text in rows
    )

    passing_rows = [
        row for row in docs_df.collect() if not plain.compute_base_counts(row.text)[-1]
    ]
    assert to_multiset(quality.filter_by_quality(docs_df, model)) == to_multiset(
        row for row in passing_rows if "#" not in row.text
    )
    assert quality.train_quality_model(docs_df, labels_df.filter("quality = 0")) is None
    assert to_multiset(quality.filter_by_quality(docs_df, None)) == to_multiset(
        passing_rows
    )
