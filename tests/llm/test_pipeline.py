"""Test that each stage's output feeds the next stage and that every job handles empty tables."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from forecourt.llm import queries
from forecourt.llm.corpus import REQUIRED_COLUMNS, stored
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    words,
)

JOBS = [
    queries.byte_bpe,
    queries.substring_dedup,
    queries.html_extraction,
    queries.suffix_array_dedup,
    queries.sharding,
    queries.token_counts,
    queries.quality_rules,
    queries.minhash_near_dedup,
    queries.decontamination,
    queries.line_dedup,
    corpus_pipeline.run,
]


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    benchmark_text = random_text(70, 30)
    rewrapped_words = words(1, 61)
    clean_docs = {n: random_text(n, 60 + n) for n in range(30)}
    low_quality_docs = {
        n: random_text(n, 30 + n).replace(" ", " | ") for n in range(30, 60)
    }
    injected_docs = {
        100: f"{random_text(100, 40)}\n{clean_docs[0]} more",
        101: clean_docs[2],
        102: " ".join(rewrapped_words[:30]) + "\n" + " ".join(rewrapped_words[30:]),
        103: f"{random_text(103, 40)} {benchmark_text.upper()} {random_text(104, 40)}",
    }
    edge_cases = [row for row in edge_case_rows() if "\n" not in (row[1] or "").strip()]
    docs_df = make_documents_df(
        spark, [*(clean_docs | low_quality_docs | injected_docs).items(), *edge_cases]
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {"doc_id": range(60), "quality": [1] * 30 + [0] * 30}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    dropped_by_stage = {}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        dropped_rows = to_multiset(input_df.select("doc_id")) - to_multiset(
            docs_df.select("doc_id")
        )
        dropped_by_stage[name] = {doc_id for (doc_id,) in dropped_rows}
    assert dropped_by_stage == {
        "quality_rules": {
            *low_quality_docs,
            None,
            -(2**63),
            2**62,
            901,
            902,
            903,
            906,
            907,
            908,
            909,
        },
        "line_dedup": {101, None},
        "near_dedup": {102, 905},
        "decontamination": {103},
        "byte_bpe": set(),
    }
    decoded_hashes = dict(docs_df.select("doc_id", "decoded_sha256").collect())
    for doc_id, text in (clean_docs | {100: random_text(100, 40)}).items():
        assert decoded_hashes[doc_id] == sha256(text.encode()).hexdigest()


def test_pipeline_encodes_most_sample_documents(spark, small):
    encoded = corpus_pipeline.run(spark, small).collect()
    n_docs = pq.read_metadata(f"{small}/documents.parquet").num_rows
    assert (
        0.6 * n_docs
        < len({row.doc_id for row in encoded})
        == len(encoded)
        < 0.9 * n_docs
    )
    assert len({row.ids_sha256 for row in encoded}) == len(encoded)
    assert all(len(row.token_ids) == row.n_tokens > 0 for row in encoded)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, small, tmp_path, job):
    for name in REQUIRED_COLUMNS:
        empty_table = pq.read_schema(f"{small}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
