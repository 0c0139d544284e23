"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet in the shared directory, so losing an executor recomputes only part of one
stage. Every stage except the last preserves its input columns.

Stages require only ``doc_id`` and ``text``, and empty input produces empty output. Null and empty
texts fail the quality rules, and duplicate rows are removed during near-deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm.corpus import read_table, read_texts, stored
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.line_dedup import drop_repeated_lines
from forecourt.llm.near_dedup import drop_near_duplicates
from forecourt.llm.quality import filter_by_quality, train_quality_model
from forecourt.llm.queries import encode_with_checksums


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or that the model classifies as low quality.

    The model is trained on the data directory's documents, since the label ids refer to those.
    """
    model = train_quality_model(
        read_texts(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no lines."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and the decoded text."""
    return encode_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
