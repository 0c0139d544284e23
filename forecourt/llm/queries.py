"""Jobs that run each operator on the full tables of a data directory, with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
)

from forecourt.errors import InvalidInputError
from forecourt.llm import byte_pairs, quality
from forecourt.llm.corpus import read_table, read_texts, text_or_empty
from forecourt.llm.decontamination import find_leaks
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.main_text import extract_main_text
from forecourt.llm.near_dedup import near_duplicate_classes
from forecourt.llm.passage_dedup import remove_repeated_passages
from forecourt.llm.repeated_bytes import remove_repeated_bytes
from forecourt.llm.sharding import assign_shards
from forecourt.llm.token_counts import count_tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidInputError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    return encode_with_checksums(read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``token_ids``, token count, and the SHA-256 of the ids and decoded text."""
    ranks = byte_pairs.read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    token_ids = col("token_ids")
    return byte_pairs.encode(docs, ranks).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(btrim(to_json(token_ids), lit("[]")), 256).alias("ids_sha256"),
        sha2(byte_pairs.decode(token_ids, ranks), 256).alias("decoded_sha256"),
        token_ids,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate a passage in an earlier document."""
    return remove_repeated_passages(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed_words",
        size("passages").cast("long").alias("n_passages"),
        "passages",
        "text",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every web page."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    return remove_repeated_bytes(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts.

    The sharding strategy (``law``) balances by bytes. It does not define how documents are
    reassigned when a shard is added, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_texts(spark, data_dir), tokenizer_path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and return each document's counts, score and flags."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).drop("text")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, with their edit distances."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(
        read_texts(spark, data_dir).select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        "leaks",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near duplicates of an earlier line."""
    deduplicated = remove_repeated_lines(
        read_texts(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")
