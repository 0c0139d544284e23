"""Distinct texts of a corpus, and corpus-wide counts of the keys they contain.

Deduplication needs the corpus frequency of each of a text's shingles or seeds. There are roughly as
many keys as words and most occur once, so one Spark row per key would shuffle many times the size
of the corpus. Instead, each block of texts pre-aggregates its key counts and sends one row of
packed keys to each bucket. The bucket sums the counts and responds only for keys that occur more
than once. A block sends each key once, even a hot key.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from forecourt.llm import arrays
from forecourt.llm.corpus import seniority, stored, text_digest, text_or_empty
from forecourt.operators.ranking import first_per_key

BLOCK_BYTES = 8 << 20

# A key's high bits select its bucket, and only this many low bytes are shuffled. The bucket count
# scales with the corpus, so the collision rate stays at about one key in a million at any size.
KEY_BYTES = 5
_KEY_BITS = 8 * KEY_BYTES

KeyCountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DistinctTexts:
    """A materialized ``table`` of text_no, digest, text, and its first document's ``seniority``."""

    table: DataFrame
    blocks: int
    texts_per_block: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "DistinctTexts":
        """Deduplicate identical texts and number them by digest, which mixes long and short ones."""
        rows = docs.select(
            text_digest().alias("digest"),
            seniority().alias("seniority"),
            text_or_empty().alias("text"),
        )
        numbered = first_per_key(rows, ["digest"], ["seniority"]).withColumns(
            {
                "text_no": monotonically_increasing_id(),
                "bytes": octet_length("text") + 1,
            }
        )
        table = stored(numbered, "zstd")
        n_texts, total_bytes = table.select(
            count("*"), zeroifnull(F.sum("bytes"))
        ).first()
        cores = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(total_bytes / block_bytes), cores)
        return cls(table.drop("bytes"), n_blocks, max(math.ceil(n_texts / n_blocks), 1))

    def block_of(self, text_no_col: str) -> Column:
        """Return the id of the block that contains a text."""
        return call_function("div", col(text_no_col), lit(self.texts_per_block)).alias(
            "block"
        )

    def with_key_counts(
        self,
        extract_keys: Callable[[pa.Array], np.ndarray],
        process_batch: Callable[[pa.RecordBatch, KeyCountLookup], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Count keys across all texts, then apply ``process_batch`` to the texts.

        ``extract_keys`` must return uniformly distributed 64-bit keys. ``process_batch`` receives
        batches of text_no, seniority and text, along with a function that maps their keys to
        corpus-wide counts. It must return rows matching ``schema``.
        """
        n_buckets = min(self.blocks, 1 << (64 - _KEY_BITS))

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = batch["block"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(arrays.run_start_mask(blocks)), len(blocks)]
                ):
                    keys = [
                        extract_keys(chunk["text"])
                        for chunk in _split_batch(batch[start:end])
                    ]
                    yield _build_count_requests(
                        blocks[start],
                        _prefix_with_bucket(np.concatenate(keys), n_buckets),
                    )

        def process_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
            lookup_counts = _build_count_lookup(responses, n_buckets)
            (batch,) = texts.sort_by("text_no").combine_chunks().to_batches()
            return pa.Table.from_batches(
                [process_batch(chunk, lookup_counts) for chunk in _split_batch(batch)]
            )

        texts = self.table.select(
            self.block_of("text_no"), "text_no", "seniority", "text"
        )
        packed_schema = "block long, bucket long, keys binary, counts binary"
        requests = texts.select("block", "text").mapInArrow(
            emit_requests, packed_schema
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _build_count_responses, packed_schema
        )
        return (
            texts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for rows in arrays.batch_slices(pc.binary_length(batch["text"]).to_numpy())
    )


def _prefix_with_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high bits of each key with its bucket id."""
    bucket = (keys >> _KEY_BITS) * np.uint64(n_buckets) >> (64 - _KEY_BITS)
    return bucket << _KEY_BITS | keys & ((1 << _KEY_BITS) - 1)


def _build_count_requests(block: int, keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    starts = np.flatnonzero(arrays.run_start_mask(keys >> _KEY_BITS))
    bucket = (keys[starts] >> _KEY_BITS).astype(np.int64)
    routing_cols = {"block": np.full(len(starts), block), "bucket": bucket}
    return pa.record_batch(
        routing_cols | _pack_key_counts(keys, counts, np.append(starts, len(keys)))
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_key_counts(questions)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, counts)[key_indices]
    is_repeated = totals > 1
    lengths = arrays.sums(is_repeated, offsets)
    routing_cols = {name: questions[name] for name in ("block", "bucket")}
    packed = _pack_key_counts(
        keys[is_repeated], totals[is_repeated], arrays.lengths_to_offsets(lengths)
    )
    return pa.table(routing_cols | packed).filter(lengths > 0)


def _build_count_lookup(responses: pa.Table, n_buckets: int) -> KeyCountLookup:
    repeated_keys, totals, offsets = _unpack_key_counts(responses)
    bucket = responses["bucket"].to_numpy().astype(np.uint64)
    repeated_keys |= bucket.repeat(np.diff(offsets)) << _KEY_BITS
    order = repeated_keys.argsort()
    repeated_keys, totals = np.append(repeated_keys[order], ~np.uint64(0)), np.append(
        totals[order], 1
    )

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        keys = _prefix_with_bucket(keys, n_buckets)
        indices = np.searchsorted(repeated_keys, keys)
        return np.where(repeated_keys[indices] == keys, totals[indices], 1)

    return lookup_counts


def _pack_key_counts(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize keys and counts. Counts use float32, which fits any count and is exact up to 16M."""
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    return {
        "keys": arrays.to_binary_array(low_bytes, KEY_BYTES * offsets),
        "counts": arrays.to_binary_array(counts.astype("<f4"), 4 * offsets),
    }


def _unpack_key_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bytes, offsets = arrays.to_byte_buffer(rows["keys"].combine_chunks())
    keys = np.zeros((len(low_bytes) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = low_bytes.reshape(-1, KEY_BYTES)
    counts = arrays.to_byte_buffer(rows["counts"].combine_chunks())[0].view("<f4")
    return keys.view("<u8").ravel(), counts.astype(np.float64), offsets // KEY_BYTES
