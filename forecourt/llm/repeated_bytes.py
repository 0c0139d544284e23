"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

A suffix array of the whole corpus would not fit in one task, so suffixes are partitioned such that
identical windows always land in the same partition:

1. A window's anchor is its minimizer, the smallest hash of the shorter substrings within it, so
   identical windows have the same anchor. Adjacent windows usually share an anchor and are shuffled
   together as one fragment. A fragment with a unique anchor cannot contain a duplicate, so it is
   dropped before the shuffle.
2. Fragments are grouped by anchor. For hot anchors, which are too frequent for one task, identical
   fragments are deduplicated first. If too many still remain, they are exploded into windows, which
   Spark groups by their bytes.
3. Each group merges the Burrows-Wheeler transforms of its distinct fragments, in shards. This yields
   the intervals of identical windows, and from those the earliest document containing each window.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    substring,
    when,
)

from forecourt.llm import arrays, burrows_wheeler, spans
from forecourt.llm.corpus import MAX_ID, seniority, stored, text_digest, text_or_empty
from forecourt.llm.distinct_texts import DistinctTexts, KeyCountLookup
from forecourt.operators.joins import join_lookup

MIN_LENGTH = 50

# Target number of fragments merged per task, and the most that a single anchor may contribute.
GROUP_FRAGMENTS = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_LENGTH,
    fragments_per_group: int = GROUP_FRAGMENTS,
) -> DataFrame:
    """Remove every ``length``-byte UTF-8 window that also occurs in a text with a smaller doc_id.

    Returns one row per input row with doc_id, ``n_bytes``, the maximal removed ``spans`` and the
    ``kept`` bytes, which may be cut mid-character. Windows are matched against the original input
    and never cross document boundaries. Nothing is removed from texts that are null, empty or
    shorter than ``length``. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result.
    """
    if not 8 <= length <= burrows_wheeler.MAX_STRING_BYTES // 2:
        raise ValueError(f"the length must be from 8 to 2048 bytes, not {length}")
    texts = DistinctTexts.of(docs)
    spans_by_digest = stored(
        texts.table.select("text_no", "digest", col("seniority").alias("first"))
        .join(
            _find_repeated_spans(texts, length, fragments_per_group), "text_no", "left"
        )
        .drop("text_no")
    )
    binary_docs = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        text_or_empty().cast("binary").alias("data"),
    )
    n_bytes = F.length("data")
    is_duplicate = (seniority() > col("first")) & (n_bytes >= length)
    full_text_spans = when(is_duplicate, array(spans.make_span(lit(0), n_bytes)))
    return (
        binary_docs.join(spans_by_digest, "digest")
        .withColumn("spans", coalesce(full_text_spans, "spans", array()))
        .select(
            "doc_id",
            n_bytes.cast("long").alias("n_bytes"),
            "spans",
            spans.remove_spans(col("data"), col("spans")).alias("kept"),
        )
    )


def _find_repeated_spans(
    texts: DistinctTexts, length: int, fragments_per_group: int
) -> DataFrame:
    """Return the spans to remove from the first document of each distinct text that has any."""
    fragments = stored(_extract_fragments(texts, length, fragments_per_group), "zstd")
    n_fragments, n_hot = fragments.select(count("*"), count_if("is_hot")).first()
    parallelism = fragments.sparkSession.sparkContext.defaultParallelism
    n_groups = max(math.ceil(n_fragments / fragments_per_group), parallelism)

    def process_group(group: pa.Table) -> pa.Table:
        return _find_covered_spans(group, length)

    def find_spans_by_group(df: DataFrame) -> DataFrame:
        grouped = df.withColumn("group", pmod("anchor", lit(n_groups))).groupBy("group")
        return grouped.applyInArrow(process_group, "text_no long, start int, end int")

    cold_fragments = fragments.filter(~col("is_hot")).drop("is_hot")
    if n_hot:
        remaining, hot_spans = _prune_hot_fragments(
            fragments.filter("is_hot").drop("is_hot"), length, fragments_per_group
        )
        covered_spans = find_spans_by_group(
            cold_fragments.unionByName(remaining)
        ).unionByName(hot_spans)
    else:
        covered_spans = find_spans_by_group(cold_fragments)
    return (
        covered_spans.repartition("text_no")
        .groupBy("text_no")
        .agg(
            sort_array(collect_list(spans.make_span(col("start"), col("end")))).alias(
                "spans"
            )
        )
        .withColumn("spans", spans.merge_spans(col("spans")))
    )


def _find_covered_spans(group: pa.Table, length: int) -> pa.Table:
    """Return the duplicated span of each fragment. There is at most one, as its windows all overlap."""
    encoded = group["bytes"].combine_chunks().dictionary_encode()
    fragment_ids = encoded.indices.to_numpy()
    doc_rank = group["seniority"].to_numpy()
    sizes = np.diff(arrays.to_byte_buffer(encoded.dictionary)[1])
    min_rank = np.full(len(sizes), MAX_ID)
    anchors = np.empty(len(sizes), np.int64)
    np.minimum.at(min_rank, fragment_ids, doc_rank)
    anchors[fragment_ids] = group["anchor"].to_numpy()

    # If no other distinct fragment has the same anchor, a fragment can only match its exact duplicates.
    _, anchor_idx, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    candidate_ids = np.flatnonzero(anchor_counts[anchor_idx] > 1)
    starts, ends = sizes.copy(), np.zeros_like(sizes)
    if len(candidate_ids):
        data, offsets = arrays.to_byte_buffer(encoded.dictionary.take(candidate_ids))
        shards = burrows_wheeler.build_bwt_shards(data, offsets)
        positions, intervals = burrows_wheeler.find_repeated_intervals(shards, length)
        segment_ids = arrays.offsets_to_segment_ids(offsets)[positions]
        matched_ids = candidate_ids[segment_ids]
        window_starts = positions - offsets[segment_ids]
        window_min_rank = np.minimum.reduceat(
            min_rank[matched_ids], intervals[:-1]
        ).repeat(np.diff(intervals))
        is_repeat = window_min_rank < min_rank[matched_ids]
        np.minimum.at(starts, matched_ids[is_repeat], window_starts[is_repeat])
        np.maximum.at(ends, matched_ids[is_repeat], window_starts[is_repeat] + length)

    is_duplicate = doc_rank > min_rank[fragment_ids]
    fragment_starts = group["start"].to_numpy()
    start = (fragment_starts + np.where(is_duplicate, 0, starts[fragment_ids])).astype(
        np.int32
    )
    end = (
        fragment_starts
        + np.where(is_duplicate, sizes[fragment_ids], ends[fragment_ids])
    ).astype(np.int32)
    return pa.table({"text_no": group["text_no"], "start": start, "end": end}).filter(
        start < end
    )


def _prune_hot_fragments(
    hot_fragments: DataFrame, length: int, fragments_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hot fragments that still need a group merge, and the duplicate spans of the rest."""
    deduplicated, fragment_spans = _deduplicate_pieces(hot_fragments)
    deduplicated = stored(deduplicated, "zstd")
    with_counts = join_lookup(
        deduplicated, deduplicated.groupBy("anchor").count(), ["anchor"], "inner"
    )
    fits_in_group = col("count") <= fragments_per_group
    step = col("step")
    windows = (
        with_counts.filter(~fits_in_group)
        .withColumn("step", explode(sequence(lit(0), F.length("bytes") - length)))
        .withColumn("start", col("start") + step)
        .withColumn("bytes", substring("bytes", step + 1, length))
    )
    _, window_spans = _deduplicate_pieces(windows)
    return with_counts.filter(fits_in_group).drop("count"), stored(
        fragment_spans.union(window_spans)
    )


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``bytes``, returning the earliest document's rows and the spans of the rest."""
    first_seen = pieces.groupBy("bytes").agg(F.min("seniority").alias("first"))
    with_first_seen = join_lookup(pieces, first_seen, ["bytes"], "inner")
    end = (col("start") + F.length("bytes")).alias("end")
    duplicate_spans = with_first_seen.filter("seniority > first").select(
        "text_no", "start", end
    )
    return with_first_seen.filter("seniority <= first").drop("first"), duplicate_spans


def _extract_fragments(
    texts: DistinctTexts, length: int, fragments_per_group: int
) -> DataFrame:
    """Return the fragments that may contain a duplicate.

    ``is_hot`` flags those whose anchor occurs too often to fit in one group.
    """

    def build_fragments(
        batch: pa.RecordBatch, lookup_counts: KeyCountLookup
    ) -> pa.RecordBatch:
        data, offsets = arrays.to_byte_buffer(batch["text"])
        runs = _find_anchor_runs(data, offsets, length)
        counts = lookup_counts(runs[0])
        anchors, starts, n_windows, counts = (
            values[counts > 1] for values in (*runs, counts)
        )
        sizes = n_windows + length - 1
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        content = arrays.to_binary_array(
            data[arrays.concat_ranges(starts, sizes)], arrays.lengths_to_offsets(sizes)
        )
        return pa.record_batch(
            {
                "text_no": batch["text_no"].take(text_idx),
                "seniority": batch["seniority"].take(text_idx),
                "start": (starts - offsets[text_idx]).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "is_hot": counts > fragments_per_group,
                "bytes": content,
            }
        )

    return texts.with_key_counts(
        lambda strings: _find_anchor_runs(*arrays.to_byte_buffer(strings), length)[0],
        build_fragments,
        "text_no long, seniority long, start int, anchor long, is_hot boolean, bytes binary",
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start position and window count of each run of windows sharing an anchor."""
    # An anchor is the hash of about half a window, computed in 8-byte blocks.
    n_blocks = max(length // 16, 1)
    n_candidates = length - 8 * n_blocks + 1
    hashes = block_hashes = (
        np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1) * arrays.GOLDEN
    )
    block_hashes ^= block_hashes >> 32
    for block_idx in range(1, n_blocks):
        hashes = hashes[:-8] * arrays.GOLDEN + block_hashes[8 * block_idx :]
    anchors = arrays.rolling_min(hashes, n_candidates)

    past_last_window = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchors)] = arrays.run_start_mask(anchors)
    is_boundary[offsets] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    limits = np.repeat(past_last_window, np.diff(np.searchsorted(boundaries, offsets)))
    is_within_text = boundaries[:-1] < limits
    starts = boundaries[:-1][is_within_text]
    ends = boundaries[1:][is_within_text]

    # Split runs longer than the number of candidate anchor positions in a window. Only periodic
    # text produces such runs.
    n_splits = -((starts - ends) // n_candidates)
    starts = np.repeat(starts, n_splits) + n_candidates * arrays.concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    return (
        arrays.splitmix64(anchors[starts]),
        starts,
        np.minimum(ends.repeat(n_splits) - starts, n_candidates),
    )
