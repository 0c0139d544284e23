"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Every word n-gram is a seed. For each distinct text, keep the seeds that also occur in other texts.
2. Most duplicates are long and nearly exact, so they are found with the ``leading`` seeds alone: the
   minimizers (smallest hash in a sliding window) that lie in a long run of shared minimizers. Each
   is joined to its earliest occurrence, so the number of matches is linear in the occurrences of a
   passage rather than quadratic. A second, passage-length seed at the same position guarantees that
   exact duplicates are found. The matches between two texts are chained, and each chain that spans
   half the minimum passage length is aligned word by word.
3. Every shared seed not yet covered by a passage, leading or not, is tried against all earlier texts
   that contain it until one aligns. A single seed match is enough at this stage.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm import arrays, chaining, seed_search, spans
from forecourt.llm.chaining import RepeatCriteria
from forecourt.llm.corpus import seniority, stored, text_digest, text_or_empty
from forecourt.llm.distinct_texts import BLOCK_BYTES, DistinctTexts, KeyCountLookup
from forecourt.llm.words import TokenizedTexts, tokenize_words
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import first_per_key

# Texts that match on SEED_WORDS + SEED_CHOICES - 1 consecutive words always share a minimizer there.
SEED_WORDS = 5
SEED_CHOICES = 4

# Approximate shuffle size of one wave of the seed search, per block of texts.
WAVE_BYTES_PER_BLOCK = BLOCK_BYTES // 2

_INTS = pa.list_(pa.int32())
_CHAIN = pa.struct(
    {"text_no": pa.int64(), "source_id": pa.int64(), "runs": _INTS, "words": _INTS}
)
_PASSAGE = pa.struct(
    dict.fromkeys(["start", "end", "n_words", "n_edits"], pa.int32())
    | {"source_id": pa.int64()}
)
_FINDING = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(_PASSAGE),
    }
)


def remove_repeated_passages(
    docs: DataFrame, repeat: RepeatCriteria = RepeatCriteria()
) -> DataFrame:
    """Remove from each text the passages that duplicate one in a document with a smaller doc_id.

    Returns one row per input row with doc_id, ``n_words``, ``n_removed_words``, the removed
    ``passages`` and the remaining ``text``. Each passage has start and end offsets in UTF-8 bytes,
    n_words, n_edits and the source_id of the earlier document; passages may overlap. Matching
    ignores case and punctuation.

    Null text is returned as an empty string. Rows with the same id are not deduplicated against each
    other, so duplicate rows get the same result. Repeats within a single text are kept.
    """
    texts = DistinctTexts.of(docs)
    seeds = stored(_find_shared_seeds(texts, repeat), "zstd")
    leading_seeds = seeds.select("seniority", "text_no", inline("leading"))
    chain_passages = stored(
        _align_chains(
            texts, stored(_build_chains(texts, leading_seeds, repeat), "zstd"), repeat
        )
    )
    unaligned_seeds = stored(_find_unaligned_seeds(seeds, chain_passages), "zstd")
    shared_seeds = seeds.select("seniority", "text_no", inline("shared"))
    wave_bytes = texts.blocks * WAVE_BYTES_PER_BLOCK
    seed_passages = seed_search.find_passages_at_seeds(
        unaligned_seeds, shared_seeds, texts.table, repeat, wave_bytes
    )
    passages_by_text = _group_passages_by_text(
        chain_passages.unionByName(seed_passages)
    )
    passages_by_digest = texts.table.select("text_no", "digest", "seniority").join(
        passages_by_text, "text_no", "left"
    )

    @arrow_udf(from_arrow_type(_FINDING))
    def summarize_repeats_udf(
        strings: pa.Array, aligned: pa.Array, original_ids: pa.Array
    ) -> pa.Array:
        summaries = []
        for chunk in arrays.batch_slices(pc.binary_length(strings).to_numpy()):
            summaries += _summarize_repeats(
                strings[chunk].to_pylist(), aligned[chunk], original_ids[chunk], repeat
            )
        return pa.array(summaries, _FINDING)

    is_duplicate = seniority() > col("seniority")
    original_id = when(is_duplicate, col("seniority"))
    summary = summarize_repeats_udf(
        "text", when(~is_duplicate, col("aligned")), original_id
    )
    return (
        docs.select(
            "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
        )
        .join(passages_by_digest, "digest")
        .select(
            "doc_id", col("text").cast("binary").alias("data"), summary.alias("found")
        )
        .select(
            "doc_id",
            "found.*",
            spans.remove_spans(col("data"), col("found.passages"))
            .cast("string")
            .alias("text"),
        )
    )


def _extract_seeds(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's hash, its position in the flattened word array, and its text index."""
    seed_starts = arrays.window_starts(words.offsets, SEED_WORDS)
    hashes = arrays.rolling_hashes(words.hashes, SEED_WORDS)[seed_starts]
    return (
        hashes,
        seed_starts,
        arrays.offsets_to_segment_ids(np.searchsorted(seed_starts, words.offsets)),
    )


def _is_minimizer(
    words: TokenizedTexts, hashes: np.ndarray, seed_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the seeds with the smallest hash in some window of SEED_CHOICES seeds."""
    padding = SEED_CHOICES - 1
    padded_hashes = np.full(len(words.hashes) + 2 * padding, ~np.uint64(0))
    padded_hashes[seed_starts + padding] = hashes
    max_window_min = ~arrays.rolling_min(
        ~arrays.rolling_min(padded_hashes, SEED_CHOICES), SEED_CHOICES
    )
    return hashes == max_window_min[seed_starts]


def _find_shared_seeds(texts: DistinctTexts, repeat: RepeatCriteria) -> DataFrame:
    """Return, for each text, the seeds ``shared`` with other texts and the ``leading`` seeds."""
    # A minimum-length passage has a minimizer within its first SEED_CHOICES words, and at least
    # this many words from that position on.
    long_seed_words = max(repeat.min_words - SEED_CHOICES + 1, SEED_WORDS)

    def extract_distinct_seeds(strings: pa.Array) -> np.ndarray:
        hashes, _, text_idx = _extract_seeds(tokenize_words(strings.to_pylist()))
        dedup_keys = hashes ^ arrays.splitmix64(text_idx)
        order = dedup_keys.argsort()
        return hashes[order[arrays.run_start_mask(dedup_keys[order])]]

    def select_shared_seeds(
        batch: pa.RecordBatch, lookup_counts: KeyCountLookup
    ) -> pa.RecordBatch:
        words = tokenize_words(batch["text"].to_pylist())
        hashes, seed_starts, text_idx = _extract_seeds(words)
        position = (seed_starts - words.offsets[text_idx]).astype(np.int32)
        shared_idx = np.flatnonzero(lookup_counts(hashes) > 1)
        short_idx = shared_idx[_is_minimizer(words, hashes, seed_starts)[shared_idx]]
        short_idx = short_idx[
            _is_in_long_run(
                seed_starts[short_idx], text_idx[short_idx], repeat.min_words // 2
            )
        ]
        long_idx = short_idx[
            seed_starts[short_idx] + long_seed_words
            <= words.offsets[text_idx[short_idx] + 1]
        ]
        long_ngrams = words.hashes[
            seed_starts[long_idx, None] + np.arange(long_seed_words)
        ]
        long_seeds = long_ngrams @ (arrays.splitmix64(np.arange(long_seed_words)) | 1)

        def build_seed_lists(
            indices: np.ndarray, seeds: np.ndarray, **extra_fields: np.ndarray
        ) -> pa.Array:
            fields = {
                "seed": seeds.view(np.int64),
                "position": position[indices],
            } | extra_fields
            order = indices.argsort(kind="stable")
            offsets = np.searchsorted(
                text_idx[indices[order]], np.arange(len(batch) + 1)
            )
            return arrays.to_list_array(
                pa.record_batch(fields).take(order).to_struct_array(), offsets
            )

        prev_hashes = np.maximum(
            words.hashes[seed_starts[shared_idx] - 1].astype(np.uint32), 1
        ).view(np.int32)
        leading_idx = np.concatenate([short_idx, long_idx])
        seeds = np.concatenate([hashes[short_idx], long_seeds])
        seed_lengths = np.int32([SEED_WORDS, long_seed_words]).repeat(
            [len(short_idx), len(long_idx)]
        )
        return pa.record_batch(
            {
                "seniority": batch["seniority"],
                "text_no": batch["text_no"],
                "shared": build_seed_lists(
                    shared_idx,
                    hashes[shared_idx],
                    previous=prev_hashes * (position[shared_idx] > 0),
                ),
                "leading": build_seed_lists(leading_idx, seeds, length=seed_lengths),
            }
        )

    schema = (
        "seniority long, text_no long, shared array<struct<seed long, position int, previous int>>,"
        " leading array<struct<seed long, position int, length int>>"
    )
    return texts.with_key_counts(extract_distinct_seeds, select_shared_seeds, schema)


def _is_in_long_run(
    seed_starts: np.ndarray, text: np.ndarray, words: int
) -> np.ndarray:
    """Return a mask of the seeds in a run that spans at least ``words`` words, with no larger gap."""
    is_run_start = arrays.run_start_mask(text)
    is_run_start[1:] |= np.diff(seed_starts) > words
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = (
        np.maximum.reduceat(seed_starts, run_starts)
        + SEED_WORDS
        - seed_starts[run_starts]
    )
    return (run_lengths >= words)[is_run_start.cumsum() - 1]


def _build_chains(
    texts: DistinctTexts, seeds: DataFrame, repeat: RepeatCriteria
) -> DataFrame:
    """Chain the seed matches and return each chain with the surrounding source words.

    Each source text is sent once per block of texts.
    """
    sources = first_per_key(
        seeds.drop("length"), ["seed"], ["seniority", "text_no", "position"]
    )
    sources = sources.select("seed", "seniority", "text_no", "position")
    sources = sources.toDF("seed", "source_id", "source_no", "source_position")
    match = struct("text_no", "position", "source_position", "length")
    matches = stored(
        join_lookup(seeds, sources, ["seed"], "inner")
        .where("source_id < seniority")
        .groupBy("source_no", texts.block_of("text_no"))
        .agg(collect_list(match).alias("matches"))
    )

    def chain_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_new_source = arrays.run_start_mask(batch["source_no"].to_numpy())
            sizes = pc.binary_length(batch["text"]).to_numpy() * is_new_source
            for chunk in arrays.batch_slices(
                sizes + batch["matches"].value_lengths().to_numpy()
            ):
                chains = list(_chain_batch(batch[chunk], repeat))
                yield pa.RecordBatch.from_struct_array(pa.array(chains, _CHAIN))

    source_texts = texts.table.select(
        col("text_no").alias("source_no"), "seniority", "text"
    )
    return matches.join(source_texts, "source_no").mapInArrow(
        chain_partition, from_arrow_type(_CHAIN)
    )


def _chain_batch(batch: pa.RecordBatch, repeat: RepeatCriteria) -> Iterator[tuple]:
    min_span = repeat.min_words // 2
    margin = 2 * repeat.min_words
    is_new_source = arrays.run_start_mask(batch["source_no"].to_numpy())
    hashes, offsets, *_ = tokenize_words(
        batch["text"].filter(is_new_source).to_pylist()
    )
    source_idx = is_new_source.cumsum() - 1
    source_ids = batch["seniority"].to_pylist()
    row_idx = pc.list_parent_indices(batch["matches"]).to_numpy()
    text_no, *fields = (
        field.to_numpy() for field in batch["matches"].flatten().flatten()
    )
    order = np.lexsort([text_no, row_idx])
    row_idx = row_idx[order]
    text_no = text_no[order]
    seeds = np.column_stack(fields)[order]
    group_starts = np.flatnonzero(
        arrays.run_start_mask(row_idx) | arrays.run_start_mask(text_no)
    )
    for low, high in pairwise([*group_starts, len(order)]):
        for runs in chaining.chains(
            chaining.merge_seed_runs(seeds[low:high].tolist()), SEED_WORDS
        ):
            if runs[-1].ours + runs[-1].length - runs[0].ours >= min_span:
                source_words = hashes[
                    offsets[source_idx[row_idx[low]]] : offsets[
                        source_idx[row_idx[low]] + 1
                    ]
                ]
                start = max(runs[0].theirs - margin, 0)
                context_words = source_words[
                    start : runs[-1].theirs + runs[-1].length + margin
                ]
                flat_runs = [
                    value for x, y, length in runs for value in (x, y - start, length)
                ]
                yield text_no[low], source_ids[
                    row_idx[low]
                ], flat_runs, context_words.astype(np.int32)


def _align_chains(
    texts: DistinctTexts, chains: DataFrame, repeat: RepeatCriteria
) -> DataFrame:
    """Align each chain word by word and return the matching passages."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.batch_slices(
                pc.binary_length(batch["text"]).to_numpy()
            ):
                passages = list(_align_batch(batch[chunk], repeat))
                yield pa.RecordBatch.from_struct_array(
                    pa.array(passages, seed_search.FOUND)
                )

    return (
        chains.groupBy("text_no")
        .agg(collect_list(struct("source_id", "runs", "words")).alias("chains"))
        .join(texts.table.select("text_no", "text"), "text_no")
        .mapInArrow(align_partition, from_arrow_type(seed_search.FOUND))
    )


def _align_batch(batch: pa.RecordBatch, repeat: RepeatCriteria) -> Iterator[tuple]:
    hashes, offsets, *_ = tokenize_words(batch["text"].to_pylist())
    for row_idx, text_no in enumerate(batch["text_no"].to_pylist()):
        query_words = (
            hashes[offsets[row_idx] : offsets[row_idx + 1]].astype(np.int32).tolist()
        )
        for chain in batch["chains"][row_idx]:
            runs = chain["runs"].values.to_numpy().reshape(-1, 3).tolist()
            source_words = chain["words"].values.to_numpy().tolist()
            passages = chaining.aligned(
                query_words, source_words, runs, repeat.min_words, repeat.min_identity
            )
            yield from (
                (text_no, *passage, chain["source_id"].as_py()) for passage in passages
            )


def _group_passages_by_text(passages: DataFrame) -> DataFrame:
    passage = array("start", "end", "edits", "source_id")
    return passages.groupBy("text_no").agg(collect_list(passage).alias("aligned"))


def _find_unaligned_seeds(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the shared seeds that have at least one word not covered by any passage.

    ``previous`` is 0 (no previous word) for the first seed of each consecutive run.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.batch_slices(
                batch["shared"].value_lengths().to_numpy()
            ):
                yield _find_unaligned_in_batch(batch[chunk])

    return (
        seeds.select("seniority", "text_no", "shared")
        .where(size("shared") > 0)
        .join(_group_passages_by_text(passages), "text_no", "left")
        .mapInArrow(
            filter_partition,
            "seed long, seniority long, text_no long, position int, previous int",
        )
    )


def _find_unaligned_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    seed, position, previous = (
        field.to_numpy() for field in batch["shared"].flatten().flatten()
    )
    text_idx = pc.list_parent_indices(batch["shared"]).to_numpy()
    seed_starts = (text_idx << 32) + position
    passages = batch["aligned"].flatten().flatten().to_numpy().reshape(-1, 4)
    base_offsets = pc.list_parent_indices(batch["aligned"]).to_numpy() << 32
    starts, ends = np.sort(base_offsets + passages[:, :2].T)
    is_unaligned = np.zeros(len(seed_starts), bool)
    for word_pos in (seed_starts + step for step in range(SEED_WORDS)):
        is_unaligned |= starts.searchsorted(word_pos, "right") == ends.searchsorted(
            word_pos, "right"
        )
    indices = np.flatnonzero(is_unaligned)
    return pa.record_batch(
        {
            "seed": seed[indices],
            "seniority": batch["seniority"].take(text_idx[indices]),
            "text_no": batch["text_no"].take(text_idx[indices]),
            "position": position[indices],
            "previous": previous[indices]
            * ~arrays.run_start_mask(seed_starts[indices] - np.arange(len(indices))),
        }
    )


def _summarize_repeats(
    strings: list[str],
    aligned: pa.Array,
    original_ids: pa.Array,
    repeat: RepeatCriteria,
) -> Iterator[tuple]:
    """Yield the word count, duplicate word count and duplicate passages of each text."""
    words = tokenize_words(strings)
    for text, (low, high), alignments, original_id in zip(
        strings,
        pairwise(words.offsets.tolist()),
        aligned.to_pylist(),
        original_ids.to_pylist(),
    ):
        n_words = high - low
        if original_id is not None and n_words >= repeat.min_words:
            yield n_words, n_words, [(0, len(text.encode()), n_words, 0, original_id)]
        elif not alignments:
            yield n_words, 0, []
        else:
            # Sort by start, breaking ties by longest span, fewest edits, then earliest source.
            alignments.sort(key=lambda x: (x[0], -x[1], *x[2:]))
            byte_offsets = np.flatnonzero(
                np.frombuffer(text.encode() + b" ", np.uint8) >> 6 != 0b10
            )
            starts = byte_offsets[words.starts[low:high]]
            ends = byte_offsets[words.ends[low:high]]
            passages, n_removed_words, max_end = [], 0, 0
            for start, end, edits, source_id in alignments:
                if end > max_end:
                    passages.append(
                        (starts[start], ends[end - 1], end - start, edits, source_id)
                    )
                    n_removed_words += end - max(start, max_end)
                    max_end = end
            yield n_words, n_removed_words, passages
