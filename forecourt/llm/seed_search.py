"""Search all earlier occurrences of each seed until one aligns or the candidates are exhausted.

Each seed occurrence carries its context, the surrounding words. Query occurrences (``asks`` is
true) are compared with earlier source occurrences in tiles of bounded size, which spreads a hot
seed over many tasks. Bounds that hold for every passage in a context prune most pairs, and a task
emits only pairs that align. Within a frequently repeated line, occurrences with the same previous
word need not be compared. The tile count for the line's first seed still grows quadratically with
its occurrences, so tiles are shuffled in waves of bounded size, each released before the next.

The first pass uses one-byte word hashes. Collisions can only cause false positives, so hits are
verified on the full texts, and a seed whose source fails verification is retried with full hashes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm import arrays, chaining
from forecourt.llm.chaining import RepeatCriteria
from forecourt.llm.corpus import stored
from forecourt.llm.words import tokenize_words
from forecourt.operators.joins import join_lookup

# Approximate number of query occurrences, and of source occurrences, in each tile.
TILE_ROWS = 4096

# Batch sizes for queries, sources and pairs. These bound the memory used by a task.
_ASKERS, _HOLDERS, _PAIRS = 256, 16, 4000

# Schema of a matched passage, from word ``start`` up to word ``end`` of a text.
FOUND = pa.struct(
    {"text_no": pa.int64()}
    | dict.fromkeys(["start", "end", "edits"], pa.int32())
    | {"source_id": pa.int64()}
)
_TRIED = pa.struct([*FOUND, pa.field("position", pa.int32())])
_TILE = ("seed", "asking_part", "holding_part")


def find_passages_at_seeds(
    query_seeds: DataFrame,
    seeds: DataFrame,
    texts: DataFrame,
    repeat: RepeatCriteria,
    wave_bytes: int,
) -> DataFrame:
    """Return ``FOUND`` rows for passages that align a query seed with an earlier one in ``seeds``.

    Both seed inputs have seed, seniority, text_no, position, and a hash of the ``previous`` word.
    A pair with the same previous word is deferred to the preceding seed, so ``previous`` must be 0
    if that seed is not a query. About ``wave_bytes`` of contexts are shuffled at a time.
    """
    passages = []
    for hash_dtype in (np.uint8, np.uint32):
        occurrences = _find_seed_occurrences(query_seeds, seeds)
        contexts = _with_contexts(_assign_parts(occurrences), texts, repeat, hash_dtype)
        hits = _find_hits(stored(contexts, "zstd"), repeat, hash_dtype, wave_bytes)
        checked_hits = stored(_verify_on_full_texts(hits, texts, repeat))
        passages.append(checked_hits.where("start IS NOT NULL").drop("position"))
        false_positives = checked_hits.where("start IS NULL")
        if false_positives.isEmpty():
            break
        retry_keys = stored(false_positives.select("text_no", "position").distinct())
        occurrences = occurrences.drop("asking_parts", "holding_parts")
        query_seeds = stored(
            occurrences.where("asks")
            .drop("asks")
            .join(retry_keys, retry_keys.columns, "semi")
        )
        seeds = occurrences.where("NOT asks").drop("asks")
    return passages[0].union(passages[1]) if passages[1:] else passages[0]


def _find_seed_occurrences(query_seeds: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return queries and earlier sources, with the per-seed number of buckets for each side."""
    latest_queries = query_seeds.groupBy("seed").agg(F.max("seniority").alias("latest"))
    sources = (
        join_lookup(seeds, latest_queries, ["seed"], "inner")
        .where("seniority < latest")
        .drop("latest")
    )
    sources = stored(sources, "zstd").withColumn("asks", lit(False))
    occurrences = query_seeds.withColumn("asks", lit(True)).unionByName(sources)
    bucket_counts = occurrences.groupBy("seed").agg(
        _num_parts(count_if("asks")).alias("asking_parts"),
        _num_parts(count_if(~col("asks"))).alias("holding_parts"),
        expr("min(previous) < max(previous) OR min(previous) = 0").alias("opens_a_run"),
    )
    bucket_counts = bucket_counts.where("opens_a_run AND holding_parts > 0").drop(
        "opens_a_run"
    )
    return stored(join_lookup(occurrences, bucket_counts, ["seed"], "inner"), "zstd")


def _assign_parts(occurrences: DataFrame) -> DataFrame:
    """Add each occurrence's bucket (``part``) and the number of tiles it goes to (``copies``).

    If the queries with the most frequent previous word exceed one tile, they get dedicated buckets,
    numbered after the seed's ``opening_parts``. These are compared only with sources that have a
    different previous word, which are coalesced into fewer buckets (``merged_parts``).
    """
    counts = (
        occurrences.where("asking_parts > 1")
        .groupBy("seed", "previous")
        .agg(count_if("asks").alias("askers"), count_if(~col("asks")).alias("holders"))
    )
    is_frequent = (col("askers") > TILE_ROWS) & (col("previous") != 0)
    dominant = F.max(when(is_frequent, struct("askers", "holders", "previous")))
    skew_stats = counts.groupBy("seed").agg(
        dominant["previous"].alias("usual"),
        _num_parts(F.sum("askers") - dominant["askers"]).alias("opening_parts"),
        _num_parts(dominant["askers"]).alias("following_parts"),
        _num_parts(F.sum("holders") - dominant["holders"]).alias("merged_parts"),
    )

    is_query = col("asks")
    follows_dominant = col("previous") == col("usual")
    num_opening = coalesce("opening_parts", "asking_parts")
    num_following = col("following_parts")
    salt = xxhash64("seniority", "position")
    bucket = (
        when(~is_query, pmod(salt, "holding_parts"))
        .when(follows_dominant, num_opening + pmod(salt, num_following))
        .otherwise(pmod(salt, num_opening))
    )
    num_copies = (
        when(is_query & follows_dominant, col("merged_parts"))
        .when(is_query, col("holding_parts"))
        .when(follows_dominant, num_opening)
        .otherwise(num_opening + zeroifnull(num_following))
    )
    return (
        join_lookup(
            occurrences, stored(skew_stats.where("usual IS NOT NULL")), ["seed"]
        )
        .withColumns(
            {
                "part": bucket.cast("int"),
                "copies": num_copies,
                "opening_parts": num_opening,
            }
        )
        .where("copies > 0")
        .drop("asking_parts", "holding_parts", "usual", "following_parts")
    )


def _num_parts(count: Column) -> Column:
    return ceil(count / TILE_ROWS).cast("int")


def _with_contexts(
    occurrences: DataFrame, texts: DataFrame, repeat: RepeatCriteria, hash_dtype: type
) -> DataFrame:
    """Add ``context``, the word hashes around each position, zero-padded at the text boundaries."""
    radius = repeat.reach

    def add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in arrays.batch_slices(
                sizes + 16 * batch["rows"].value_lengths().to_numpy()
            ):
                hashes, offsets, *_ = tokenize_words(
                    batch["text"][row_slice].to_pylist()
                )
                padded_offsets = offsets + radius * np.arange(len(offsets))
                padded = np.zeros(padded_offsets[-1] + radius, hash_dtype)
                padded[
                    arrays.concat_ranges(padded_offsets[:-1] + radius, np.diff(offsets))
                ] = _narrow_hashes(hashes, hash_dtype)
                nested = batch["rows"][row_slice]
                flattened = pa.RecordBatch.from_struct_array(nested.flatten())
                window_starts = (
                    padded_offsets[pc.list_parent_indices(nested).to_numpy()]
                    + flattened["position"].to_numpy()
                )
                contexts = sliding_window_view(padded, 2 * radius)[window_starts]
                byte_offsets = contexts[0].nbytes * np.arange(len(window_starts) + 1)
                yield flattened.append_column(
                    "context", arrays.to_binary_array(contexts, byte_offsets)
                )

    per_text = occurrences.groupBy("text_no").agg(
        collect_list(struct(*occurrences.columns)).alias("rows")
    )
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in occurrences.dtypes), "context binary"]
    )
    return per_text.join(texts.select("text_no", "text"), "text_no").mapInArrow(
        add_contexts, schema
    )


def _narrow_hashes(hashes: np.ndarray, hash_dtype: type) -> np.ndarray:
    return np.maximum(hashes.astype(hash_dtype), 1)


def _find_hits(
    occurrences: DataFrame, repeat: RepeatCriteria, hash_dtype: type, wave_bytes: int
) -> DataFrame:
    """Find at most one source with an aligning context for each query and source bucket."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            offsets = np.append(_tile_starts(batch), len(batch))
            for tile_slice in arrays.batch_slices(np.diff(offsets), TILE_ROWS):
                bounds = offsets[tile_slice.start : tile_slice.stop + 1]
                tiles = batch[bounds[0] : bounds[-1]].append_column(
                    "tile", arrays.offsets_to_segment_ids(bounds)
                )
                yield _find_hits_in_batch(tiles, repeat, hash_dtype)

    context_bytes = 2 * repeat.reach * np.dtype(hash_dtype).itemsize
    shuffle_bytes = (
        occurrences.select(zeroifnull(F.sum("copies"))).first()[0] * context_bytes
    )
    num_waves = max(math.ceil(shuffle_bytes / wave_bytes), 1)
    hits = [
        stored(
            _replicate_to_tiles(occurrences, wave, num_waves)
            .repartition(*_TILE)
            .sortWithinPartitions(*_TILE)
            .mapInArrow(
                search_tiles,
                "text_no long, position int, source_no long, source_position int",
            )
        )
        for wave in range(num_waves)
    ]
    return reduce(DataFrame.union, hits)


def _replicate_to_tiles(occurrences: DataFrame, wave: int, num_waves: int) -> DataFrame:
    """Replicate occurrences to one wave's tiles, a subset of the diagonals of each seed's grid."""

    def paired_buckets(bucket: Column, start: Column, stop: Column) -> Column:
        first = start + pmod(
            wave - bucket - start - xxhash64("seed") % num_waves, lit(num_waves)
        )
        return when(first < stop, sequence(first, stop - 1, lit(num_waves))).otherwise(
            array()
        )

    is_query = col("asks")
    own_bucket = col("part")
    other_bucket = col("other")
    num_opening = col("opening_parts")
    num_copies = col("copies")
    merged_bucket = try_mod(own_bucket, "merged_parts")
    target_buckets = when(
        is_query, paired_buckets(own_bucket, lit(0), num_copies)
    ).otherwise(
        concat(
            paired_buckets(own_bucket, lit(0), num_opening),
            paired_buckets(merged_bucket, num_opening, num_copies),
        )
    )
    source_bucket = (
        when(is_query, other_bucket)
        .when(other_bucket < num_opening, own_bucket)
        .otherwise(merged_bucket)
    )
    return (
        occurrences.withColumn("other", explode(target_buckets))
        .withColumn("asking_part", when(is_query, own_bucket).otherwise(other_bucket))
        .withColumn("holding_part", source_bucket)
        .select(
            *_TILE,
            "asks",
            "part",
            "seniority",
            "text_no",
            "position",
            "previous",
            "context",
        )
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        np.any(
            [arrays.run_start_mask(batch[name].to_numpy()) for name in _TILE], axis=0
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(combined)[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_hits_in_batch(
    batch: pa.RecordBatch, repeat: RepeatCriteria, hash_dtype: type
) -> pa.RecordBatch:
    batch = batch.sort_by(
        [(name, "ascending") for name in ("tile", "seniority", "position")]
    )
    contexts = (
        arrays.to_byte_buffer(batch["context"])[0]
        .view(hash_dtype)
        .reshape(len(batch), -1)
    )
    buckets, hits = batch["part"].to_numpy(), []
    for pairs in _generate_candidate_pairs(batch, contexts, repeat):
        queries, sources = pairs[:, _has_min_word_overlap(contexts, pairs, repeat)]
        for in_bucket in (
            buckets[sources] == bucket for bucket in np.unique(buckets[sources])
        ):
            hits += _select_best_sources(
                contexts, queries[in_bucket], sources[in_bucket], repeat
            ).items()
    locations = batch.select(["text_no", "position"])
    query_locations, source_locations = (
        locations.take(side) for side in np.array(hits, np.int64).reshape(-1, 2).T
    )
    names = ["text_no", "position", "source_no", "source_position"]
    return pa.record_batch(query_locations.columns + source_locations.columns, names)


def _generate_candidate_pairs(
    batch: pa.RecordBatch, contexts: np.ndarray, repeat: RepeatCriteria
) -> Iterator[np.ndarray]:
    """Yield pairs of a query and an earlier source that share enough word trigrams.

    An edit changes at most three trigrams. All pairs for a query are yielded in the same array.
    """
    tile, rank, previous = (
        batch[name].to_numpy() for name in ("tile", "seniority", "previous")
    )
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    queries, sources = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    # Group queries with the same frequent previous word, so sources that share it can be skipped.
    _, inverse, counts = np.unique(
        previous[queries], return_inverse=True, return_counts=True
    )
    queries = queries[
        np.lexsort([previous[queries] * (counts[inverse] > _ASKERS), tile[queries]])
    ]
    bucket_key = tile << 32 | batch["part"].to_numpy()
    earliest_by_context = {
        (bucket_key[row], contexts[row].tobytes()): row
        for row in sources[::-1].tolist()
    }
    sources = np.array(sorted(earliest_by_context.values()), np.int64)
    source_offsets = np.searchsorted(tile[sources], np.arange(tile[-1] + 2))

    trigrams = _trigram_hashes(contexts)
    thresholds = _trigram_thresholds(repeat)
    has_trigram = np.zeros((1 << 16, _ASKERS), np.min_scalar_type(trigrams.shape[1]))
    pairs, num_pairs = [], 0
    for start in range(0, len(queries), _ASKERS):
        query_block = queries[start : start + _ASKERS]
        flat_indices = (
            trigrams[query_block].astype(np.intp) * _ASKERS
            + np.arange(len(query_block))[:, None]
        )
        has_trigram.ravel()[flat_indices], has_trigram[0] = 1, 0
        for low, high in pairwise(
            [
                *np.flatnonzero(arrays.run_start_mask(tile[query_block])),
                len(query_block),
            ]
        ):
            tile_queries = query_block[low:high]
            candidates = sources[slice(*source_offsets[tile[tile_queries[0]] :][:2])]
            candidates = candidates[rank[candidates] < rank[tile_queries].max()]
            if previous[tile_queries].min() == previous[tile_queries].max() != 0:
                candidates = candidates[
                    previous[candidates] != previous[tile_queries[0]]
                ]
            for source_block in (
                candidates[i : i + _HOLDERS]
                for i in range(0, len(candidates), _HOLDERS)
            ):
                source_idx, query_idx = _pairs_meeting_thresholds(
                    has_trigram[trigrams[source_block].T, low:high], thresholds
                )
                if len(source_idx):
                    query = tile_queries[query_idx]
                    source = source_block[source_idx]
                    starts_run = (previous[query] != previous[source]) | (
                        previous[query] == 0
                    )
                    pairs.append(
                        np.array([query, source])[
                            :, starts_run & (rank[source] < rank[query])
                        ]
                    )
                    num_pairs += pairs[-1].shape[1]
        has_trigram.ravel()[flat_indices] = 0
        if num_pairs >= _PAIRS or (num_pairs and start + _ASKERS >= len(queries)):
            yield np.hstack(pairs)
            pairs, num_pairs = [], 0


def _trigram_hashes(contexts: np.ndarray) -> np.ndarray:
    """Return 16-bit word trigram hashes, ordered from the center outwards; 0 outside the text.

    The hash includes the trigram's side and occurrence number, so each is matched only once.
    """
    multiplier = np.uint32(arrays.GOLDEN >> 32)
    starts = np.arange(contexts.shape[1] - 2) - contexts.shape[1] // 2
    hashes = (starts < 0) * multiplier
    in_bounds = True
    for words in (contexts[:, :-2], contexts[:, 1:-1], contexts[:, 2:]):
        hashes = (hashes + words) * multiplier
        in_bounds = in_bounds & (words > 0)
    center_out_order = np.abs(starts + 1).argsort(kind="stable")
    columns = np.arange(len(starts), dtype=np.uint32)
    hashes = hashes.take(center_out_order, 1) >> 16
    sorted_keys = np.sort(hashes << 16 | columns)
    dup_rows, dup_cols = np.nonzero(
        sorted_keys[:, 1:] >> 16 == sorted_keys[:, :-1] >> 16
    )
    dup_indices = np.arange(len(dup_cols))
    is_run_start = arrays.run_start_mask(
        dup_rows * len(starts) + dup_cols - dup_indices
    )
    dup_ranks = dup_indices - np.maximum.accumulate(dup_indices * is_run_start) + 1
    hashes[dup_rows, sorted_keys[dup_rows, dup_cols + 1] & 0xFFFF] += (
        dup_ranks.astype(np.uint32) * multiplier
    )
    return _narrow_hashes(hashes, np.uint16) * in_bounds.take(center_out_order, 1)


def _trigram_thresholds(repeat: RepeatCriteria) -> list[tuple[int, int]]:
    """Return (window size, minimum shared trigrams) for growing windows around the center.

    Each minimum applies to repeats that need a window of that size. Lengths are measured on the
    source. Each extra word in the source is an edit that changes only two of the query's trigrams.
    """
    requirements = [
        (
            2 * (num_words + extra),
            max(num_words - 2 - 3 * repeat.most_edits(num_words) + extra, 0),
        )
        for num_words in range(repeat.min_words, repeat.reach + 1)
        for extra in range(repeat.most_edits(num_words) + 1)
    ]
    bounds = [0, *(eighths * repeat.reach // 4 for eighths in range(5, 9))]
    return [
        (high, min(n for window, n in requirements if window > low))
        for low, high in pairwise(bounds)
    ]


def _pairs_meeting_thresholds(
    shared: np.ndarray, thresholds: list[tuple[int, int]]
) -> tuple[np.ndarray, ...]:
    """Return the source and query indices that meet any threshold, given per-trigram matches."""
    total, meets_threshold, low = 0, False, 0
    for high, min_shared in thresholds:
        total = total + shared[low:high].sum(0, shared.dtype)
        meets_threshold = meets_threshold | (total >= min_shared)
        low = high
    return meets_threshold.nonzero()


def _has_min_word_overlap(
    contexts: np.ndarray, pairs: np.ndarray, repeat: RepeatCriteria
) -> np.ndarray:
    """Check that each pair shares enough words for the shortest repeat, matching them per side."""
    is_used = np.bincount(pairs.ravel(), minlength=len(contexts)) > 0
    sides = contexts[is_used].astype(np.uint8).reshape(-1, repeat.reach)
    counts = np.zeros((len(sides) // 2, 2 * 256), np.min_scalar_type(2 * repeat.reach))
    flat_indices = sides + 256 * np.arange(len(sides))[:, None]
    np.add.at(
        counts.ravel(),
        flat_indices.ravel(),
        (contexts[is_used] > 0).astype(counts.dtype).ravel(),
    )
    pair_blocks = np.array_split(
        (is_used.cumsum() - 1)[pairs], pairs.size // _PAIRS + 1, axis=1
    )
    overlaps = [
        np.minimum(*counts[block]).sum(1, counts.dtype) for block in pair_blocks
    ]
    return np.concatenate(overlaps) >= repeat.min_words - repeat.most_edits(
        repeat.min_words
    )


def _select_best_sources(
    contexts: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    repeat: RepeatCriteria,
) -> dict[int, int]:
    """Map each query to the aligning source with the longest exact match, the earliest on ties.

    This ensures that the passage covers all subsequent seeds that were deferred to this one.
    """
    radius = repeat.reach
    prefix_lengths = []
    for start in range(0, len(queries), _PAIRS):
        query_words, source_words = (
            contexts[side[start : start + _PAIRS], radius:]
            for side in (queries, sources)
        )
        prefix_lengths.append(_common_prefix_lengths(query_words, source_words))
    order = np.argsort(
        (queries * (radius + 1) - np.concatenate(prefix_lengths)) * len(contexts)
        + sources
    )
    queries, sources = queries[order], sources[order]
    candidate_rank = np.arange(len(queries)) - np.searchsorted(queries, queries)

    hits: dict[int, int] = {}
    pending = np.argsort(candidate_rank, kind="stable")
    while len(pending):
        block = pending[:_PAIRS]
        pending = pending[_PAIRS:]
        block = block[
            _may_align(contexts[queries[block]], contexts[sources[block]], repeat)
        ]
        for query, source in zip(queries[block].tolist(), sources[block].tolist()):
            if query not in hits:
                context_pair = contexts[query], contexts[source]
                query_words, source_words = (
                    side[side > 0].tolist() for side in context_pair
                )
                query_pos, source_pos = (
                    int(np.count_nonzero(side[:radius])) for side in context_pair
                )
                if chaining.find_passage_through(
                    query_words, source_words, query_pos, source_pos, repeat
                ):
                    hits[query] = source
        pending = pending[~np.isin(queries[pending], list(hits))]
    return hits


def _common_prefix_lengths(
    query_words: np.ndarray, source_words: np.ndarray
) -> np.ndarray:
    """Return the length, in words, of each pair's common prefix."""
    differs = (query_words != source_words) | (query_words == 0)
    return np.where(differs.any(1), differs.argmax(1), query_words.shape[1])


def _may_align(
    query_words: np.ndarray, source_words: np.ndarray, repeat: RepeatCriteria
) -> np.ndarray:
    """Check each context pair for a long and similar enough alignment through the center."""
    radius = repeat.reach
    max_edits = repeat.most_edits(repeat.reach)
    backward = _banded_alignment_lengths(
        query_words[:, radius - 1 :: -1], source_words[:, radius - 1 :: -1], max_edits
    )
    forward = _banded_alignment_lengths(
        query_words[:, radius:], source_words[:, radius:], max_edits
    )
    is_candidate = np.zeros(len(query_words), bool)
    for edits in range(max_edits + 1):
        is_candidate |= repeat.allows(
            (backward[: edits + 1] + forward[edits::-1]).max(0), edits
        )
    return is_candidate


def _banded_alignment_lengths(
    query_words: np.ndarray, source_words: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the number of aligned query words for each edit budget up to ``max_edits`` and pair.

    Alignments must end on a matching word. The edit-distance tables of all pairs are filled
    together, in a band around the diagonal. A common prefix, such as a repeated line, leaves the
    band unchanged, so each pair starts after it.
    """
    count, width = query_words.shape
    pairs, prefix_lengths = np.arange(count), _common_prefix_lengths(
        query_words, source_words
    )

    def skip_prefix(words: np.ndarray, margin: int) -> np.ndarray:
        padded = np.pad(words, [(0, 0), (margin, width + margin)])
        return sliding_window_view(padded, width + 2 * margin, 1)[
            pairs, prefix_lengths
        ].T.copy()

    lengths = np.zeros((max_edits + 1, count), np.int32)
    lengths[0] = prefix_lengths
    query_words, source_words = skip_prefix(query_words, 0), skip_prefix(
        source_words, max_edits
    )
    dtype = np.min_scalar_type(width + 2 * max_edits + 2).type
    band = (
        np.abs(np.arange(-max_edits, max_edits + 1))
        .astype(dtype)[:, None]
        .repeat(count, 1)
    )
    for step in range(width):
        differs = (source_words[step : step + len(band)] != query_words[step]).view(
            np.uint8
        )
        match_cost = (band + differs * dtype(max_edits + 1)).min(0)
        matched = np.flatnonzero((match_cost <= max_edits) & (query_words[step] > 0))
        lengths[match_cost[matched], pairs[matched]] = (
            prefix_lengths[pairs[matched]] + step + 1
        )
        band = _next_band(band, differs)
        active = np.flatnonzero((band.min(0) <= max_edits) & (query_words[step] > 0))
        if not len(active):
            break
        if 2 * len(active) < len(pairs):
            query_words, source_words, band = (
                arr.take(active, 1) for arr in (query_words, source_words, band)
            )
            pairs = pairs[active]
    return np.array(list(accumulate(lengths, np.maximum)))


def _next_band(above: np.ndarray, differs: np.ndarray) -> np.ndarray:
    """Advance the edit distance on each diagonal by one query word."""
    band = above + differs
    np.minimum(band[:-1], above[1:] + 1, out=band[:-1])
    for shift in (1 << power for power in range((len(band) // 2).bit_length())):
        np.minimum(band[shift:], band[:-shift] + shift, out=band[shift:])
    return band


def _verify_on_full_texts(
    hits: DataFrame, texts: DataFrame, repeat: RepeatCriteria
) -> DataFrame:
    """Return ``_TRIED`` rows with the hits' full-length passages, or nulls for false positives."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy() for name in ("text", "source")
            )
            for row_slice in arrays.batch_slices(sizes):
                results = list(_verify_batch(batch[row_slice], repeat))
                yield pa.RecordBatch.from_struct_array(pa.array(results, _TRIED))

    text_ids = hits.select(
        explode(array("text_no", "source_no")).alias("text_no")
    ).distinct()
    texts = texts.select("text_no", "seniority", "text")
    texts = stored(texts.join(stored(text_ids, "zstd"), "text_no", "semi"), "zstd")
    positions = sort_array(collect_list(array("position", "source_position")))
    sources = texts.select("text_no", "seniority", "text").toDF(
        "source_no", "source_id", "source"
    )
    pairs = hits.groupBy("text_no", "source_no").agg(positions.alias("places"))
    pairs = stored(pairs.join(sources, "source_no"), "zstd")
    pairs = pairs.join(texts.select("text_no", "text"), "text_no")
    return pairs.mapInArrow(verify_batches, from_arrow_type(_TRIED))


def _verify_batch(pairs: pa.RecordBatch, repeat: RepeatCriteria) -> Iterator[tuple]:
    tokenized = [tokenize_words(pairs[name].to_pylist()) for name in ("text", "source")]
    for row, pair in enumerate(
        pairs.select(["text_no", "source_id", "places"]).to_pylist()
    ):
        query_words, source_words = (
            _narrow_hashes(hashes[offsets[row] : offsets[row + 1]], np.uint32).tolist()
            for hashes, offsets, *_ in tokenized
        )
        covered_end = 0
        for query_pos, source_pos in pair["places"]:
            if (
                query_pos
                + chaining.common_prefix_length(
                    query_words, source_words, query_pos, source_pos
                )
                > covered_end
            ):
                passage = chaining.find_passage_through(
                    query_words, source_words, query_pos, source_pos, repeat
                )
                covered_end = passage.end if passage else covered_end
                yield pair["text_no"], *(passage or [None] * 3), pair[
                    "source_id"
                ], query_pos
