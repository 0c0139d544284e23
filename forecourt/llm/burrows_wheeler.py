"""Find duplicate substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are sorted only within small shards. The shard BWTs are then merged by refining an
interleave of their rows (Holt and McMillan, "Merging of Multi-String BWTs with Applications",
2014): each pass stably sorts the rows by their preceding symbol, extending the sorted prefix by one
symbol. An interval splits where adjacent rows stop sharing a prefix, and singleton intervals are
dropped as resolved (Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm",
2017). The intervals remaining after n passes are the repeated substrings of n bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm import arrays

# Row indices within a shard use 16 bits, so three ranks and a row index pack into one sort key.
_ROW_BITS = 16
MAX_STRING_BYTES = 1 << 12
SHARD_SYMBOLS = (1 << _ROW_BITS) - MAX_STRING_BYTES - 2


class BwtShard(NamedTuple):
    """One row per suffix, in sorted order. ``symbols`` is the BWT: the byte preceding each suffix.

    ``longer`` is the LF mapping: the row of the suffix that starts at that byte. ``positions`` is
    each suffix's offset in the data, and ``depths`` is its byte offset within its own string.
    """

    symbols: np.ndarray
    longer: np.ndarray
    positions: np.ndarray
    depths: np.ndarray


def build_bwt_shards(
    data: np.ndarray, offsets: np.ndarray, shard_size: int = SHARD_SYMBOLS
) -> list[BwtShard]:
    """Group non-empty strings of up to ``MAX_STRING_BYTES`` into shards and build each shard's BWT."""
    batches = arrays.batch_slices(np.diff(offsets) + 1, shard_size)
    return [
        _build_bwt_shard(data, offsets[batch.start : batch.stop + 1])
        for batch in batches
    ]


def find_repeated_intervals(
    shards: Sequence[BwtShard], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of repeated substrings of ``length`` bytes, grouped by substring.

    Also returns the offsets of these intervals. Substrings never cross a string boundary.
    """
    symbols, lf_mapping, positions, depths = map(np.concatenate, zip(*shards))
    shard_sizes = [len(shard.symbols) for shard in shards]
    lf_mapping += np.repeat(
        arrays.lengths_to_offsets(shard_sizes)[:-1].astype(np.int32), shard_sizes
    )

    # Each pass prepends a byte to every suffix, so keep only rows with enough preceding bytes.
    interleave = np.flatnonzero(depths >= length)
    interval_ids = np.zeros(len(interleave), np.int32)
    for _ in range(length):
        preceding = symbols.take(interleave)
        order = preceding.argsort(kind="stable")
        is_boundary = arrays.run_start_mask(
            preceding.take(order)
        ) | arrays.run_start_mask(interval_ids.take(order))
        is_repeated = ~is_boundary
        is_repeated[:-1] |= ~is_boundary[1:]
        interleave = lf_mapping.take(interleave).take(order[is_repeated])
        interval_ids = is_boundary[is_repeated].cumsum(dtype=np.int32)
    starts = np.flatnonzero(arrays.run_start_mask(interval_ids))
    return positions[interleave], np.append(starts, len(interleave))


def _build_bwt_shard(data: np.ndarray, offsets: np.ndarray) -> BwtShard:
    """Build one shard's BWT, shifting byte values up by 1 so that 0 can terminate each string."""
    lengths = np.diff(offsets) + 1
    text = np.insert(
        data[offsets[0] : offsets[-1]] + np.uint16(1), offsets[1:] - offsets[0], 0
    )
    suffix_array = _build_suffix_array(text)
    preceding = text[suffix_array - 1]
    lf_mapping = np.empty(len(text), np.int32)
    lf_mapping[preceding.argsort(kind="stable")] = np.arange(len(text))
    positions = arrays.concat_ranges(offsets[:-1], lengths).astype(np.int32)
    depths = (positions - np.repeat(offsets[:-1], lengths)).astype(np.int16)
    return BwtShard(
        (preceding - 1).astype(np.uint8),
        lf_mapping,
        positions[suffix_array],
        depths[suffix_array],
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by a five-symbol prefix, tripling its length each pass until ranks are unique."""
    row_ids = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    rank_bits = 9
    prefix_length = 1
    while True:
        keys = row_ids.copy()
        ranks_per_key = (64 - _ROW_BITS) // rank_bits
        for step in range(ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks << (64 - (step + 1) * rank_bits)
        keys.sort()
        suffix_array = (keys & ((1 << _ROW_BITS) - 1)).view(np.int64)
        is_new_rank = arrays.run_start_mask(keys >> _ROW_BITS)
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = is_new_rank.cumsum(dtype=np.uint64)
        rank_bits = _ROW_BITS
        prefix_length = prefix_length * ranks_per_key
