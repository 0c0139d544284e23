"""Weighted sets of word shingles, with consistent weighted sampling and exact comparison."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm import arrays
from forecourt.llm.words import tokenize_words


class WeightedSets(NamedTuple):
    """A batch of sets stored in flat arrays, each with its ``elements`` sorted ascending."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return arrays.sums(self.weights, self.offsets)

    def take(self, indices: np.ndarray) -> "WeightedSets":
        """Return the sets at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        positions = arrays.concat_ranges(self.offsets[indices], sizes)
        return WeightedSets(
            self.elements[positions],
            self.weights[positions],
            arrays.lengths_to_offsets(sizes),
        )

    def keep(self, mask: np.ndarray) -> "WeightedSets":
        """Filter the elements of every set by a boolean mask."""
        offsets = arrays.lengths_to_offsets(arrays.sums(mask, self.offsets))
        return WeightedSets(self.elements[mask], self.weights[mask], offsets)

    def overlaps(self, other: "WeightedSets") -> np.ndarray:
        """Sum the minimum weights each set shares with ``other``, a single non-empty set."""
        positions = np.searchsorted(other.elements, self.elements).clip(
            max=len(other.elements) - 1
        )
        other_weights = np.where(
            other.elements[positions] == self.elements, other.weights[positions], 0.0
        )
        return arrays.sums(np.minimum(self.weights, other_weights), self.offsets)


def count_shingles(texts: Sequence[str], width: int) -> WeightedSets:
    """Count each text's shingles of ``width`` words. A shorter text forms a single shingle."""
    hashes, offsets, *_ = tokenize_words(texts)
    windows = arrays.rolling_hashes(hashes, width)
    per_text = [
        (
            np.sort(windows[start : end - width + 1])
            if end - start >= width
            else arrays.rolling_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    shingles = np.concatenate([windows[:0], *per_text])
    offsets = arrays.lengths_to_offsets(list(map(len, per_text)))
    run_starts = np.flatnonzero(
        arrays.run_start_mask(shingles)
        | arrays.run_start_mask(arrays.offsets_to_segment_ids(offsets))
    )
    counts = np.diff(run_starts, append=len(shingles)).astype(np.float64)
    return WeightedSets(
        shingles[run_starts], counts, np.searchsorted(run_starts, offsets)
    )


def weighted_minhash(sets: WeightedSets, num_samples: int) -> np.ndarray:
    """Return a signature of ``num_samples`` hashes per set, one per row. Sets must be non-empty.

    Two sets match on a sample with probability equal to their weighted Jaccard similarity (Ioffe,
    "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). An element's two gamma
    variates and its uniform variate are derived from its hash, so they are identical across tasks.
    """
    elements = sets.elements.view(np.uint64)
    log_weights = np.log(sets.weights).astype(np.float32)
    positions = np.arange(len(elements))
    signatures = np.empty((len(sets.offsets) - 1, num_samples), np.uint64)
    for sample, salt in enumerate(arrays.splitmix64(np.arange(num_samples))):
        bits = arrays.splitmix64(elements ^ salt)
        uniform = (bits.view(np.uint16).astype(np.float32) + 0.5) / 2**16
        step = -np.log(uniform[0::4] * uniform[1::4])
        scale = -np.log(uniform[2::4] * uniform[3::4])
        shift = (bits * arrays.GOLDEN >> 40).astype(np.float32) / 2**24
        level = np.floor(log_weights / step + shift)
        scores = scale * np.exp(-step * (level - shift + 1))
        # Positive floats sort like their bit patterns, so score and position pack into one key.
        packed_keys = scores.view(np.int32).astype(np.int64) << 32 | positions
        min_positions = np.minimum.reduceat(packed_keys, sets.offsets[:-1]) & 0xFFFFFFFF
        level_hashes = arrays.splitmix64(level[min_positions].astype(np.int64))
        signatures[:, sample] = bits[min_positions] ^ level_hashes
    return signatures
