"""An index for approximate substring search under a word-level edit distance threshold.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current word, and a hash of the step and the word decides whether to advance. Two
walks misaligned by an edit soon realign, so a small edit distance maps to a small Hamming distance.
A few sampled steps of a walk then form a locality-sensitive hash (LSH) key (Zhang and Zhang,
"EmbedJoin", 2017). Items and item-sized text windows are hashed with many walks, and every key
collision is verified by computing the exact edit distance.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np

from forecourt.llm import arrays
from forecourt.llm.words import TokenizedTexts, infix_edit_distance, tokenize_words

SAMPLED_STEPS = 3

# Items whose lengths lie within this factor share a window size.
SIZE_RATIO = 1.25

# Long walks can diverge permanently, so longer items are indexed in equal parts. At least one part
# has no more than the average number of edits, and verification still covers the whole item.
MAX_WINDOW = 64

# Walks are added in batches of this size until the simulation reaches the target recall.
WALKS_PER_TRY = 16
TRIALS = 2000
MAX_WALKS = 2048

# Simulated copies cycle through substitutions only, insertions only, deletions only, and all three.
_EDIT_MIXES = ((0,), (1,), (2,), (0, 1, 2))

_CELLS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Walks:
    """Random walks over windows of ``size`` words, with a hash multiplier per step and walk.

    ``samples`` holds a random odd multiplier at each walk's sampled steps, and 0 elsewhere.
    """

    size: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, size: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        """Generate walks of ``2 * size`` steps, since each step advances with probability 1/2."""
        coins, multipliers = (
            rng.integers(2**32, size=(2, 2 * size, num_walks), dtype=np.uint32) | 1
        )
        is_sampled = rng.random(coins.shape).argsort(axis=0) < SAMPLED_STEPS
        return cls(size, coins, multipliers * is_sampled)

    @classmethod
    def reaching(cls, recall: float, size: int, length: int, edits: int) -> "Walks":
        """Generate enough walks to reach ``recall`` on ``length``-word copies with random ``edits``.

        A real search tries a window at every word; the simulation uses only three around each copy.
        """
        rng = np.random.default_rng([size, length, edits])
        items = rng.integers(2**32, size=(TRIALS, length), dtype=np.uint32)
        texts = rng.integers(2**32, size=(TRIALS, length + 2 * edits), dtype=np.uint32)
        for item, text, edit_types in zip(items.tolist(), texts, cycle(_EDIT_MIXES)):
            edited = _apply_random_edits(item, edits, edit_types, rng)
            text[edits : edits + len(edited)] = edited
        shifts = edits + np.array([-1, 0, 1]) * ((edits + 2) // 3)

        missed, batches = np.arange(TRIALS), []
        # Reserve half of the allowed misses as a margin for the simulation's sampling error.
        max_misses = (1 - recall) * TRIALS / len(_EDIT_MIXES) / 2
        while np.bincount(missed % len(_EDIT_MIXES)).max(initial=0) > max_misses:
            if len(batches) * WALKS_PER_TRY >= MAX_WALKS:
                raise ValueError(
                    f"no recall of {recall} with {edits} edits in {length} words"
                )
            batches.append(walks := cls.draw(size, WALKS_PER_TRY, rng))
            item_keys = walks.keys(items.ravel(), missed * length)
            text_keys = [
                walks.keys(texts.ravel(), missed * texts.shape[1] + shift)
                for shift in shifts
            ]
            missed = missed[(np.array(text_keys) != item_keys).all(axis=(0, 1))]
        return cls(
            size,
            np.hstack([w.coins for w in batches]),
            np.hstack([w.samples for w in batches]),
        )

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the LSH key per walk and window. Walks are clamped to the window's last word."""
        positions = np.tile(starts, (self.coins.shape[1], 1))
        last_positions = starts + self.size - 1
        keys = np.zeros(positions.shape, np.uint64)
        for coin, sample in zip(self.coins, self.samples):
            emitted = words.take(positions)
            sampled = sample.nonzero()[0]
            keys[sampled] += emitted[sampled] * sample[sampled, None].astype(np.uint64)
            positions += emitted * coin[:, None] >> 31
            np.minimum(positions, last_positions, out=positions)
        return keys


@dataclass(frozen=True)
class _SizeClass:
    """Sorted LSH keys and a bigram filter for the items that share a window size."""

    walks: Walks
    keys: np.ndarray
    items: np.ndarray
    known_pairs: np.ndarray
    min_known_pairs: int

    def candidates(
        self, words: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``item << 32 | midpoint`` for the windows that share a key with an item.

        An edit changes at most two bigrams, so a window with too few indexed bigrams cannot match
        and is skipped before embedding.
        """
        is_known = self.known_pairs.take(bigrams & (len(self.known_pairs) - 1))
        cumulative = np.concatenate(
            [np.zeros(1, np.int32), is_known.cumsum(dtype=np.int32)]
        )
        counts = (
            cumulative[self.walks.size - 1 :]
            - cumulative[: len(cumulative) - self.walks.size + 1]
        )
        starts = np.flatnonzero(counts >= self.min_known_pairs)
        chunk_size = _CELLS_PER_CHUNK // self.walks.coins.shape[1]
        for chunk in (
            starts[i : i + chunk_size] for i in range(0, len(starts), chunk_size)
        ):
            keys = self.walks.keys(words, chunk).ravel()
            low = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            bucket_sizes = np.searchsorted(self.keys, keys[hits], "right") - low[hits]
            item_ids = self.items[arrays.concat_ranges(low[hits], bucket_sizes)]
            midpoints = chunk[hits % len(chunk)] + self.walks.size // 2
            yield np.unique(item_ids << 32 | midpoints.repeat(bucket_sizes))


class EditIndex:
    """Finds text spans that differ from an indexed item in at most ``edit_share`` of its words.

    Exact copies are always found. Copies at the maximum edit distance are found with probability at
    least ``recall``. Items shorter than ``min_words`` words are not indexed.
    """

    def __init__(
        self, items: Sequence[str], edit_share: float, recall: float, min_words: int
    ) -> None:
        hashes, self.offsets, *_ = _tokenize_casefolded(items)
        self.words = hashes.astype(np.uint32)
        self.lengths = np.diff(self.offsets)
        self.edits = (edit_share * self.lengths + 1e-9).astype(np.int64)
        self.parts = np.maximum(-(-self.lengths // MAX_WINDOW), 1)
        self.classes = []
        remaining = np.flatnonzero(self.lengths >= max(min_words, 1))
        while len(remaining):
            sizes = (self.lengths // self.parts)[remaining]
            in_class = sizes <= SIZE_RATIO * sizes.min()
            self.classes.append(self._size_class(remaining[in_class], recall))
            remaining = remaining[~in_class]

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, item index) pair."""
        hashes, offsets, *_ = _tokenize_casefolded(texts)
        # Pad each text so that a shortened copy at its start or end still fills a window.
        sizes = np.diff(offsets)
        padding = np.minimum((self.edits // self.parts).max(initial=0), sizes)
        bounds = arrays.lengths_to_offsets(sizes + 2 * padding)
        starts = bounds[:-1] + padding
        words = np.zeros(bounds[-1] + MAX_WINDOW, np.uint32)
        words[arrays.concat_ranges(starts, sizes)] = hashes.astype(np.uint32)

        bigrams = _bigram_hashes(words)
        hits = [
            hit
            for size_class in self.classes
            for hit in size_class.candidates(words, bigrams)
        ]
        item_ids, positions = np.divmod(
            np.unique(np.concatenate([starts[:0], *hits])), 1 << 32
        )
        text_ids = np.searchsorted(bounds[:-1], positions, "right") - 1
        radius = self.lengths[item_ids] + self.edits[item_ids]
        has_gap = np.diff(positions, prepend=0) > 2 * radius
        is_run_start = (
            arrays.run_start_mask(item_ids) | arrays.run_start_mask(text_ids) | has_gap
        )

        matches: dict[tuple[int, int], int] = {}
        for run_start, run_end in pairwise(
            [*np.flatnonzero(is_run_start), len(is_run_start)]
        ):
            text_id = int(text_ids[run_start])
            item_id = int(item_ids[run_start])
            low = max(positions[run_start] - radius[run_start], starts[text_id])
            high = min(
                positions[run_end - 1] + radius[run_start],
                starts[text_id] + sizes[text_id],
            )
            pattern = self.words[self.offsets[item_id] : self.offsets[item_id + 1]]
            distance = infix_edit_distance(pattern.tolist(), words[low:high].tolist())
            if distance <= matches.get((text_id, item_id), self.edits[item_id]):
                matches[text_id, item_id] = distance
        return matches

    def _size_class(self, item_ids: np.ndarray, recall: float) -> _SizeClass:
        part_indices = arrays.concat_ranges(
            np.zeros_like(item_ids), self.parts[item_ids]
        )
        item_ids = item_ids.repeat(self.parts[item_ids])
        lengths = (self.lengths // self.parts)[item_ids]
        starts = self.offsets[item_ids] + part_indices * lengths
        size = int(lengths.min())
        edits = int((self.edits // self.parts)[item_ids].max())
        walks = Walks.reaching(recall, size, int(lengths.max()), edits)
        keys = walks.keys(self.words, starts).ravel()
        order = keys.argsort()
        bigrams = _bigram_hashes(self.words)[arrays.concat_ranges(starts, lengths - 1)]
        bigram_filter = np.zeros(32 << len(bigrams).bit_length(), bool)
        bigram_filter[bigrams & (len(bigram_filter) - 1)] = True
        key_item_ids = item_ids[order % len(item_ids)]
        return _SizeClass(
            walks, keys[order], key_item_ids, bigram_filter, size - 1 - 2 * edits
        )


def _tokenize_casefolded(texts: Sequence[str]) -> TokenizedTexts:
    return tokenize_words(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    )


def _bigram_hashes(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * np.uint32(arrays.GOLDEN >> 32) + words[1:]).astype(np.intp)


def _apply_random_edits(
    item: list[int], edits: int, edit_types: tuple, rng: np.random.Generator
) -> list[int]:
    """Return a copy with random substitutions, insertions and deletions, per ``edit_types``."""
    edited = list(item)
    positions = np.sort(rng.permutation(len(item))[:edits])[::-1].tolist()
    for pos, word in zip(positions, rng.integers(2**32, size=edits).tolist()):
        edited[pos : pos + 1] = ([word], [word, item[pos]], [])[
            edit_types[word % len(edit_types)]
        ]
    return edited
