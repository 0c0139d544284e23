"""Word hashing that ignores case, punctuation and whitespace, and word-level edit distances."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import GOLDEN, run_start_mask, splitmix64, lengths_to_offsets

# Unicode character name prefixes of scripts that are written without spaces.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")

_SEPARATOR, _LETTER, _WORD_BY_ITSELF = range(3)


class TokenizedTexts(NamedTuple):
    """Words of several texts in flat arrays. ``starts``/``ends`` are per-text character offsets."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize_words(texts: Sequence[str]) -> TokenizedTexts:
    """Split texts into words and hash each word.

    A word is a run of letters, marks and digits, or one character of a script without spaces.
    """
    joined = "\n".join(["", *texts, ""])
    codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    char_counts = np.bincount(codepoints)
    alphabet = np.flatnonzero(char_counts)
    class_table = np.zeros(len(char_counts), np.uint8)
    hash_table = np.zeros(len(char_counts), np.uint64)
    class_table[alphabet] = [_classify_char(chr(codepoint)) for codepoint in alphabet]
    lowercased = np.array([ord(chr(codepoint).lower()[0]) for codepoint in alphabet])
    hash_table[alphabet] = splitmix64(lowercased) * (
        class_table[alphabet] != _SEPARATOR
    )

    char_classes = class_table[codepoints]
    boundaries = np.flatnonzero(
        run_start_mask(char_classes) | (char_classes == _WORD_BY_ITSELF)
    )
    word_indices = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]

    # Compute each word's polynomial hash at its absolute offset, then rescale it to offset zero.
    powers = np.cumprod(np.full(len(codepoints), GOLDEN))
    inverse_powers = powers[::-1][starts] * np.uint64(pow(int(powers[-1]), -1, 2**64))
    hashes = splitmix64(
        np.add.reduceat(hash_table[codepoints] * powers, starts) * inverse_powers
    )

    text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(hashes, offsets, starts - base_offsets, ends - base_offsets)


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the Levenshtein distance between two word sequences."""
    if not left or not right:
        return len(left) + len(right)
    *_, distance = _myers_distances(left, right, skip_cost=1)
    return distance


def infix_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of ``text``."""
    return min(_myers_distances(pattern, text, skip_cost=0), default=len(pattern))


def _myers_distances(
    pattern: Sequence[int], text: Sequence[int], skip_cost: int
) -> Iterator[int]:
    """Yield the last row of the edit-distance table, using bit-vector columns (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    distance = len(pattern)
    high_bit = 1 << (distance - 1)
    vert_pos, vert_neg = 2 * high_bit - 1, 0
    for word in text:
        matches = match_masks.get(word, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos = horiz_pos << 1 | skip_cost
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & (2 * high_bit - 1)
        vert_neg = horiz_pos & diag_zero & (2 * high_bit - 1)
        yield distance


def _classify_char(char: str) -> int:
    if unicodedata.category(char)[0] not in "LMN":
        return _SEPARATOR
    is_unspaced = not char.isascii() and unicodedata.name(char, "").startswith(
        UNSPACED_SCRIPTS
    )
    return _WORD_BY_ITSELF if is_unspaced else _LETTER
