"""Exact token counts for texts of any length, in bounded memory.

A tokenizer needs a few hundred bytes per token, so a long text is encoded in overlapping chunks
with offsets, and the chunks are spliced at points that provably leave the encoding unchanged.

A tokenizer first splits the text into pre-tokens from left to right, then encodes each one
independently. If two chunks both start a pre-token at the same character, their scans are in the
same state and proceed identically. The left chunk is correct up to that boundary provided its end
was beyond the scan's lookahead. This holds if another common boundary follows, the tokens between
the two are identical, and no special token can extend from there to the end. If the overlap has no
such pair of boundaries, for example inside a very long word, it is doubled until it does.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from forecourt.llm.arrays import run_start_mask, lengths_to_offsets, batch_slices, sums
from forecourt.llm.corpus import text_or_empty

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Maximum lookahead of a split pattern past the end of a pre-token, e.g. for the suffix "'ll".
LOOKAHEAD_CHARS = 4

# Tokenizer pipeline steps that are known never to operate across whitespace.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
SPACE_DROPPING_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under a ``tokenizers`` JSON file.

    No special tokens are added and no padding or truncation is applied. A special token's string in
    a text counts as that token. ``chunk`` and ``overlap`` are in characters and never affect the
    count. Null and empty texts have zero tokens. Rows are counted independently, regardless of id,
    without a shuffle.
    """
    if not 0 < overlap < chunk:
        raise ValueError(
            f"the overlap must lie between 0 and the chunk size, not at {overlap}"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        yield from map(TokenCounter(tokenizer_json, chunk, overlap).count, batches)

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


class _EncodedChunk(NamedTuple):
    """The encoding of ``text[start:stop]``. Token ``firsts[i]`` begins at ``boundaries[i]``."""

    start: int
    stop: int
    ids: list[int]
    firsts: np.ndarray
    boundaries: np.ndarray


class TokenCounter:
    """Counts tokens for the texts processed by one Spark task."""

    def __init__(self, tokenizer_json: str, chunk: int, overlap: int) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        config = json.loads(tokenizer_json)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self.margin = LOOKAHEAD_CHARS + max(map(len, special_tokens), default=0)
        pretokenizers = _component_steps(config["pre_tokenizer"], "pretokenizers")
        self.is_wordwise = (
            all(
                step in WORDWISE_NORMALIZERS
                for step in _component_steps(config["normalizer"], "normalizers")
            )
            and any(step in SPACE_DROPPING_PRETOKENIZERS for step in pretokenizers[:1])
            and all(step["type"] == "ByteLevel" for step in pretokenizers[1:])
            and all(token.split() == [token] for token in special_tokens)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts that fit in one chunk need no splicing."""
        is_oversized = pc.greater(pc.utf8_length(texts), self.chunk)
        counts = self._single_chunks(pc.if_else(is_oversized, "", texts))
        for row in pc.indices_nonzero(is_oversized).to_pylist():
            counts[row] = self.spliced(texts[row].as_py())
        return pa.array(counts)

    def spliced(self, text: str) -> int:
        """Count tokens chunk by chunk. ``consumed`` tracks left-chunk tokens already counted."""
        left = self._encode(text, 0, self.chunk)
        consumed = 0
        total = 0
        overlap = self.overlap
        while left.stop < len(text):
            start = max(left.stop - overlap, left.start)
            right = self._encode(
                text, start, left.stop + max(self.chunk - overlap, overlap)
            )
            if start == left.start:
                left = right
            elif splice_point := self._seam(left, right, consumed):
                total += splice_point[0] - consumed
                left = right
                consumed = splice_point[1]
                overlap = self.overlap
            else:
                overlap *= 2
        return total + len(left.ids) - consumed

    def _seam(
        self, left: _EncodedChunk, right: _EncodedChunk, consumed: int
    ) -> tuple[int, int] | None:
        """Return each chunk's token index at the last safe common boundary, or None."""
        boundaries, left_idx, right_idx = np.intersect1d(
            left.boundaries, right.boundaries, return_indices=True
        )
        left_starts = left.firsts[left_idx]
        right_starts = right.firsts[right_idx]
        clears_margin = (boundaries >= right.start + self.margin) & (
            boundaries <= left.stop - self.margin
        )
        usable = np.flatnonzero(clears_margin & (left_starts >= consumed))[-2:]
        if (
            len(usable) < 2
            or left.ids[slice(*left_starts[usable])]
            != right.ids[slice(*right_starts[usable])]
        ):
            return None
        return int(left_starts[usable[0]]), int(right_starts[usable[0]])

    def _encode(self, text: str, start: int, stop: int) -> _EncodedChunk:
        encoding = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        char_starts, char_ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        is_boundary = run_start_mask(np.array(encoding.word_ids))
        # Normalization can expand one character into two pre-tokens, which cannot be split apart.
        is_boundary[1:] &= char_starts[1:] >= char_ends[:-1]
        first_tokens = np.flatnonzero(is_boundary)
        return _EncodedChunk(
            start,
            min(stop, len(text)),
            encoding.ids,
            first_tokens,
            start + char_starts[first_tokens],
        )

    def _single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Count tokens, encoding each distinct word only once if every space is a safe boundary."""
        if not self.is_wordwise:
            return self._lengths(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        tokens_per_word = self._lengths(words.dictionary).astype(np.int32)[
            words.indices.to_numpy()
        ]
        return sums(
            tokens_per_word, lengths_to_offsets(word_lists.value_lengths().to_numpy())
        )

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        lengths = np.zeros(len(texts), np.int64)
        for row_slice in batch_slices(
            pc.binary_length(texts).to_numpy() + 1, self.chunk
        ):
            strings = texts[row_slice].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lengths[row_slice] = list(map(len, encodings))
        return lengths


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
