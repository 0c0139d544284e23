"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

Each task pre-tokenizes its texts into words and batches them into blocks. A block is a single row
holding its distinct words (one code per byte), its documents (lists of word indices) and the merge
rank map. Spark applies the ranked merges to each distinct word, looking them up in that map, and
assembles each document's token ids from the results. There is no shuffle, so frequent words cause
no skew, and memory usage is bounded by the block size.
"""

import base64
import heapq
import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    flatten,
    from_json,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from forecourt.llm import arrays
from forecourt.llm.corpus import let, text_or_empty

Ranks = dict[bytes, int]

# The pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 leading bytes of whitespace characters, including the control characters in that range.
_SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Target text size of a block, and the distinct word count above which it is recursively halved.
BLOCK_BYTES = 40 << 20
BLOCK_WORDS = 1 << 19

# Each part of a word is packed into one integer with three bit fields: the rank of merging it with
# the next part, its position, and its token id. The minimum is therefore the next merge to apply,
# with ties going to the leftmost.
FIELD_BITS = 20
FIELD = (1 << FIELD_BITS) - 1
UNMERGEABLE = FIELD << 2 * FIELD_BITS

# Hash multiplier that spreads the small ids, which most merges involve, across all rank buckets.
_SCATTER = 0x9E3779B1

# The merge fold is quadratic in word length, so longer words are split into tokens beforehand.
MAX_FOLD_CHARS = 250


def read_ranks(rank_file: str) -> Ranks:
    """Read a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= FIELD
    ):
        raise ValueError(
            f"{rank_file} must rank every single byte, and all below {FIELD}"
        )
    return ranks


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return doc_id and ``token_ids`` per row, encoding each ``SPLIT_PATTERN`` match independently.

    There are no special tokens. Null and empty texts produce no tokens, and texts and words are
    never truncated. Duplicate rows and rows with a null id each produce their own output row.
    """
    rank_maps = _build_rank_map(ranks)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_column = arrays.to_list_array(rank_maps, [0, len(rank_maps)])
        rows = _iter_blocks(ranks, block_bytes, batches)
        return map(lambda row: row.add_column(0, "rank_map", rank_column), rows)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    blocks = texts.mapInArrow(
        build_blocks,
        "rank_map array<map<long, long>>, words array<array<int>>,"
        " docs array<struct<doc_id: long, words: array<int>>>",
    )

    pair_parts = [
        ranks[pair] << 2 * FIELD_BITS | ranks[pair[:1]] for pair in _byte_pairs(ranks)
    ]
    pair_parts, mask = _folded_literal(pair_parts, "array<long>"), _bucket_mask(ranks)

    def encode_words(rank_map: Column) -> Column:
        return transform(
            "words", lambda word: _apply_bpe_merges(word, pair_parts, rank_map, mask)
        )

    def assemble_documents(word_tokens: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = flatten(
                transform(doc["words"], lambda word_idx: word_tokens[word_idx])
            )
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("token_ids"))

        return transform("docs", assemble_document)

    encoded_words = let(F.col("rank_map"), encode_words)
    return blocks.select(inline(let(encoded_words, assemble_documents)))


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """Decode ``token_ids`` to bytes, skipping out-of-vocabulary ids."""
    by_rank = {rank: _encode_base64(token) for token, rank in ranks.items()}
    tokens = _folded_literal(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], "array<binary>"
    )
    # array_join only accepts strings. These casts neither validate nor modify the bytes.
    tokens = tokens.cast("array<string>")
    return array_join(transform(token_ids, lambda id_: get(tokens, id_)), "").cast(
        "binary"
    )


def _apply_bpe_merges(
    word: Column, pair_parts: Column, rank_map: Column, mask: int
) -> Column:
    """Return the token ids for one word produced by ``_encode_byte_codes``."""

    def lookup_rank(left: Column, right_id: Column) -> Column:
        bucket = left.bitwiseXOR(right_id * _SCATTER).bitwiseAND(mask)
        return coalesce(rank_map[bucket][right_id], lit(UNMERGEABLE))

    def init_part(code: Column, position: Column) -> Column:
        part = coalesce(get(pair_parts, code), code.bitwiseXOR(~UNMERGEABLE))
        return part.bitwiseOR(shiftleft(position, FIELD_BITS))

    def merge_best_pair(parts: Column, _: Column) -> Column:
        def merge_after(best: Column, prev_idx: Column) -> Column:
            new_id = shiftright(best, 2 * FIELD_BITS)
            prev_part = parts[prev_idx]
            merged_part = best.bitwiseAND(FIELD << FIELD_BITS).bitwiseOR(new_id)
            updated = array(
                lookup_rank(prev_part, new_id).bitwiseOR(
                    prev_part.bitwiseAND(~UNMERGEABLE)
                ),
                lookup_rank(
                    new_id, get(parts, prev_idx + 3).bitwiseAND(FIELD)
                ).bitwiseOR(merged_part),
            )
            segments = (
                F.slice(parts, 1, prev_idx),
                updated,
                F.slice(parts, prev_idx + 4, FIELD),
            )
            return flatten(array(*segments))

        def try_merge(best: Column) -> Column:
            merged = let(
                array_position(parts, best).cast("int") - 2, partial(merge_after, best)
            )
            return when(best < UNMERGEABLE, merged).otherwise(parts)

        return let(array_min(parts), try_merge)

    def extract_token_ids(parts: Column) -> Column:
        tokens = F.slice(parts, 2, FIELD)
        return transform(tokens, lambda part: part.bitwiseAND(FIELD).cast("int"))

    return aggregate(
        word, transform(word, init_part), merge_best_pair, extract_token_ids
    )


def _byte_pairs(ranks: Ranks) -> list[bytes]:
    return [token for token in ranks if len(token) == 2]


def _bucket_mask(ranks: Ranks) -> int:
    """Return the index of the last merge bucket: an all-ones bitmask greater than every id."""
    return min((2 << max(ranks.values()).bit_length()) - 1, FIELD)


def _build_merge_buckets(ranks: Ranks) -> list[list[int]]:
    """Bucket the packed rank and right id of every way to split a token into two tokens.

    The bucket is a hash of both ids, chosen so that within a bucket the right id uniquely
    determines the left id.
    """
    mask = _bucket_mask(ranks)
    buckets = [[] for _ in range(mask + 1)]
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            left = ranks.get(token[:split_at])
            right = ranks.get(token[split_at:])
            if left is not None and right is not None:
                buckets[(left ^ right * _SCATTER) & mask].append(
                    rank << 2 * FIELD_BITS | right
                )
    return buckets


def _build_rank_map(ranks: Ranks) -> pa.Array:
    """Build an array of small maps from right id to rank, since Spark map lookups are linear scans.

    The array is passed as column data. A literal would add megabytes to every plan description,
    and the session retains those long after their queries finish.
    """
    buckets = _build_merge_buckets(ranks)
    entries = np.fromiter(chain.from_iterable(buckets), np.int64)
    offsets = arrays.lengths_to_offsets([len(bucket) for bucket in buckets]).astype(
        np.int32
    )
    return pa.MapArray.from_arrays(offsets, entries & FIELD, entries & UNMERGEABLE)


def _folded_literal(value: list, data_type: str) -> Column:
    """Build an array that constant-folds to one literal; ``lit`` adds a plan node per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _encode_base64(token: bytes) -> str:
    return base64.b64encode(token).decode()


class _Portion(NamedTuple):
    """A chunk of texts, dictionary-encoded as indices (``numbers``) into distinct ``phrases``.

    Texts are split into phrases at spaces that are guaranteed to start a word. No buffer is shared
    with the source batch, because even a slice of the ids would keep the whole batch in memory.
    """

    doc_ids: pa.Array
    phrases: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Portion":
        data, offsets = arrays.to_byte_buffer(batch["text"])
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~np.isin(data[spaces + 1], _SPACE_LEADS)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        phrases, (indices,) = _dictionary_encode(
            [arrays.to_binary_array(data, boundaries)]
        )
        indices = indices.astype(np.min_scalar_type(len(phrases)))
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        return cls(doc_ids, phrases, indices, np.searchsorted(boundaries, offsets))


def _iter_blocks(
    ranks: Ranks, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for rows in arrays.batch_slices(
            lengths, min(block_bytes, arrays.PORTION_BYTES)
        ):
            pending.append(_Portion.of(batch[rows]))
            pending_bytes += batch[rows].nbytes
            if pending_bytes >= block_bytes:
                yield from _iter_block_rows(pending, ranks)
                pending, pending_bytes = [], 0
    if pending:
        yield from _iter_block_rows(pending, ranks)


def _iter_block_rows(chunks: list[_Portion], ranks: Ranks) -> Iterator[pa.RecordBatch]:
    """Lazily yield a block's rows, recursively halving it if it has too many distinct words."""
    row = _build_block_row(chunks, ranks)
    # Arrow's memory pool would otherwise retain freed memory while Spark processes the row.
    pa.default_memory_pool().release_unused()
    if row is None:
        yield from _iter_block_rows(chunks[: len(chunks) // 2], ranks)
        yield from _iter_block_rows(chunks[len(chunks) // 2 :], ranks)
    else:
        yield row


def _build_block_row(chunks: list[_Portion], ranks: Ranks) -> pa.RecordBatch | None:
    words, phrase_words, phrase_ids = _build_vocabulary(chunks, ranks)
    if len(words) > BLOCK_WORDS and len(chunks) > 1:
        return None
    pa.default_memory_pool().release_unused()
    columns = {
        "words": _encode_byte_codes(words, ranks),
        "docs": _encode_word_ids(chunks, phrase_words, phrase_ids),
    }
    return pa.record_batch(
        {
            name: arrays.to_list_array(col, [0, len(col)])
            for name, col in columns.items()
        }
    )


def _build_vocabulary(
    chunks: list[_Portion], ranks: Ranks
) -> tuple[pa.Array, pa.Array, list[np.ndarray]]:
    """Return the distinct words, each distinct phrase's word ids, and each chunk's phrase ids.

    Phrases are deduplicated first, so the split pattern runs only once per phrase.
    """
    phrases, phrase_ids = _dictionary_encode([chunk.phrases for chunk in chunks])
    batches = [
        _pretokenize(phrases[i : i + 10_000], ranks)
        for i in range(0, len(phrases) + 1, 10_000)
    ]
    words, word_ids = _dictionary_encode([batch.flatten() for batch in batches])
    offsets = arrays.lengths_to_offsets(
        np.concatenate([batch.value_lengths() for batch in batches])
    )
    return words, arrays.to_list_array(np.concatenate(word_ids), offsets), phrase_ids


def _encode_word_ids(
    chunks: list[_Portion], phrase_words: pa.Array, phrase_ids: list[np.ndarray]
) -> pa.Array:
    """Return each text's doc_id and word ids, writing the ids directly into a preallocated array."""
    word_ids, starts = arrays.flatten_list_array(phrase_words)
    sizes = np.diff(starts)
    pairs = list(zip(chunks, phrase_ids))
    lengths = [
        arrays.sums(sizes[ids][chunk.numbers], chunk.offsets) for chunk, ids in pairs
    ]
    offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
    doc_words = np.empty(offsets[-1], np.int32)
    write_pos = 0
    for chunk, ids in pairs:
        indices = arrays.concat_ranges(
            starts[ids][chunk.numbers], sizes[ids][chunk.numbers]
        )
        doc_words[write_pos : write_pos + len(indices)] = word_ids[indices]
        write_pos += len(indices)
    doc_ids = pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    return pc.make_struct(
        doc_ids,
        arrays.to_list_array(doc_words, offsets),
        field_names=["doc_id", "words"],
    )


def _encode_byte_codes(words: pa.Array, ranks: Ranks) -> pa.Array:
    """Encode each byte as the index of the ``_byte_pairs`` entry it starts, or else as ``~id``.

    A word that is itself in the vocabulary is encoded as that single token, regardless of merges.
    Each word is prefixed with a sentinel id that never merges.
    """
    byte_codes = ~np.int32([ranks[bytes([byte])] for byte in range(256)])
    pair_codes = byte_codes[:, None].repeat(256, 1)
    for pair_idx, (byte, next_byte) in enumerate(_byte_pairs(ranks)):
        pair_codes[byte, next_byte] = pair_idx

    data, offsets = arrays.to_byte_buffer(words)
    vocab_ids = pa.array(ranks.values()).take(
        pc.index_in(words, pa.array(ranks.keys()))
    )
    in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
    keep_mask = ~in_vocab.repeat(np.diff(offsets))
    keep_mask[offsets[:-1]] = True
    offsets = arrays.lengths_to_offsets(np.where(in_vocab, 1, np.diff(offsets)))
    data = np.insert(data[keep_mask], offsets[:-1], 0)
    offsets += np.arange(len(offsets))

    codes = pair_codes[data, np.roll(data, -1)]
    codes[offsets[1:] - 1] = byte_codes[data[offsets[1:] - 1]]
    codes[offsets[:-1][in_vocab] + 1] = ~vocab_ids.drop_null().to_numpy()
    codes[offsets[:-1]] = ~_bucket_mask(ranks)
    return arrays.to_list_array(codes, offsets)


def _dictionary_encode(chunks: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct values across all ``chunks``, and each chunk's indices into them."""
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    ends = np.cumsum([len(chunk) for chunk in chunks])
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), ends[:-1])


def _pretokenize(phrases: pa.Array, ranks: Ranks) -> pa.Array:
    phrases = phrases.cast(pa.string())
    split = regex.compile(SPLIT_PATTERN).findall
    words = [
        split(phrase, concurrent=False)
        for phrase in phrases.to_numpy(zero_copy_only=False)
    ]
    for i in np.flatnonzero(pc.binary_length(phrases).to_numpy() > MAX_FOLD_CHARS):
        words[i] = [
            token for word in words[i] for token in _premerge_long_word(word, ranks)
        ]
    return pa.array(words, pa.list_(pa.binary()))


def _premerge_long_word(word: str, ranks: Ranks) -> list[str | bytes]:
    """Tokenize an overlong word with heap-based BPE merges, and leave other words unchanged."""
    if len(word) <= MAX_FOLD_CHARS or (data := word.encode()) in ranks:
        return [word]
    ends = {start: start + 1 for start in range(len(data))}
    starts = {end: start for start, end in ends.items()}
    merge_heap = []

    def push_candidate(start: int | None) -> None:
        if (end := ends.get(ends.get(start))) and data[start:end] in ranks:
            heapq.heappush(merge_heap, (ranks[data[start:end]], start, end))

    for start in range(len(data)):
        push_candidate(start)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        if ends.get(middle := ends.get(start)) == end:
            del ends[middle], starts[middle]
            ends[start], starts[end] = end, start
            push_candidate(starts.get(start))
            push_candidate(start)
    return [data[start:end] for start, end in ends.items()]
