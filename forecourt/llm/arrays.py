"""NumPy and Arrow helpers for vectorised text processing within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in batches of this size to bound memory use and stay CPU cache-friendly.
PORTION_BYTES = 1 << 19

# An odd multiplier for polynomial hashes: 2^64 divided by the golden ratio.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 output function."""
    bits = values.astype(np.uint64) + GOLDEN
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start position of every sliding window that fits within a single segment."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window over ``hashes``."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN
        window_hashes += hashes[offset : offset + num_windows]
    return splitmix64(window_hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window over ``values``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def batch_slices(
    lengths: np.ndarray, target_size: int = PORTION_BYTES
) -> Iterator[slice]:
    """Split a sequence into one or more slices whose ``lengths`` sum to about ``target_size``."""
    boundaries = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // target_size)
    )[1:].tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(lengths)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric Arrow list column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
