"""Vectorized helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most `max_bytes` of text. An oversized row gets its own batch.

    Unused memory is released after each input batch. Arrow's pool retains freed memory and
    workers are reused across tasks, so memory usage would otherwise accumulate between jobs.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a single byte array and per-string offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and byte offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and per-list offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(values: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on `separators` and return 64-bit word hashes with per-text offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(values.cast(pa.string()), "", " ")
    )
    is_word_byte = bytes(byte not in separators for byte in range(256))
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    )
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        n_chunks = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_chunks)
        chunk = ranges(np.ones_like(n_chunks), n_chunks)
        tail = (
            windows[starts[word] + 8 * chunk]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - 8 * chunk, 8)]
        )
        tail = mix64(tail + chunk.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(tail, lengths_to_offsets(n_chunks)[:-1])
    return mix64(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles in text order, with per-text offsets.

    A text shorter than `width` words produces one shingle. A text with no words produces none.
    """
    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(words) + width * (len(n_words) + 1), np.uint64)
    padded[ranges(starts, n_words)] = words
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return mix64(hashes[ranges(starts, counts)]), lengths_to_offsets(counts)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def permutations(count: int) -> np.ndarray:
    """Return deterministic coefficients `(a, b)` such that `a * x + b` permutes 32-bit integers."""
    seeds = mix64(np.arange(1, 2 * count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    return seeds.astype(np.uint32).reshape(count, 2) | np.uint32(1)
