"""NumPy helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch of non-null texts into slices of whole texts to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    block_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // block_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*block_starts.tolist(), len(texts)])
    )


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) // 8
    chunk_indices = concat_ranges(chunk_counts)
    offsets = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    remaining_bytes = (np.repeat(ends, chunk_counts) - offsets).astype(np.uint64)
    values = sliding_uint64(data)[offsets] << (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix64(mix64(values) + remaining_bytes * GOLDEN_RATIO_64),
        np.flatnonzero(chunk_indices == 0),
    )


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based IDs in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
