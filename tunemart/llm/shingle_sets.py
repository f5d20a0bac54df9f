"""Executor-side operations on word shingle sets: similarity sketching and exact comparison within a tile.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text with at least one word
but fewer than the shingle size produces a single shingle containing all its words.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tunemart.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    concat_ranges,
    dense_ids,
    hash_spans,
    find_true_runs,
    mix64,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_COLUMNS_PER_PRODUCT = 2048


def hash_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text."""
    for block in blocks(texts):
        lowercased = [
            text.lower() for text in texts[block].cast(pa.large_binary()).to_pylist()
        ]
        content = np.frombuffer(b" ".join(lowercased), np.uint8)
        starts, ends = find_true_runs(
            (content != 32) & ((content < 9) | (content > 13))
        )
        word_counts = np.diff(
            np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in lowercased)])
            )
        )
        hashes, counts = _encode_shingles(
            hash_spans(content, starts, ends),
            word_counts,
            shingle_size,
            lambda a, b: mix64(a) + b,
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            yield _unique_values(text_hashes)


def similarity_sketch(elements: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the sketch of a non-empty set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the first
    pass that fills it. Bins still empty after ``num_bins`` passes take the minimum hash over all elements.
    Two sketches match in a bin with probability equal to the sets' Jaccard similarity, with Chernoff
    bounds on the number of matches. The expected cost is O(len(elements) + num_bins * log(num_bins)).
    """
    sketch = np.full(num_bins, _EMPTY_BIN)
    passes_per_batch = math.ceil(num_bins * (math.log(num_bins) + 1) / len(elements))
    for first_pass in range(0, num_bins, passes_per_batch):
        passes = np.arange(
            first_pass, min(first_pass + passes_per_batch, num_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + passes * GOLDEN_RATIO_64)
        bin_idx = (hashes & np.uint64(0xFFFFFF)) * np.uint64(num_bins) >> np.uint64(24)
        values = passes << np.uint64(40) | hashes >> np.uint64(24)
        np.minimum.at(sketch, bin_idx.view(np.int64).ravel(), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY_BIN)
    sketch[empty_bins] = mix64(
        elements + (num_bins + empty_bins).astype(np.uint64)[:, None] * GOLDEN_RATIO_64
    ).min(axis=1)
    return sketch


def build_adjacency_matrix(
    texts: pa.Array, shingle_size: int, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of text pairs with Jaccard similarity >= ``threshold``, comparing words rather than hashes."""
    word_ids, word_counts, vocabulary = [], [], {}
    for text in texts.cast(pa.large_binary()):
        words = text.as_py().lower().split()
        word_ids.append(
            np.array(
                [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words],
                np.int64,
            )
        )
        word_counts.append(len(words))
    shingles, counts = _encode_shingles(
        np.concatenate(word_ids), np.array(word_counts), shingle_size, _pair_ids
    )
    shingle_ids, text_idx = np.divmod(
        _unique_values(
            shingles * len(texts) + np.repeat(np.arange(len(texts)), counts)
        ),
        len(texts),
    )

    sizes = np.bincount(text_idx, minlength=len(texts))
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    intersections = _count_intersections(
        dense_ids(shingle_ids[is_shared]), text_idx[is_shared], len(texts)
    )
    numer = threshold.numerator
    denom = threshold.denominator
    return np.array(
        [
            row * np.int64(numer + denom) >= numer * (size + sizes)
            for size, row in zip(sizes, intersections)
        ]
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _encode_shingles(
    words: np.ndarray,
    word_counts: np.ndarray,
    shingle_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each shingle as one value, padding missing words with 0. Also return the shingle count per text."""
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_ends = np.cumsum(word_counts)
    starts = np.repeat(text_ends - word_counts, counts) + concat_ranges(counts)
    limits = np.repeat(text_ends, counts)
    values = words[starts]
    for offset in range(1, shingle_size):
        values = combine(
            values,
            np.where(
                starts + offset < limits, words.take(starts + offset, mode="clip"), 0
            ),
        )
    return values, counts


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return dense_ids(left << 32 | right)


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _count_intersections(
    columns: np.ndarray, rows: np.ndarray, num_sets: int
) -> np.ndarray:
    """Multiply the incidence matrix by its transpose in column blocks. ``columns`` must be sorted ascending."""
    intersections = np.zeros((num_sets, num_sets), np.int32)
    split_points = np.flatnonzero(np.diff(columns // _COLUMNS_PER_PRODUCT)) + 1
    for block_columns, block_rows in zip(
        np.split(columns % _COLUMNS_PER_PRODUCT, split_points),
        np.split(rows, split_points),
    ):
        active_rows = np.flatnonzero(np.bincount(block_rows))
        incidence = np.zeros(
            (len(active_rows), block_columns.max(initial=0) + 1), np.float32
        )
        incidence[np.searchsorted(active_rows, block_rows), block_columns] = 1
        intersections[np.ix_(active_rows, active_rows)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections
