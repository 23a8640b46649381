"""Shingling, fast similarity sketching and exact Jaccard comparison for a batch of texts.

The sketch follows Dahlgaard, Knudsen and Thorup (FOCS 2017).
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from clinifeed.llm.batches import tokenize_lowercase, hash_strings

SHINGLE_WORDS = 5
BAND_ROWS = 6
MAX_FALSE_NEGATIVE_RATE = 1e-6

# The increment and multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_EMPTY_BIN = 2**64 - 1
_MATRIX_BLOCK_SIZE = 4096


def build_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``SHINGLE_WORDS`` yields a single shingle.
    """
    words = tokenize_lowercase(texts)
    padding = SHINGLE_WORDS - 1
    hashes = hash_strings(words.vocabulary)[words.codes]
    padded = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(SHINGLE_WORDS):
        shingles *= np.uint64(_FIRST)
        shingles += padded[offset : offset + len(shingles)]
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - padding, word_counts > 0)
    return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


def sketches(sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` minimum hash values for each set.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.

    Each pass hashes every element to a bin, with a value greater than those of all earlier passes.
    A set is skipped once its bins are full, which takes one or two passes unless it is small. The
    last ``num_bins`` passes each target one bin, so only an empty set ends up with empty bins.
    """
    minima = np.full((len(sets), num_bins), _EMPTY_BIN, np.uint64)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    pass_bits = (2 * num_bins).bit_length()
    for pass_index in range(2 * num_bins):
        hashes = _mix_bits(elements + np.uint64(pass_index * _STEP % 2**64))
        hashed_bins = (hashes & 0xFFFFFFFF).view(np.int64) * num_bins >> 32
        bin_indices = hashed_bins if pass_index < num_bins else pass_index - num_bins
        values = hashes >> pass_bits | np.uint64(pass_index << 64 - pass_bits)
        np.minimum.at(minima.ravel(), set_indices * num_bins + bin_indices, values)
        # Extra passes cannot change a full sketch, so only check when the pass count is a power of two.
        if (pass_index + 1).bit_count() == 1:
            has_empty_bins = (minima == _EMPTY_BIN).any(axis=1)[set_indices]
            elements = elements[has_empty_bins]
            set_indices = set_indices[has_empty_bins]
            if not len(elements):
                break
    return minima


def compute_band_count(threshold_percent: int) -> int:
    """Return the number of LSH bands needed to meet ``MAX_FALSE_NEGATIVE_RATE`` at the threshold.

    Conservatively assumes that a band's bins are sampled without replacement.
    """
    if not 50 <= threshold_percent <= 100:
        raise ValueError("the similarity must be from 50 to 100 percent")
    for num_bands in count(1):
        num_bins = num_bands * BAND_ROWS
        match_prob = math.prod(
            max(num_bins * threshold_percent / 100 - i, 0) / (num_bins - i)
            for i in range(BAND_ROWS)
        )
        if (1 - match_prob) ** num_bands <= MAX_FALSE_NEGATIVE_RATE:
            return num_bands


def compute_band_keys(sets: Sequence[np.ndarray], num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key for each band of each set's sketch."""
    rows = sketches(sets, num_bands * BAND_ROWS).reshape(
        len(sets), BAND_ROWS, num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = _mix_bits(keys + rows[:, row])
    return keys.view(np.int64)


def group_similar_sets(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity meets the threshold. Expects a small number
    of non-empty sets.
    """
    sizes = np.array(list(map(len, sets)))
    intersections = _count_intersections(sets, sizes)
    adjacency = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _count_intersections(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Multiplies the incidence matrix of the repeated elements by its transpose, block by block.
    """
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_repeated = (counts > 1)[codes]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_repeated]
    blocks, columns = np.divmod(
        np.cumsum(counts > 1)[codes[is_repeated]] - 1, _MATRIX_BLOCK_SIZE
    )
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        incidence = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        incidence[set_indices[in_block], columns[in_block]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_FIRST)
    values = (values ^ values >> 27) * np.uint64(_SECOND)
    return values ^ values >> 31
