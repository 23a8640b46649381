"""Vectorized text helpers for Arrow batches that avoid per-word Python loops inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**22


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``size`` bytes in ``column``, excluding the first value.

    The column must not contain nulls.
    """
    for batch in batches:
        if batch.num_rows:
            chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // size
            offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            for start, end in pairwise(offsets):
                yield batch.slice(start, end - start)
        # Workers are reused across stages, and Arrow's pool would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between each pair of consecutive offsets into one binary value."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
