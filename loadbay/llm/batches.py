"""Executor-side helpers for Arrow text batches: size-bounded slicing and word indexing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, length) slices that exceed `limit` by at most the size of their first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), len(sizes)]):
        if stop > start:
            yield start, stop - start


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `limit` bytes in `column`, a non-null text column."""
    for batch in batches:
        for start, length in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, length)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each flagged byte. Return the parts and each text's offset into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return parts, np.searchsorted(boundaries, offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `lengths` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class WordIndex:
    """Per-task vocabulary that assigns IDs to distinct words so each is processed only once."""

    def __init__(self):
        self.words = pa.array([], pa.large_binary())

    def number(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode `words`. Return their IDs and the newly added words in ID order."""
        num_known = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = encoded.dictionary
        return encoded.indices.to_numpy()[num_known:], self.words[num_known:]
