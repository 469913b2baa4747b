"""NumPy views of Arrow batches for vectorized processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all key arrays are constant. The arrays must be non-empty."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges, each costing less than `budget` plus the cost of its last item."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(costs)[:-1] // budget) if len(costs) else ()
    )


@dataclass(frozen=True)
class TextBlock:
    """Texts concatenated into one UTF-8 byte buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view of a string or binary array, treating nulls as empty values."""
        values = texts.cast(pa.large_binary())
        values = values.fill_null(b"") if values.null_count else values
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def cut(self, split_mask: np.ndarray) -> tuple["TextBlock", np.ndarray]:
        """Split after byte i wherever `split_mask[i]` is set. Return the segments and each text's offsets into them."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.bounds] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return TextBlock(self.data, segment_offsets), np.searchsorted(
            segment_offsets, self.bounds
        )


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Slice a batch at text boundaries, so that working memory scales with the longest text, not the batch size."""
    return (
        texts[start:end]
        for start, end in split_by_cost(
            np.diff(TextBlock.of(texts).bounds), block_bytes
        )
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    return map(TextBlock.of, iter_text_slices(texts, block_bytes))
