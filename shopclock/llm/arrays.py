"""Vectorized NumPy and Arrow helpers for processing batches of text on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of whole texts. A slice exceeds ``target_bytes`` by at most one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [0, *(np.flatnonzero(np.diff(ends // target_bytes)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def append_terminator(values: pa.Array, terminator: bytes) -> pa.Array:
    return pc.binary_join_element_wise(
        values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Word boundaries for a batch of texts split on ASCII whitespace."""

    data: np.ndarray  # concatenated texts, each followed by a newline
    text_offsets: np.ndarray  # text boundaries in ``data``
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray  # word count of each text

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> "Words":
        """Split non-null binary ``texts`` into words. ``lower_case`` affects A to Z only."""
        data, offsets = flatten_bytes(append_terminator(texts, b"\n"))
        if lower_case:
            data = data | (
                ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
            )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return unflatten_bytes(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
