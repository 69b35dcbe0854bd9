"""NumPy helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

# Positions per vectorised step: the working arrays stay in cache, however long a text is.
CHUNK_SIZE = 1 << 16

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def row_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows that hold about ``max_bytes`` of text, or one longer text."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    firsts = np.flatnonzero(np.diff(filled, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, so that a task's memory does not depend on it."""
    return (
        batch[rows]
        for batch in batches
        for rows in row_slices(batch["text"], max_bytes)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array without nulls, and the offsets at which its values are cut."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts, and the offsets at which they are cut."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *map(len, texts)])


def decode_utf8(texts: pa.Array) -> list[str]:
    """UTF-8 bytes as text; a broken byte becomes the replacement character."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    mixed = ~hashes
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive symbols."""
    hashes = symbols.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
    return mix_hashes(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts
