"""Memoization of an expensive per-word function, without allocating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundsift.llm.arrays import flatten_bytes, mix_hashes

MAX_BYTES = 48 << 20

_SLOT_BITS = 22


class _ByteStringPool:
    """Byte strings stored in append-only data and offset buffers. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(8)

    def append(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).data
        self._data += data.data

    def view(self) -> pa.Array:
        """Return a zero-copy view of the pool, which must be released before the next append."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) // 4 - 1, buffers)


def _cells(words: pa.Array) -> np.ndarray:
    """Map each word to a slot with a fast hash of its length and first and last eight bytes."""
    data, offsets = flatten_bytes(words)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    prefixes = windows[starts] << unused_bits
    suffixes = windows[starts + np.maximum(lengths - 8, 0)] << unused_bits
    hashes = mix_hashes(mix_hashes(prefixes + lengths.view(np.uint64)) + suffixes)
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class WordCache:
    """A direct-mapped cache. Keys are compared in full, so collisions never give a wrong result.

    The cache is cleared once its words and results exceed ``max_bytes``.
    """

    def __init__(self, max_bytes: int = MAX_BYTES) -> None:
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._entry_of = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._results = _ByteStringPool(), _ByteStringPool()

    def map(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return each word's result, calling ``compute`` on the distinct cache misses.

        Words must be non-empty.
        """
        if self._words.view().nbytes + self._results.view().nbytes > self._max_bytes:
            self._clear()
        slots = _cells(words)
        entries = self._entry_of[slots]
        misses = np.flatnonzero(pc.not_equal(words, self._words.view().take(entries)))
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            results = compute(new_words.dictionary)
            entries[misses] = new_words.indices.to_numpy() + len(self._words.view())
            self._words.append(new_words.dictionary)
            self._results.append(results)
            self._entry_of[slots[misses]] = entries[misses]
        return self._results.view().take(entries)
