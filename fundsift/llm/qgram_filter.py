"""Approximate matching of short probes in a long text (after Rasmussen, Stoye and Myers, 2006).

A window of ``m`` characters that matches with ``k`` edits shares at least ``m + 1 - q * (k + 1)``
q-grams with the text, all within ``k + 1`` adjacent diagonals. Hits are bucketed into diagonal
bands that overlap by ``k``. In each band a window slides along the probe and is aligned only where
it reaches that hit threshold. The filter has no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from fundsift.llm.arrays import (
    CHUNK_SIZE,
    flatten_code_points,
    concat_ranges,
    run_starts,
    window_hashes,
)

_MAX_TABLE_BITS = 23
_MAX_HITS_PER_STEP = 1 << 21
_ALIGNMENTS_PER_STEP = 1 << 12
_PADDING = "\0"


class QGramIndex:
    """An inverted index from hashed q-grams to probe positions, with an edit budget per probe.

    A window is any ``window`` consecutive characters of a probe. A shorter probe is a single
    window, as is every probe when ``window`` is not set.
    """

    def __init__(
        self,
        probes: Sequence[str],
        q: int,
        error_rate: float,
        window: int | None = None,
    ) -> None:
        self.q = q
        self.lengths = np.array([len(probe) for probe in probes])
        self.windows = np.minimum(self.lengths, window or self.lengths.max())
        self.widest = int(self.windows.max())
        # Pad the probes so that no window can contain hits from two of them.
        code_points, offsets = flatten_code_points(
            [probe + _PADDING * self.widest for probe in probes]
        )
        self.points = code_points
        self.origins = offsets[:-1]
        self.last_starts = self.origins + self.lengths - self.windows
        self.group_size = self.widest // 4 + 1
        self.budgets = np.floor(self.windows * error_rate + 1e-9).astype(int)
        self.needed = self.windows + 1 - q * (self.budgets + 1)
        if self.needed.min() < 1:
            raise ValueError(
                f"grams of {q} characters are too long for this error rate"
            )
        self.overlap = int(self.budgets.max())
        self.stride_bits = self.overlap.bit_length()
        self.reach = self.widest + (1 << self.stride_bits) + self.overlap

        positions = concat_ranges(self.origins, self.lengths - q + 1)
        self.table_bits = min(len(positions).bit_length() + 3, _MAX_TABLE_BITS)
        buckets = self._cells(code_points)[positions]
        self.place_of = positions[np.argsort(buckets)]
        bucket_sizes = np.bincount(buckets, minlength=1 << self.table_bits)
        self.is_used = bucket_sizes > 0
        self.cell_starts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)

    def _cells(self, code_points: np.ndarray) -> np.ndarray:
        return (
            window_hashes(code_points, self.q) >> np.uint64(64 - self.table_bits)
        ).view(np.int64)

    def _probe_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.origins, positions, side="right") - 1

    def _full_groups(self, hits: np.ndarray) -> np.ndarray:
        """Return the first window of each group of adjacent windows where any has enough ``hits``.

        Hits (which must be sorted) and windows are both encoded as (band, position) in one integer.
        """
        min_hits = self.needed.min()
        ends = hits[min_hits - 1 :]
        first_idx = np.flatnonzero(ends - hits[: len(ends)] <= self.widest - self.q)
        positions = hits[first_idx] % len(self.points)
        probe_ids = self._probe_at(positions)
        last_idx = first_idx + self.needed[probe_ids] - 1
        slack = (
            self.windows[probe_ids]
            - self.q
            - (hits.take(last_idx, mode="clip") - hits[first_idx])
        )
        offsets = positions - self.origins[probe_ids]
        min_group = np.maximum(offsets - slack, 0) // self.group_size
        max_start = np.minimum(
            offsets, self.lengths[probe_ids] - self.windows[probe_ids]
        )
        counts = (max_start // self.group_size - min_group + 1) * (
            (slack >= 0) & (last_idx < len(hits))
        )
        origins = np.repeat(hits[first_idx] - offsets, counts)
        return np.unique(origins + concat_ranges(min_group, counts) * self.group_size)

    def _full_bands(
        self, text: np.ndarray, offset: int, size: int
    ) -> Iterator[np.ndarray]:
        """Yield packed (band, group) keys for candidate matches starting in ``size`` characters."""
        buckets = self._cells(text[offset : offset + size + self.reach])
        positions = np.flatnonzero(self.is_used[buckets])
        starts = self.cell_starts[buckets[positions]]
        counts = self.cell_starts[buckets[positions] + 1] - starts
        if counts.sum() > _MAX_HITS_PER_STEP and size > self.reach:
            yield from self._full_bands(text, offset, size // 2)
            yield from self._full_bands(text, offset + size // 2, size - size // 2)
            return
        probe_positions = self.place_of[concat_ranges(starts, counts)]
        diagonals = np.repeat(positions + offset, counts) - probe_positions
        hits = (diagonals >> self.stride_bits) * len(self.points) + probe_positions
        in_overlap = (diagonals & ((1 << self.stride_bits) - 1)) < self.overlap
        yield self._full_groups(
            np.sort(np.append(hits, hits[in_overlap] - len(self.points)))
        )

    def _edits(
        self,
        text: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance of each probe substring in one vectorised pass."""
        width = (1 << self.stride_bits) + self.overlap
        region = text.take(
            diagonals + starts + np.arange(self.reach)[:, None], mode="clip"
        )
        band_offsets = np.arange(width, dtype=np.int16)[:, None]
        costs = np.zeros((width, len(starts)), np.int16)
        edits = np.zeros(len(starts), int)
        for row in range(lengths.max(initial=0)):
            probe_chars = self.points.take(starts + row, mode="clip")
            deletion_costs = costs[1:] + 1
            costs = costs + (region[row : row + width] != probe_chars)
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band_offsets) + band_offsets
            done = lengths == row + 1
            edits[done] = costs[:, done].min(axis=0)
        return edits

    def _best_windows(
        self,
        text: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        probe_ids: np.ndarray,
    ) -> np.ndarray:
        """Return each group's minimum edit distance, or an over-budget value if no window matches.

        The edit distance of the substring shared by all windows of a group is a lower bound. A
        group is therefore pruned once that bound exceeds the budget or a window attains it.
        """
        windows = self.windows[probe_ids]
        budgets = self.budgets[probe_ids]
        n_remaining = np.minimum(
            self.group_size - 1, self.last_starts[probe_ids] - starts
        )
        lower_bounds = self._edits(
            text, diagonals, starts + n_remaining, windows - n_remaining
        )
        edits = lower_bounds.copy()
        idx = np.flatnonzero((lower_bounds <= budgets) & (n_remaining > 0))
        edits[idx] = self._edits(text, diagonals[idx], starts[idx], windows[idx])
        unresolved = np.flatnonzero(edits > lower_bounds)
        idx = np.repeat(unresolved, n_remaining[unresolved])
        remaining_starts = concat_ranges(
            starts[unresolved] + 1, n_remaining[unresolved]
        )
        np.minimum.at(
            edits,
            idx,
            self._edits(text, diagonals[idx], remaining_starts, windows[idx]),
        )
        return edits

    def search(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text ids, probe ids, edit distances) of in-budget windows, including the best.

        Texts are concatenated with enough padding that no band spans two of them.
        """
        text, offsets = flatten_code_points(
            [_PADDING * self.reach + doc for doc in (*texts, "")]
        )
        chunks = (
            self._full_bands(text, offset, CHUNK_SIZE)
            for offset in range(0, len(text), CHUNK_SIZE)
        )
        keys = np.concatenate([candidates for chunk in chunks for candidates in chunk])
        for offset in range(0, len(keys), _ALIGNMENTS_PER_STEP):
            bands, starts = np.divmod(
                keys[offset : offset + _ALIGNMENTS_PER_STEP], len(self.points)
            )
            diagonals = bands << self.stride_bits
            probe_ids = self._probe_at(starts)
            edits = self._best_windows(text, diagonals, starts, probe_ids)
            is_match = edits <= self.budgets[probe_ids]
            text_ids = (
                np.searchsorted(offsets, (diagonals + starts)[is_match], side="right")
                - 1
            )
            yield text_ids, probe_ids[is_match], edits[is_match]
