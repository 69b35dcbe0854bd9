"""Content-defined anchors (minimizers; Roberts et al., 2004) for grouping duplicate substrings.

The *anchor* of a byte window is the minimum hash of the n-grams it contains. Identical windows have
the same anchor, and adjacent windows usually do too. A *segment* is a run of consecutive windows
with the same anchor, so all occurrences of a duplicate window fall in segments that share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from fundsift.llm.arrays import (
    CHUNK_SIZE,
    flatten_bytes,
    concat_ranges,
    run_starts,
    split_batches,
    window_hashes,
    window_minima,
)

SAMPLE_FRACTION = 1 / 512

_COMMON_GRAM_THRESHOLD = 3
_MAX_COMMON_GRAMS = 1 << 20
_TABLE_CELLS_PER_GRAM = 32
_LOW_PRIORITY_BIT = np.uint64(1 << 63)


def _gram_length(window: int) -> int:
    return max(window // 4, min(window, 8))


@dataclass(frozen=True)
class Anchoring:
    """Anchor selection for sliding windows of ``window`` bytes.

    N-grams that hash to a flagged slot in ``common`` have the lowest priority. This avoids skew
    when boilerplate appears in many different contexts: only windows made up entirely of
    boilerplate get a common anchor, and those are duplicates of a few segments. The contents of
    the table do not affect which duplicates are found.
    """

    window: int
    common: np.ndarray

    @classmethod
    def for_texts(
        cls, texts: DataFrame, window: int, sample_fraction: float
    ) -> "Anchoring":
        """Build the lookup table of common n-grams (at most 64 MB) from a sample of the texts."""
        gram_length = _gram_length(window)

        def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                data, _ = flatten_bytes(batch["text"])
                for chunk_start in range(0, len(data), CHUNK_SIZE):
                    hashes = window_hashes(
                        data[chunk_start : chunk_start + CHUNK_SIZE + gram_length - 1],
                        gram_length,
                    )
                    columns = np.unique(hashes.view(np.int64), return_counts=True)
                    yield pa.record_batch(list(columns), names=["gram", "count"])

        sample = texts.select("text").sample(sample_fraction, seed=0).distinct()
        counts = sample.mapInArrow(count_grams, "gram bigint, count bigint").groupBy(
            "gram"
        )
        frequent = counts.agg(F.sum("count").alias("count")).filter(
            f"count >= {_COMMON_GRAM_THRESHOLD}"
        )
        top_grams = frequent.orderBy(desc("count")).limit(_MAX_COMMON_GRAMS).toArrow()
        common = np.zeros(
            1 << (len(top_grams) * _TABLE_CELLS_PER_GRAM).bit_length(), bool
        )
        common[top_grams["gram"].to_numpy() & (len(common) - 1)] = True
        return cls(window, common)

    def _runs(self, data: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Group consecutive windows with the same anchor into runs, also splitting at ``boundaries``.

        Returns each run's start, window count, anchor, and whether the anchor recurs within it.
        """
        gram_length = _gram_length(self.window)
        grams_per_window = self.window - gram_length + 1
        hashes = window_hashes(data, gram_length)
        ranks = hashes >> np.uint64(1)
        ranks[
            self.common[hashes.view(np.int64) & (len(self.common) - 1)]
        ] |= _LOW_PRIORITY_BIT
        anchors = window_minima(ranks, grams_per_window)
        is_start = run_starts(anchors)
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        # Split long runs, since periodic text can keep the same anchor indefinitely.
        starts = np.flatnonzero(is_start)
        split_counts = (np.diff(starts, append=len(anchors)) - 1) // self.window
        is_start[
            np.repeat(starts, split_counts)
            + concat_ranges(np.ones_like(split_counts), split_counts) * self.window
        ] = True
        starts = np.flatnonzero(is_start)
        is_anchor_repeat = (ranks[grams_per_window - 1 :] == anchors) & ~is_start
        has_anchor_repeat = np.logical_or.reduceat(is_anchor_repeat, starts)
        return (
            starts,
            np.diff(starts, append=len(anchors)),
            anchors[starts].view(np.int64),
            has_anchor_repeat,
        )

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, start, length, anchor, and whether the anchor recurs.

        Each text must be at least one window long. Each window belongs to exactly one segment.
        """
        data, offsets = flatten_bytes(texts)
        start_limits = offsets[1:] - self.window + 1
        boundaries = np.concatenate([offsets, start_limits])
        chunk_runs = []
        for chunk_start in range(0, start_limits[-1], CHUNK_SIZE):
            starts, *rest = self._runs(
                data[chunk_start : chunk_start + CHUNK_SIZE + self.window - 1],
                boundaries - chunk_start,
            )
            chunk_runs.append((starts + chunk_start, *rest))
        starts, window_counts, anchors, has_anchor_repeat = map(
            np.concatenate, zip(*chunk_runs)
        )
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        columns = (
            text_indices,
            starts - offsets[text_indices],
            window_counts + self.window - 1,
            anchors,
            has_anchor_repeat,
        )
        return tuple(column[starts < start_limits[text_indices]] for column in columns)
