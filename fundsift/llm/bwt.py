"""Find repeated substrings of a minimum length using the Burrows-Wheeler transform (Beller et al., 2013)."""

from collections.abc import Sequence

import numpy as np

from fundsift.llm.arrays import concat_ranges, run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size)
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        # Pack as many ranks as fit into one sort key, plus the position if there is room.
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((63 - position_bits) // rank_bits, 2)
        keys = ranks.copy()
        for shift in range(prefix_length, prefix_length * ranks_per_key, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        if ranks_per_key * rank_bits + position_bits <= 63:
            keys = np.sort(keys << position_bits | positions)
            order = keys & ((1 << position_bits) - 1)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new = run_starts(keys)
        if is_new.all():
            return order
        ranks[order] = np.cumsum(is_new)
        prefix_length *= ranks_per_key


def _find_interval_boundaries(
    symbols: np.ndarray, order: np.ndarray, min_length: int
) -> np.ndarray:
    """Flag sorted suffixes whose longest common prefix (LCP) with the next is under ``min_length``.

    Suffixes that share a prefix form a suffix array interval. Each iteration extends the intervals
    by one symbol to the left. The first time an interval end is reached determines the LCP of that
    suffix and the next, and only intervals with a newly reached end are extended further.
    """
    size = len(order)
    inverse_order = np.empty(size, np.int32)
    inverse_order[order] = np.arange(size)
    # The LF mapping gives the row reached by prepending a row's BWT symbol; psi is its inverse.
    lf_mapping = inverse_order[order - 1]
    psi = np.roll(inverse_order, -1)[order]
    is_bucket_start = run_starts(symbols[order])
    is_bucket_end = np.roll(is_bucket_start, -1)
    # For each row, find the previous and next rows with the same BWT symbol.
    prev_occurrence = np.where(is_bucket_start, -1, np.roll(psi, 1))[lf_mapping]
    next_occurrence = np.where(is_bucket_end, size, np.roll(psi, -1))[lf_mapping]

    is_boundary = is_bucket_end
    first_rows = np.flatnonzero(is_bucket_start)
    last_rows = np.flatnonzero(is_bucket_end)
    for _ in range(min_length - 1):
        if not len(first_rows):
            break
        widths = last_rows - first_rows + 1
        rows = concat_ranges(first_rows, widths)
        # The new intervals are disjoint, so their bounds stay aligned when sorted independently.
        first_rows = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(first_rows, widths)]]
        )
        last_rows = np.sort(
            lf_mapping[rows[next_occurrence[rows] > np.repeat(last_rows, widths)]]
        )
        is_new = ~is_boundary[last_rows]
        first_rows = first_rows[is_new]
        last_rows = last_rows[is_new]
        is_boundary[last_rows] = True
    return is_boundary


def repeated_ranges(strings: Sequence[bytes], min_length: int) -> np.ndarray:
    """Return (string index, start, end) rows covering all repeats of at least ``min_length`` bytes.

    Each string is terminated by a unique sentinel, so matches never cross string boundaries.
    """
    sentinel_positions = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
        np.int32
    ) + len(strings)
    symbols[sentinel_positions] = np.arange(len(strings))
    order = suffix_array(symbols)
    matching_rows = np.flatnonzero(
        ~_find_interval_boundaries(symbols, order, min_length)
    )
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[order[matching_rows]] = is_repeat[order[matching_rows + 1]] = True

    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    string_indices = np.searchsorted(sentinel_positions, starts)
    offsets = np.append(0, sentinel_positions + 1)[string_indices]
    return np.column_stack(
        [string_indices, starts - offsets, ends - offsets + min_length - 1]
    )
