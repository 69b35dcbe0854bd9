"""Character-level interpolated Kneser-Ney model (Chen and Goodman, 1998) in sorted hash arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fundsift.llm.arrays import mix_hashes

# Characters unseen in training back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16


def _row_hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix_hashes(hashes + column)
    return hashes


def _look_up(
    keys: np.ndarray, values: np.ndarray, ngrams: np.ndarray, default: float
) -> np.ndarray:
    hashes = _row_hashes(ngrams)
    indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[indices] == hashes, values[indices], default)


def estimate_discount(counts: np.ndarray) -> float:
    """Estimate the discount from the n-grams seen once and twice, smoothed to stay in (0, 1)."""
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return (n1 + 1) / (n1 + 2 * n2 + 2)


@dataclass(frozen=True)
class Order:
    """One n-gram order's discounted probabilities (``shares``) and backoffs (``leftovers``)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "Order":
        """Build an order from counts. Each ``ngrams`` row holds a distinct n-gram's code points."""
        contexts, context_idx = np.unique(
            _row_hashes(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_idx, counts)
        discount = estimate_discount(counts)
        hashes = _row_hashes(ngrams)
        by_hash = np.argsort(hashes)
        discounted_probs = ((counts - discount) / totals[context_idx]).astype(
            np.float32
        )
        backoff_weights = (discount * np.bincount(context_idx) / totals).astype(
            np.float32
        )
        return cls(
            hashes[by_hash], discounted_probs[by_hash], contexts, backoff_weights
        )


def surprisal(orders: Sequence[Order], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last character given its context.

    ``orders`` starts with unigrams. All but the highest order use continuation counts.
    """
    probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
    active_rows = np.arange(len(ngrams))
    for length, order in enumerate(orders, start=1):
        backoff = _look_up(
            order.contexts, order.leftovers, ngrams[active_rows, -length:-1], 0
        )
        active_rows = active_rows[backoff > 0]
        backoff = backoff[backoff > 0]
        discounted_probs = _look_up(
            order.grams, order.shares, ngrams[active_rows, -length:], 0
        )
        probs[active_rows] = discounted_probs + backoff * probs[active_rows]
    return -np.log2(probs)
