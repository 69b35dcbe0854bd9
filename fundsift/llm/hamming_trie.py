"""Binary trie self-join for finding 64-bit paths within a given Hamming distance."""

from collections.abc import Iterator

import numpy as np

from fundsift.llm.arrays import run_starts

_PAIRS_PER_STEP = 1 << 16
_ONE = np.uint64(1)


def _fill_lower_bits(values: np.ndarray) -> np.ndarray:
    """Set all bits below the highest set bit of each value."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values


class Trie:
    """A path-compressed binary trie over sorted, distinct paths.

    A node covers the paths at indices ``first`` to ``last``, which differ only in its ``open_bits``
    mask (0 for a leaf). The two children of an internal node are ``child`` and ``child + 1``.
    """

    def __init__(self, paths: np.ndarray) -> None:
        levels, node_count = [], 1
        first = np.array([0])
        last = np.array([len(paths) - 1])
        while len(first):
            open_bits = _fill_lower_bits(paths[first] ^ paths[last])
            is_internal = open_bits > 0
            levels.append(
                (first, last, open_bits, node_count + 2 * (np.cumsum(is_internal) - 1))
            )
            split_idx = np.searchsorted(
                paths, paths[last[is_internal]] & ~(open_bits[is_internal] >> _ONE)
            )
            first = np.column_stack([first[is_internal], split_idx]).ravel()
            last = np.column_stack([split_idx - 1, last[is_internal]]).ravel()
            node_count += len(first)
        self.first, self.last, self.open_bits, self.child = map(
            np.concatenate, zip(*levels)
        )
        self.prefix = paths[self.first]
        self._classes = ~np.arange(node_count)

    def skip_within(self, labels: np.ndarray) -> None:
        """Prune node pairs whose paths all share one label from the rest of the search."""
        run_ids = np.cumsum(run_starts(labels))
        is_uniform = run_ids[self.first] == run_ids[self.last]
        self._classes = np.where(
            is_uniform, labels[self.first], ~np.arange(len(self.first))
        )

    def close_pairs(self, max_distance: int, exact_bits: int) -> Iterator[np.ndarray]:
        """Yield pairs of paths within ``max_distance`` that share their first ``exact_bits`` bits.

        Each batch is a (2, n) array of path indices. Every pair of paths diverges at one node, so
        the traversal starts from all sibling pairs. It runs depth-first in batches, which bounds
        memory regardless of the number of pairs.
        """
        suffix_mask = np.uint64((1 << (64 - exact_bits)) - 1)
        left_children = self.child[
            (self.open_bits > 0) & (self.open_bits <= suffix_mask)
        ]
        stack = [np.stack([left_children, left_children + 1])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            open_bits = self.open_bits[pairs]
            prefix = self.prefix[pairs]
            open_mask = open_bits[0] | open_bits[1]
            is_candidate = (
                np.bitwise_count((prefix[0] ^ prefix[1]) & ~open_mask) <= max_distance
            )
            is_candidate &= np.not_equal(*self._classes[pairs])
            yield self.first[pairs[:, is_candidate & (open_mask == 0)]]
            higher_first = np.where(open_bits[0] >= open_bits[1], pairs, pairs[::-1])
            higher, lower = higher_first[:, is_candidate & (open_mask > 0)]
            if len(children := self.child[higher]):
                stack.append(np.block([[children, children + 1], [lower, lower]]))


def _merge_classes(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the clusters connected by ``edges`` and return the updated labels."""
    while (
        edges := (edge_labels := labels[edges])[:, edge_labels[0] != edge_labels[1]]
    ).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def class_labels(paths: np.ndarray, max_distance: int, exact_bits: int) -> np.ndarray:
    """Label each of the sorted, distinct paths with the smallest index in its cluster.

    Subtrees that are already connected are pruned, which skips most pairs in a dense cluster.
    """
    trie = Trie(paths)
    labels = np.arange(len(paths))
    edges = []
    edge_count = 0
    for pairs in trie.close_pairs(max_distance, exact_bits):
        if edge_count >= len(paths):
            labels = _merge_classes(labels, np.hstack(edges))
            edges = []
            edge_count = 0
            trie.skip_within(labels)
        edges.append(pairs)
        edge_count += pairs.shape[1]
    return _merge_classes(labels, np.hstack(edges))
