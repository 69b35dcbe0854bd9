"""Cluster 64-bit fingerprints into connected components by Hamming distance.

The bits are split into enough blocks that two close fingerprints must match exactly on several.
Each combination of those blocks defines a trie with the blocks as an exact-match prefix. The
branches below the prefix are independent, so Spark distributes them and each task self-joins its
own. A task emits at most one edge per fingerprint rather than all matching pairs, and the edges are
then merged across tasks.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fundsift.llm.components import connected_components
from fundsift.llm.hamming_trie import class_labels
from fundsift.operators.folds import row_count
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import HotKeys, has_key_in, get_min_rows_per_bucket
from fundsift.session import get_shuffle_partitions
from fundsift.sources.scratch import materialize

# More exact blocks mean more tries with smaller branches. Use the fewest that keep the mean branch
# size below the limit. The choice does not affect the result.
_EXACT_BLOCKS = (2, 3, 4)
_MAX_MEAN_BRANCH = 256

_BRANCH_KEYS = ["trie", "branch"]
_TASK_KEYS = ["trie", "task"]


@dataclass(frozen=True)
class _Layout:
    max_distance: int
    exact_blocks: int

    @classmethod
    def for_count(cls, fingerprint_count: int, max_distance: int) -> "_Layout":
        *candidates, fallback = (
            cls(max_distance, exact_blocks) for exact_blocks in _EXACT_BLOCKS
        )
        eligible = (
            layout
            for layout in candidates
            if fingerprint_count >> layout.exact_bits < _MAX_MEAN_BRANCH
        )
        return next(eligible, fallback)

    @property
    def blocks(self) -> int:
        return self.max_distance + self.exact_blocks

    @property
    def exact_bits(self) -> int:
        return self.exact_blocks * (64 // self.blocks)

    def paths(self, fingerprint_col: str) -> Column:
        """Return the fingerprint's path in each trie: its bits with the exact blocks first."""
        blocks = list(
            pairwise(64 * block // self.blocks for block in range(self.blocks + 1))
        )

        def build_path_sql(prefix_blocks: tuple[tuple[int, int], ...]) -> str:
            parts, shift = [], 64
            for low, high in [
                *prefix_blocks,
                *(block for block in blocks if block not in prefix_blocks),
            ]:
                shift -= high - low
                parts.append(
                    f"((({fingerprint_col} >> {low}) & {(1 << high - low) - 1}L) << {shift})"
                )
            return " | ".join(parts)

        return array(
            *map(expr, map(build_path_sql, combinations(blocks, self.exact_blocks)))
        )


def _subtree_pairs(hot_branches: DataFrame, subtree_rows: int) -> DataFrame:
    """Split skewed branches into subtrees, with one task per subtree and per pair of subtrees."""
    ranked = with_window_aggregates(
        hot_branches, _BRANCH_KEYS, ["path"], rank=row_count()
    )
    leaves = materialize(
        ranked.withColumn("subtree", expr(f"(rank - 1) DIV {subtree_rows}"))
    )
    open_bits = reduce(
        lambda bits, shift: bits.bitwiseOR(shiftrightunsigned(bits, shift)),
        (1, 2, 4, 8, 16, 32),
        col("differing"),
    )
    subtrees = (
        leaves.groupBy(*_BRANCH_KEYS, "subtree")
        .agg(F.min("path").alias("prefix"), expr("min(path) ^ max(path) AS differing"))
        .select(
            *_BRANCH_KEYS,
            struct("subtree", "prefix", open_bits.alias("open_bits")).alias("node"),
        )
    )
    pairs = (
        subtrees.withColumnRenamed("node", "a")
        .join(subtrees.withColumnRenamed("node", "b"), _BRANCH_KEYS)
        .filter("a.subtree <= b.subtree")
        .selectExpr(
            *_BRANCH_KEYS,
            "bit_count((a.prefix ^ b.prefix) & ~(a.open_bits | b.open_bits)) AS sure_errors",
            "xxhash64(branch, a.subtree, b.subtree) AS task",
            "explode(array_distinct(array(a.subtree, b.subtree))) AS subtree",
        )
    )
    return leaves.join(pairs, [*_BRANCH_KEYS, "subtree"])


def hamming_classes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its cluster.

    ``fingerprints`` must be materialized and deduplicated.
    """
    if not 0 <= max_distance <= 64 - max(_EXACT_BLOCKS):
        raise ValueError(f"a distance of {max_distance} bits is out of range")
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    layout = _Layout.for_count(count, max_distance)
    exact_bits = layout.exact_bits
    leaf_count = count * comb(layout.blocks, layout.exact_blocks)

    def find_edges(leaves: pa.Table) -> pa.Table:
        paths, row_idx = np.unique(
            leaves["path"].to_numpy().view(np.uint64), return_index=True
        )
        members = leaves["fingerprint"].to_numpy()[row_idx]
        leaders = members[class_labels(paths, max_distance, exact_bits)]
        return pa.table({"member": members, "leader": leaders}).filter(
            members != leaders
        )

    leaves = fingerprints.select(
        "fingerprint", posexplode(layout.paths("fingerprint")).alias("trie", "path")
    ).withColumn("branch", shiftright("path", 64 - exact_bits))
    task_rows = get_min_rows_per_bucket(spark)
    tasks = leaves.withColumn(
        "task", pmod(xxhash64("branch"), lit(count // task_rows + 1))
    )
    if hot_key_hashes := HotKeys.find(leaves, _BRANCH_KEYS, leaf_count).hashes:
        is_hot = has_key_in(_BRANCH_KEYS, hot_key_hashes)
        subtree_rows = max(task_rows, count // get_shuffle_partitions(spark))
        paired = _subtree_pairs(leaves.filter(is_hot), subtree_rows)
        candidates = paired.filter(col("sure_errors") <= max_distance)
        tasks = tasks.filter(~is_hot).union(candidates.select(tasks.columns))
    edges = (
        tasks.drop("branch")
        .groupBy(*_TASK_KEYS)
        .applyInArrow(find_edges, "member bigint, leader bigint")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")
