"""An isolation forest on Spark (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Outliers take fewer random splits to isolate than inliers. Each tree is fitted on a small sample
within a single task, and the forest is stored as a table with one row per node. Input rows hold
their numeric features in a ``features`` struct.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, sequence, xxhash64

from fundsift.sources.scratch import materialize

# The root is node 1 and the children of node k are 2k (at or below the threshold) and 2k + 1.
# Leaves have a null feature and threshold.
NODE_SCHEMA = "tree_id int, node_id int, feature string, threshold double, n_rows int"
_NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "n_rows": pa.int32(),
    }
)
# Caps the size of the forest, which is broadcast for scoring and has under two nodes per sampled row.
MAX_SAMPLED_ROWS = 1_000_000

# For scoring, a node is a leaf index or (feature index, threshold, left child, right child). These
# are plain values, so executors need not import this module to deserialize the broadcast.
_TreeNode = np.integer | tuple


@dataclass(frozen=True)
class IsolationSettings:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of rows to flag."""

    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.trees * self.rows_per_tree <= MAX_SAMPLED_ROWS:
            raise ValueError(
                f"trees times rows_per_tree must be from 1 to {MAX_SAMPLED_ROWS}"
            )


DEFAULT_ISOLATION_SETTINGS = IsolationSettings()


def _sample_candidate_rows(
    df: DataFrame, id_col: str, settings: IsolationSettings
) -> DataFrame:
    """Assign each tree a random bucket of rows, with a safe margin over its sample size.

    Rows are bucketed by hash, and buckets beyond the last tree are filtered out during the scan.
    If the table is too small for one bucket per tree, it is bucketed in several rounds.
    """
    num_buckets = max(1, df.count() // (2 * settings.rows_per_tree + 64))
    num_rounds = math.ceil(settings.trees / num_buckets)
    bucket_id = pmod(xxhash64(lit(settings.seed), "deal", id_col), lit(num_buckets))
    # Avoid explode when possible, so features are computed only for rows that pass the filter.
    round_id = (
        explode(sequence(lit(0), lit(num_rounds - 1))) if num_rounds > 1 else lit(0)
    )
    return (
        df.withColumn("deal", round_id)
        .withColumn("tree_id", col("deal") * num_buckets + bucket_id)
        .filter(col("tree_id") < settings.trees)
        .select("tree_id", col(id_col).alias("row_id"), "features.*")
    )


def _build_tree(
    sample: np.ndarray, names: Sequence[str], rng: np.random.Generator
) -> Iterator[dict]:
    first_id_at_max_depth = 2 ** math.ceil(math.log2(len(sample)))
    stack = [(1, sample)]
    while stack:
        node_id, rows = stack.pop()
        node = {"node_id": node_id, "n_rows": len(rows)}
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if len(splittable_features) and node_id < first_id_at_max_depth:
            feature_idx = splittable_features[rng.integers(len(splittable_features))]
            max_threshold = np.nextafter(maxs[feature_idx], -np.inf)
            threshold = min(
                rng.uniform(mins[feature_idx], maxs[feature_idx]), max_threshold
            )
            left_mask = rows[:, feature_idx] <= threshold
            stack += [
                (2 * node_id, rows[left_mask]),
                (2 * node_id + 1, rows[~left_mask]),
            ]
            node.update(feature=names[feature_idx], threshold=threshold)
        yield node


def _build_trees(
    df: DataFrame, id_col: str, names: Sequence[str], settings: IsolationSettings
) -> DataFrame:
    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree_id"][0].as_py()
        rng = np.random.default_rng([settings.seed, tree_id])
        feature_matrix = np.column_stack(
            candidates.sort_by("row_id").select(names).columns
        )
        sample = rng.permutation(feature_matrix)[: settings.rows_per_tree]
        nodes = [
            {"tree_id": tree_id, **node} for node in _build_tree(sample, names, rng)
        ]
        return pa.Table.from_pylist(nodes, _NODE_ARROW_SCHEMA)

    # Repartition explicitly: the samples are small, so AQE would coalesce all trees into one task.
    num_partitions = min(
        settings.trees, df.sparkSession.sparkContext.defaultParallelism
    )
    candidates_df = _sample_candidate_rows(df, id_col, settings).repartition(
        num_partitions, "tree_id"
    )
    return candidates_df.groupBy("tree_id").applyInArrow(fit_tree, NODE_SCHEMA)


def average_path_length(num_rows: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return num_rows - 1
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _build_nested_tree(
    nodes: dict[int, dict], names: Sequence[str]
) -> tuple[_TreeNode, np.ndarray]:
    """Return the root and the leaf path lengths, normalized by the average for the sample size."""
    sample_size = nodes[1]["n_rows"]
    expected_length = average_path_length(sample_size)
    leaf_index_type = np.min_scalar_type(sample_size - 1).type
    path_lengths = []

    def build_subtree(node_id: int) -> _TreeNode:
        node = nodes[node_id]
        if node["feature"] is None:
            path_length = node_id.bit_length() - 1 + average_path_length(node["n_rows"])
            path_lengths.append(
                path_length / expected_length if expected_length else 1.0
            )
            return leaf_index_type(len(path_lengths) - 1)
        children = build_subtree(2 * node_id), build_subtree(2 * node_id + 1)
        return names.index(node["feature"]), node["threshold"], *children

    return build_subtree(1), np.array(path_lengths)


def _find_leaf_indices(node: _TreeNode, columns: list[np.ndarray]) -> np.ndarray:
    if not isinstance(node, tuple):
        return node
    feature_idx, threshold, left, right = node
    # Leaf indices increase from left to right, so the maximum selects the child without branching.
    right_indices = (columns[feature_idx] > threshold).view(
        np.uint8
    ) * _find_leaf_indices(right, columns)
    return np.maximum(_find_leaf_indices(left, columns), right_indices)


class IsolationForest:
    """A fitted forest backed by a node table. Input ``features`` must match ``names`` in order."""

    def __init__(self, nodes: DataFrame, names: Sequence[str]) -> None:
        self.nodes = nodes
        self._names = names

    @cached_property
    def _trees(self) -> Broadcast:
        nodes_by_tree = defaultdict(dict)
        for node in self.nodes.toArrow().to_pylist():
            nodes_by_tree[node["tree_id"]][node["node_id"]] = node
        trees = [
            _build_nested_tree(nodes_by_tree[tree_id], self._names)
            for tree_id in sorted(nodes_by_tree)
        ]
        return self.nodes.sparkSession.sparkContext.broadcast(trees)

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        id_col: str,
        settings: IsolationSettings = DEFAULT_ISOLATION_SETTINGS,
    ) -> "IsolationForest":
        """Fit a forest. The result depends on the data and the seed, not on the partitioning."""
        names = df.schema["features"].dataType.names
        return cls(materialize(_build_trees(df, id_col, names, settings)), names)

    def isolation(self, features_col: str) -> Column:
        """Return a score between 0 and 1: near 1 for outliers, and about 0.5 or less otherwise."""
        trees = self._trees

        @arrow_udf("double")
        def mean_relative_path(batch: pa.Array) -> pa.Array:
            columns = [column.to_numpy() for column in batch.flatten()]
            total = np.zeros(len(batch))
            for root, path_lengths in trees.value:
                total += path_lengths.take(_find_leaf_indices(root, columns))
            return pa.array(
                total / len(trees.value) if trees.value else np.ones(len(batch))
            )

        return F.pow(2.0, -mean_relative_path(features_col))
