"""Explain an account's risk score as additive per-feature contributions.

Each split on the path from a tree's root to a leaf changes the fraud probability. That change is
attributed to the split's feature and averaged over the trees (Palczewska et al., "Interpreting
random forest classification models using a feature contribution method", 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, posexplode, sort_array

from fundsift.models.profiles import ACCOUNT_FEATURES
from fundsift.models.risk import RISK_TIERS, RiskModel, build_feature_vector
from fundsift.operators.skew import join_lookup
from fundsift.sources.scratch import materialize, new_scratch_path
from fundsift.sources.tables import create_empty_df

MAX_BROADCAST_LEAVES = 1_000_000

_LEAF_KEYS = ["tree_id", "leaf_no"]
_LEAF_SCHEMA = "tree_id bigint, leaf_no bigint, base double, moves array<double>"
_REASON_SCHEMA = """from_account string, risk_score double, risk_category string,
    base_score double, position int, feature string, feature_value double, points double"""


def _compute_leaf_contributions(tree: pa.Table) -> pa.Table:
    """Return each leaf's feature contributions, numbering leaves left to right as MLlib does."""
    nodes = {node["id"]: node for node in tree["nodeData"].to_pylist()}
    fraud_prob = {
        key: n["impurityStats"][1] / sum(n["impurityStats"]) for key, n in nodes.items()
    }
    tree_fields = {"tree_id": tree["treeID"][0].as_py(), "base": fraud_prob[0]}
    leaves = []
    stack = [(0, np.zeros(len(ACCOUNT_FEATURES)))]
    while stack:
        node_id, contribs = stack.pop()
        node = nodes[node_id]
        if node["leftChild"] < 0:
            leaves.append({**tree_fields, "leaf_no": len(leaves), "moves": contribs})
            continue
        for child in (node["rightChild"], node["leftChild"]):
            child_contribs = contribs.copy()
            child_contribs[node["split"]["featureIndex"]] += (
                fraud_prob[child] - fraud_prob[node_id]
            )
            stack.append((child, child_contribs))
    return pa.Table.from_pylist(leaves)


def _join_leaf_contributions(account_leaves: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join leaf contributions by broadcast or salting, as risky accounts skew to a few leaves."""
    if leaves.count() <= MAX_BROADCAST_LEAVES:
        return account_leaves.join(broadcast(leaves), _LEAF_KEYS)
    return join_lookup(
        materialize(account_leaves), leaves, _LEAF_KEYS, ["from_account"], "inner"
    )


def explain_risk_scores(
    model: RiskModel, scored: DataFrame, min_score: float = RISK_TIERS["HIGH"]
) -> DataFrame:
    """Return one row per feature for each account scoring at least ``min_score``.

    Features are ranked by descending contribution. ``base_score`` is the baseline before any
    feature is considered. Adding the ``points`` of all ten features to it gives the unrounded risk
    score. The result is empty if the model has no forest.
    """
    spark = scored.sparkSession
    if model.forest is None:
        return create_empty_df(spark, _REASON_SCHEMA)

    # MLlib only exposes node statistics in the saved model data.
    model_path = new_scratch_path(spark, "forest")
    model.forest.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data")
    leaves = materialize(
        nodes.groupBy("treeID").applyInArrow(_compute_leaf_contributions, _LEAF_SCHEMA)
    )

    risky_accounts = materialize(scored.filter(col("risk_score") >= min_score))
    predictions = model.forest.transform(
        risky_accounts.select("from_account", build_feature_vector()),
        {model.forest.leafCol: "leaves"},
    )
    leaf_indices = vector_to_array(col("leaves")).cast("array<bigint>")
    account_leaves = predictions.select(
        "from_account", posexplode(leaf_indices).alias(*_LEAF_KEYS)
    )
    contributions = (
        _join_leaf_contributions(
            account_leaves.withColumn("tree_id", col("tree_id").cast("bigint")), leaves
        )
        .groupBy("from_account")
        .agg(
            expr("100 * avg(base)").alias("base_score"),
            *(
                expr(f"100 * avg(moves[{n}]) AS by_{f}")
                for n, f in enumerate(ACCOUNT_FEATURES)
            ),
        )
    )
    reason_structs = (
        expr(
            f"struct(by_{name} AS points, '{name}' AS feature, double({name}) AS feature_value)"
        )
        for name in ACCOUNT_FEATURES
    )
    account_columns = ["from_account", "risk_score", "risk_category", "base_score"]
    return (
        risky_accounts.join(contributions, "from_account")
        .select(
            *account_columns, posexplode(sort_array(array(*reason_structs), asc=False))
        )
        .withColumn("position", col("pos") + 1)
        .select(
            *account_columns,
            "position",
            "col.feature",
            "col.feature_value",
            "col.points",
        )
    )
