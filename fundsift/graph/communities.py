"""Community detection: find accounts that transact with each other far more than expected by chance.

The algorithm optimizes modularity (Newman and Girvan, 2004), which discounts edges to high-degree
communities, so a hub does not pull the whole graph into one community. First, all communities merge
with their best neighbour in parallel. Then individual accounts may move between communities. Each
phase repeats while modularity increases, and an iteration that lowers it is discarded.

Every iteration shuffles the edges, so account names are replaced with integer IDs to reduce shuffle size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, xxhash64

from fundsift.functions.columns import descending_sort_keys
from fundsift.functions.money import ratio
from fundsift.graph.traversal import climb_to_roots, payment_edges, with_end_values
from fundsift.operators.folds import sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.ranking import rank_rows
from fundsift.operators.skew import join_lookup
from fundsift.sources.scratch import materialize

# Convergence threshold: a phase stops once an iteration's modularity gain does not exceed this.
MIN_GAIN = 0.005


def _ties(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build undirected edges by summing ``wires`` per node pair, including self-loops."""
    endpoints = least(src_col, dst_col).alias("src"), greatest(src_col, dst_col).alias(
        "dst"
    )
    return materialize(edges.groupBy(*endpoints).agg(F.sum("wires").alias("wires")))


def _index_accounts(edges: DataFrame) -> DataFrame:
    """Assign each ``name`` an integer ``account`` ID and compute its ``degree`` and outgoing totals."""
    endpoints = (
        "stack(2, src, wires, fraud_wires, dst, 0L, 0L) AS (name, sent, fraud_wires)"
    )
    sums = (F.sum(name).alias(name) for name in ("degree", "sent", "fraud_wires"))
    accounts = edges.selectExpr(endpoints, "wires AS degree").groupBy("name").agg(*sums)
    return materialize(
        rank_rows(accounts, ["name"]).withColumnRenamed("position", "account")
    )


def _merge_neighbours(
    edges: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Merge each node with its best neighbour and return its ``degree`` and new ``community``."""
    degrees = nodes.select("account", "degree", "name")
    expected_weight = col("src_degree") / total_degree * col("dst_degree")
    # Edge ranking is symmetric, so the only possible cycles are two nodes selecting each other.
    best_edges = (
        with_end_values(edges.filter("src != dst"), degrees)
        .withColumn("gain", col("wires") - expected_weight)
        .filter("gain > 0")
        .withColumn("lot", xxhash64("src_name", "dst_name"))
        .selectExpr("stack(2, src, dst, dst, src) AS (node, partner)", "gain", "lot")
        .groupBy("node")
        .agg(expr("max(struct(gain, lot, partner)).partner AS partner"))
        .selectExpr(
            "node", "least(node, partner) AS src", "greatest(node, partner) AS dst"
        )
    )
    parents = (
        best_edges.groupBy("src", "dst")
        .agg(F.max("node").alias("node"))
        .selectExpr("node", "if(node = src, dst, src) AS parent")
    )
    roots = climb_to_roots(materialize(parents)).withColumnRenamed("node", "account")
    merged = degrees.join(roots, "account", "left")
    return merged.selectExpr(
        "account", "degree", "coalesce(root, account) AS community"
    )


def _reassign_accounts(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> DataFrame:
    """Assign each account to its own or a neighbour's community, whichever maximizes modularity gain."""
    with_volume = materialize(
        with_window_aggregates(
            members, ["community"], ["account"], volume=sum_of("degree").of_group()
        )
    )
    candidate_cols = ("account", "degree", "community", "volume")
    candidates_sql = f"""stack(2,
        src, src_degree, dst_community, dst_volume,
        dst, dst_degree, src_community, src_volume) AS ({", ".join(candidate_cols)})"""
    loss = f"degree / {total_degree} * (volume - if(is_own, degree, 0)) - wires"
    return (
        with_end_values(edges, with_volume)
        .selectExpr(candidates_sql, "wires", "false AS is_own")
        .unionByName(
            with_volume.selectExpr(*candidate_cols, "0L AS wires", "true AS is_own")
        )
        .groupBy(*candidate_cols)
        .agg(expr("sum(wires) AS wires"), expr("bool_or(is_own) AS is_own"))
        .groupBy("account", "degree")
        .agg(expr(f"min(struct({loss}, NOT is_own, community)).community AS community"))
    )


def _contract_graph(
    edges: DataFrame,
    assignments: DataFrame,
    total_degree: int,
    only_inner: bool = False,
) -> tuple[DataFrame, float]:
    """Collapse each community into one node and return the resulting edges and the modularity."""
    assigned_edges = with_end_values(edges, assignments.select("account", "community"))
    if only_inner:
        assigned_edges = assigned_edges.filter("src_community = dst_community")
    community_edges = _ties(assigned_edges, "src_community", "dst_community")
    observed_terms = community_edges.filter("src = dst").select(
        (2 * col("wires") / total_degree).alias("share")
    )
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("ends"))
    expected_terms = volumes.select(
        (-F.pow(col("ends") / total_degree, 2)).alias("share")
    )
    (modularity,) = observed_terms.union(expected_terms).agg(F.sum("share")).first()
    # Round because the last digits of a floating-point sum depend on task order.
    return community_edges, round(modularity or 0, 9)


def detect_communities(
    edges: DataFrame, min_gain: float = MIN_GAIN
) -> tuple[DataFrame, DataFrame]:
    """Detect communities in a materialized payment edge table and assign them integer IDs.

    Returns two DataFrames: each ``account`` with its ``community`` and its own ``sent`` and
    ``fraud_wires`` counts, and the ``internal_wires`` count of each ``community`` that has any.
    """
    accounts = _index_accounts(edges)
    account_ids = accounts.selectExpr("name AS account", "account AS number")
    account_edges = _ties(
        with_end_values(edges, account_ids), "src_number", "dst_number"
    )
    total_degree = 2 * (account_edges.agg(F.sum("wires")).first()[0] or 1)

    def merge_communities(
        members: DataFrame, community_edges: DataFrame
    ) -> tuple[DataFrame, DataFrame, float]:
        nodes = members.groupBy(col("community").alias("account"))
        degrees = nodes.agg(F.sum("degree").alias("degree"))
        named_nodes = materialize(
            degrees.join(accounts.select("account", "name"), "account")
        )
        assignments = materialize(
            _merge_neighbours(community_edges, named_nodes, total_degree)
        )
        merge_lookup = assignments.selectExpr(
            "account AS community", "community AS merged"
        )
        joined = join_lookup(
            members, merge_lookup, ["community"], spread_by=["account"]
        )
        new_members = materialize(
            joined.selectExpr("account", "degree", "merged AS community")
        )
        return new_members, *_contract_graph(community_edges, assignments, total_degree)

    def refine_communities(
        members: DataFrame, _: DataFrame
    ) -> tuple[DataFrame, DataFrame, float]:
        new_members = materialize(
            _reassign_accounts(account_edges, members, total_degree)
        )
        return new_members, *_contract_graph(
            account_edges, new_members, total_degree, only_inner=True
        )

    members = materialize(_merge_neighbours(account_edges, accounts, total_degree))
    community_edges, best_modularity = _contract_graph(
        account_edges, members, total_degree
    )
    for step in (merge_communities, refine_communities):
        gain = math.inf
        while gain > min_gain:
            new_members, new_edges, modularity = step(members, community_edges)
            if (gain := modularity - best_modularity) > 0:
                members, community_edges, best_modularity = (
                    new_members,
                    new_edges,
                    modularity,
                )
    named_members = members.join(accounts, "account")
    return (
        materialize(
            named_members.selectExpr(
                "name AS account", "community", "sent", "fraud_wires"
            )
        ),
        community_edges.filter("src = dst").selectExpr(
            "src AS community", "wires AS internal_wires"
        ),
    )


def account_communities(payments: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each account with its community, ranking communities by known laundering.

    ``community_id`` is the community's lowest account number. ``community_wires`` counts payments
    sent by its accounts, ``internal_wires`` those within the community and ``fraud_wires`` the
    labelled ones. ``community_rank`` is 1 for the highest ``fraud_share`` of payments sent.
    """
    edges = materialize(payment_edges(payments))
    members, internal_counts = detect_communities(edges, min_gain)
    metric_cols = [
        "community_accounts",
        "community_wires",
        "internal_wires",
        "fraud_wires",
    ]
    communities = (
        members.groupBy("community")
        .agg(
            F.min("account").alias("community_id"),
            count("*").alias("community_accounts"),
            F.sum("sent").alias("community_wires"),
            F.sum("fraud_wires").alias("fraud_wires"),
        )
        .join(internal_counts, "community", "left")
        .select("community", "community_id", *metric_cols)
        .withColumn("fraud_share", ratio("fraud_wires", "community_wires"))
        .fillna(0)
    )
    risk_sort_keys = [
        *descending_sort_keys("fraud_share"),
        *descending_sort_keys("fraud_wires"),
        "community_id",
    ]
    ranking = rank_rows(communities, risk_sort_keys)
    assignments = members.select("account", "community")
    enriched = join_lookup(assignments, ranking, ["community"], spread_by=["account"])
    renames = {"account": "account_number", "position": "community_rank"}
    return enriched.drop("community").withColumnsRenamed(renames)
