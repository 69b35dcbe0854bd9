"""Weakly and strongly connected components of the graph of known laundering payments."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fundsift.functions.columns import zero_if_null
from fundsift.functions.payments import is_labelled
from fundsift.graph.traversal import (
    Links,
    payment_edges,
    reverse,
    settle,
    with_end_values,
)
from fundsift.operators.folds import min_of, row_count, sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import HotKeys
from fundsift.operators.stacking import union_by_name
from fundsift.sources.scratch import materialize

# Fragments (subgraphs) with at most this many edges are searched for cycles within a single task.
MAX_FRAGMENT_EDGES = 500

_FRAGMENT_KEYS = ("upstream", "downstream")


def _find_leaders(edges: DataFrame, rank_sql: str, symmetric: bool) -> DataFrame:
    """Find each ``account``'s ``leader``: the node with the lowest ``rank_sql`` that can reach it.

    An account receives updates from its leader as well as its neighbours, so all of a leader's
    followers are relabelled in one iteration and long paths converge in roughly logarithmic time.
    If edges are ``symmetric``, an account that finds a better leader also notifies its previous one.
    """
    with Links(edges) as links:

        def propose_leaders(state: DataFrame) -> DataFrame:
            changed = state.filter("changed")
            followers = state.selectExpr("account", "best.leader")
            superseded = state.selectExpr("account AS leader", "best").filter(
                "leader != best.leader"
            )
            hot_keys = HotKeys.find(followers, ["leader"], links.edge_count)
            candidates = [
                links.follow(changed).selectExpr("dst AS account", "best"),
                hot_keys.join(followers, superseded, ["account"], "inner").drop(
                    "leader"
                ),
            ]
            if symmetric:
                candidates.append(
                    changed.selectExpr("earlier.leader AS account", "best")
                )
            return union_by_name(candidates)

        initial_candidates = edges.selectExpr(
            "stack(3, src, src, dst, dst, dst, src) AS (account, leader)"
        )
        initial_state = initial_candidates.selectExpr(
            "account", f"struct({rank_sql} AS draw, leader) AS best"
        )
        converged = settle(initial_state, propose_leaders)
    return converged.select("account", "best.leader")


def _summarize_groups(
    members: DataFrame, internal_edges: DataFrame, prefix: str
) -> DataFrame:
    """Add each component's ID (its lowest account), account count and payment count to its members."""
    sent = internal_edges.groupBy(col("src").alias("account")).agg(
        F.sum("wires").alias("wires")
    )
    aggregates = {
        f"{prefix}_id": min_of("account").of_group(),
        f"{prefix}_accounts": row_count().of_group(),
        f"{prefix}_wires": sum_of(zero_if_null("wires")).of_group(),
    }
    with_counts = materialize(members.join(sent, "account", "left"))
    enriched = with_window_aggregates(
        with_counts, ["leader"], ["account"], **aggregates
    )
    return enriched.select(col("account").alias("account_number"), *aggregates)


def laundering_networks(payments: DataFrame) -> DataFrame:
    """Find the weakly connected components of labelled payments, each treated as one case."""
    edges = materialize(payment_edges(payments.filter(is_labelled())))
    symmetric_edges = edges.unionByName(reverse(edges)).select("src", "dst")
    return _summarize_groups(
        _find_leaders(symmetric_edges, "xxhash64(leader)", symmetric=True),
        edges,
        "network",
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop the edges of accounts that only send or only receive, as they cannot be on a cycle."""
    account_flags = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (account, pays)")
        .groupBy("account")
        .agg(expr("min(pays) != max(pays) AS relays"))
    )
    return with_end_values(edges, account_flags.filter("relays").select("account"))


def _find_bidirectional_leaders(edges: DataFrame) -> DataFrame:
    """Find ``upstream`` and ``downstream`` leaders in one search over the graph and its reverse.

    An account has the same hash in both copies, so the one with the lowest is its own leader in both.
    """
    copies = (
        copy.selectExpr(
            *(
                f"struct({endpoint} AS name, {is_upstream} AS up) AS {endpoint}"
                for endpoint in ("src", "dst")
            )
        )
        for is_upstream, copy in ((True, edges), (False, reverse(edges)))
    )
    return (
        _find_leaders(union_by_name(copies), "xxhash64(leader.name)", symmetric=False)
        .groupBy(col("account.name").alias("account"))
        .agg(
            expr("max(leader.name) FILTER (WHERE account.up) AS upstream"),
            expr("max(leader.name) FILTER (WHERE NOT account.up) AS downstream"),
        )
    )


def _split_into_fragments(edges: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Keep edges whose endpoints share both leaders, adding the fragment's edge count as ``size``."""
    internal_edges = (
        with_end_values(edges, unresolved)
        .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
        .selectExpr("src", "dst", *(f"src_{key} AS {key}" for key in _FRAGMENT_KEYS))
    )
    return with_window_aggregates(
        materialize(internal_edges),
        _FRAGMENT_KEYS,
        ["src", "dst"],
        size=row_count().of_group(),
    )


def _find_fragment_components(fragment: pa.Table) -> pa.Table:
    """Find a small fragment's strongly connected components using Warshall's transitive closure."""
    endpoints = pa.chunked_array(fragment["src"].chunks + fragment["dst"].chunks)
    encoded = endpoints.combine_chunks().dictionary_encode()
    accounts = encoded.dictionary
    src_indices, dst_indices = encoded.indices.to_numpy().reshape(2, -1)
    reachable = np.eye(len(accounts), dtype=bool)
    reachable[src_indices, dst_indices] = True
    for via in range(len(accounts)):
        reachable[reachable[:, via]] |= reachable[via]
    leaders = accounts.take((reachable & reachable.T).argmax(axis=1))
    return pa.table({"account": accounts, "leader": leaders})


def circular_flow_groups(
    payments: DataFrame, max_fragment_edges: int = MAX_FRAGMENT_EDGES
) -> DataFrame:
    """Find the strongly connected components of labelled payments that have multiple accounts.

    An account with the same upstream and downstream leader is on a cycle with that leader, so its
    component is resolved. Accounts that differ in either leader cannot share a cycle, which splits
    the remaining graph into fragments. Small fragments are solved within a task, and the search
    repeats on the rest.
    """
    edges = materialize(payment_edges(payments.filter(is_labelled())))
    is_small = col("size") <= max_fragment_edges
    remaining = edges.select("src", "dst")
    components = []
    while not components or not remaining.isEmpty():
        candidates = materialize(_prune_dead_ends(remaining))
        leaders = materialize(_find_bidirectional_leaders(candidates))
        resolved = leaders.filter("upstream = downstream")
        fragments = _split_into_fragments(
            candidates, leaders.filter("upstream != downstream")
        )
        small_fragments = fragments.filter(is_small).groupBy(*_FRAGMENT_KEYS)
        components += [
            resolved.selectExpr("account", "upstream AS leader"),
            small_fragments.applyInArrow(
                _find_fragment_components, "account string, leader string"
            ),
        ]
        remaining = materialize(fragments.filter(~is_small).select("src", "dst"))
    members = materialize(union_by_name(components))
    internal_edges = with_end_values(edges, members).filter("src_leader = dst_leader")
    return _summarize_groups(members, internal_edges, "group").filter(
        "group_accounts > 1"
    )
