"""Tests for graph algorithms on known topologies: long paths, cycles, hubs and planted communities."""

from itertools import combinations, pairwise, permutations
from random import Random

import pytest

from fundsift.graph import chains, communities, groups, propagation, reach
from fundsift.graph.loops import round_trip_accounts
from fundsift.queries import get_reference_sql
from tests.support.compare import assert_rows
from tests.support.tables import time_at, make_payment, make_payments_df


def _make_laundering_path(accounts: list[str]) -> list[dict]:
    return [
        make_payment(payer, payee, is_laundering=1)
        for payer, payee in pairwise(accounts)
    ]


def test_long_path_forms_single_connected_component(spark):
    accounts = [f"N{i:04}" for i in range(1_000)]
    result_df = groups.laundering_networks(
        make_payments_df(spark, _make_laundering_path(accounts))
    )
    assert_rows(result_df, [(account, "N0000", 1_000, 999) for account in accounts])


def test_finds_circular_flows_in_fragments_exceeding_edge_limit(spark):
    cycles = [
        [f"R{cycle_id}-{position}" for position in range(3)] for cycle_id in range(8)
    ]
    payments = [
        row for cycle in cycles for row in _make_laundering_path([*cycle, cycle[0]])
    ]
    payments += _make_laundering_path([cycle[1] for cycle in cycles])
    result_df = groups.circular_flow_groups(
        make_payments_df(spark, payments), max_fragment_edges=7
    )
    assert_rows(
        result_df, [(account, cycle[0], 3, 3) for cycle in cycles for account in cycle]
    )


@pytest.mark.usefixtures("small_shares")
def test_counts_clique_and_hub_cycles_without_shuffling_adjacency_lists_per_pair(spark):
    clique = ["HUB", *(f"C{i}" for i in range(29))]
    spoke_pairs = [(f"in{i}", f"out{i}") for i in range(200)]
    payments = [make_payment(*edge) for edge in permutations(clique, 2)]
    payments += [
        make_payment(*edge)
        for spokes in spoke_pairs
        for edge in pairwise(["HUB", *spokes, "HUB"])
    ]
    result_df = round_trip_accounts(make_payments_df(spark, payments))
    expected = [
        ("HUB", 29, 29 * 28 + 200),
        *((account, 29, 29 * 28) for account in clique[1:]),
    ]
    assert_rows(
        result_df,
        expected + [(account, 0, 1) for spokes in spoke_pairs for account in spokes],
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    join_subplan_parts = plan.partition("ShuffledHashJoin")[2].partition("inline(pairs")
    assert join_subplan_parts[1] and "Exchange" not in join_subplan_parts[0]


def test_propagated_risk_is_zero_without_seed_accounts(spark):
    payments = [make_payment("A", "B"), make_payment("C", "C", is_laundering=1)]
    scores_df = propagation.risk_propagation(make_payments_df(spark, payments))
    assert_rows(scores_df, [("A", False, 0.0), ("B", False, 0.0)])


@pytest.mark.usefixtures("small_shares")
def test_detects_communities_sharing_a_hub_and_ranks_by_laundering(spark):
    planted_communities = [
        [f"C{community_id}-{member}" for member in range(8)]
        for community_id in range(5)
    ]
    payments = [
        make_payment("HUB", account)
        for community in planted_communities
        for account in community
    ]
    for laundering_count, community in zip((1, 2, 6, 17, 49), planted_communities):
        indexed_edges = enumerate(2 * list(combinations(community, 2)))
        payments += [
            make_payment(*edge, is_laundering=int(i < laundering_count))
            for i, edge in indexed_edges
        ]
    result_df = communities.account_communities(make_payments_df(spark, payments))
    members_df = result_df.filter("account_number != 'HUB'")
    expected = [
        (account, community[0], 5 - n)
        for n, community in enumerate(planted_communities)
        for account in community
    ]
    assert_rows(
        members_df.select("account_number", "community_id", "community_rank"), expected
    )


def _make_payment_chain(
    accounts: list[str],
    start_hour: float,
    fee_rate: float = 0.03,
    hold_hours: float = 5,
    **fields,
):
    for hop, edge in enumerate(pairwise(accounts)):
        amount = round(9_000 * (1 - fee_rate) ** hop, 2)
        yield make_payment(
            *edge,
            amount,
            txn_time=time_at(hours=start_hour + hop * hold_hours),
            **fields,
        )


def test_community_edges_are_materialized_with_numeric_ids(spark, monkeypatch):
    edge_dtypes = set()
    original_materialize = communities.materialize

    def materialize_spy(df):
        if df.columns == ["src", "dst", "wires"]:
            edge_dtypes.update(dtype for _, dtype in df.dtypes)
        return original_materialize(df)

    monkeypatch.setattr(communities, "materialize", materialize_spy)
    payments = (
        [make_payment("A", "B", is_laundering=1)] * 3
        + [make_payment("C", "D")] * 3
        + [make_payment("B", "C")]
    )
    result_df = communities.account_communities(make_payments_df(spark, payments))
    community_a = ("A", 2, 4, 3, 3, 0.75, 1)
    community_c = ("C", 2, 3, 3, 0, 0.0, 2)
    assert_rows(
        result_df,
        [
            ("A", *community_a),
            ("B", *community_a),
            ("C", *community_c),
            ("D", *community_c),
        ],
    )
    assert edge_dtypes == {"bigint"}
