"""Reachability from known laundering, by hop count and by earliest arrival time."""

from pyspark.sql import DataFrame

from fundsift.graph.traversal import Links, payment_edges, spread, transfers
from fundsift.sources.scratch import materialize


def hops_from_fraud(payments: DataFrame) -> DataFrame:
    """Return the shortest-path distance from any known launderer to each reachable account.

    Launderers have 0 ``hops``. Ties for ``nearest_source`` go to the lowest account number.
    """
    edges = materialize(payment_edges(payments))
    fraud_edges = edges.filter("fraud_wires > 0")
    initial_state = fraud_edges.selectExpr(
        "src AS account", "struct(0 AS hops, src AS source) AS best"
    )

    def expand_frontier(outgoing: DataFrame) -> DataFrame:
        next_hop_sql = "struct(best.hops + 1 AS hops, best.source AS source) AS best"
        return outgoing.selectExpr("dst AS account", next_hop_sql)

    with Links(edges.select("src", "dst")) as links:
        reachable = spread(initial_state, links, expand_frontier)
    return reachable.selectExpr(
        "account AS account_number", "best.hops", "best.source AS nearest_source"
    )


def trace_labelled_funds(payments: DataFrame) -> DataFrame:
    """Find the earliest time and payment by which laundered funds could have reached each account.

    A payment is tainted if it is labelled, or if its sender received a tainted payment strictly
    earlier. ``direct`` is true if the first tainted payment received was itself labelled.
    """
    temporal_edges = (
        transfers(payments)
        .filter("txn_time IS NOT NULL")
        .selectExpr("src", "dst", "txn_time", "txn_id", "is_laundering <=> 1 AS direct")
    )
    arrival_exprs = ("dst AS account", "struct(txn_time, txn_id, direct) AS best")

    def propagate_exposure(outgoing: DataFrame) -> DataFrame:
        return outgoing.filter("txn_time > best.txn_time").selectExpr(*arrival_exprs)

    with Links(temporal_edges) as links:
        exposed = spread(
            temporal_edges.filter("direct").selectExpr(*arrival_exprs),
            links,
            propagate_exposure,
        )
    return exposed.selectExpr(
        "account AS account_number",
        "best.txn_time AS exposed_at",
        "best.txn_id AS via_txn_id",
        "best.direct",
    )
