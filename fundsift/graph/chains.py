"""Detect layering: chains of consecutive currency conversions between accounts.

A chain between high-volume accounts can have a hop for every minute of the month, so extending
chains one hop per iteration does not scale. Instead, each conversion selects one predecessor, all
resulting chain lengths are computed at once, and selection repeats until no chain improves. This is
Howard's policy iteration, which converges in a few passes regardless of chain length.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from fundsift.functions.payments import CURRENCY_PAIR, TIME_ORDER, is_conversion
from fundsift.functions.times import DAY
from fundsift.graph.traversal import climb_to_roots, transfers
from fundsift.operators.folds import max_of
from fundsift.operators.time_joins import aggregate_trailing_window
from fundsift.sources.scratch import IterationState

# Prefer the longest chain, then the lowest first_txn_id. As a heuristic, ties go to the latest conversion.
_PREDECESSOR_SORT_KEY = (
    "struct(chain_length, ~first_txn_id, txn_time, txn_id, first_txn_id)"
)
_IMPROVES_CHAIN = """pick.chain_length + 1 > chain_length
    OR pick.chain_length + 1 = chain_length AND pick.first_txn_id < first_txn_id"""


def _pick_predecessors(chains: DataFrame, span: timedelta) -> DataFrame:
    """Return the conversions that have a predecessor, with the best one so far in ``pick``."""
    chain_cols = ["chain_length", "first_txn_id", *TIME_ORDER]
    outgoing = chains.selectExpr(
        "src AS account", "payment_currency AS currency", *chain_cols
    )
    incoming = chains.selectExpr(
        "dst AS account", "receiving_currency AS currency", *chain_cols
    )
    best = max_of(expr(_PREDECESSOR_SORT_KEY))
    predecessors = aggregate_trailing_window(
        outgoing, incoming, ["account", "currency"], span, "start", pick=best
    )
    return predecessors.filter("pick IS NOT NULL").select(
        "txn_id", "chain_length", "first_txn_id", "pick"
    )


def _resolve_chains(conversions: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Follow predecessors to compute each conversion's ``chain_length`` and ``first_txn_id``."""
    paths = climb_to_roots(
        predecessors.selectExpr("txn_id AS node", "pick.txn_id AS parent")
    )
    return conversions.join(
        paths.withColumnRenamed("node", "txn_id"), "txn_id", "left"
    ).selectExpr(
        *conversions.columns,
        "coalesce(depth, 0) + 1 AS chain_length",
        "coalesce(root, txn_id) AS first_txn_id",
    )


def layering_chains(
    payments: DataFrame, span: timedelta = DAY, min_length: int = 3
) -> DataFrame:
    """Return the longest chain ending at each conversion, if it is at least ``min_length`` long.

    A conversion follows another if its source account and payment currency match the other's
    destination account and receiving currency, and it occurs strictly later and within ``span``.
    ``first_txn_id`` is the lowest starting ID among the longest chains. Chains are never
    enumerated, so the cost does not depend on how many there are.
    """
    columns = ["src", "dst", *CURRENCY_PAIR, *TIME_ORDER]
    chain_state = IterationState()
    predecessor_state = IterationState()
    chains = chain_state.advance(
        transfers(payments)
        .filter(is_conversion() & isnotnull("txn_time"))
        .selectExpr(*columns, "1 AS chain_length", "bigint(NULL) AS first_txn_id")
    )
    predecessors = predecessor_state.advance(_pick_predecessors(chains, span))
    while not predecessors.filter(_IMPROVES_CHAIN).isEmpty():
        chains = chain_state.advance(
            _resolve_chains(chains.select(columns), predecessors)
        )
        predecessors = predecessor_state.advance(_pick_predecessors(chains, span))
    return chains.filter(col("chain_length") >= min_length).selectExpr(
        "txn_id",
        "dst AS to_account",
        "receiving_currency",
        "chain_length",
        "coalesce(first_txn_id, txn_id) AS first_txn_id",
    )
