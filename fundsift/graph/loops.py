"""Detect round trips: cycles of length two or three in the payment graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, flatten, inline, lit, pmod, struct

from fundsift.graph.traversal import transfers, with_end_values
from fundsift.operators.skew import HotKeys
from fundsift.operators.stacking import union_by_name
from fundsift.session import get_shuffle_partitions
from fundsift.sources.scratch import materialize, materialize_counted

# Each task holds the adjacency lists for about this many account pairs in memory.
_PAIRS_PER_TASK = 1_000_000


def _orient_edges_by_degree(payments: DataFrame) -> DataFrame:
    """Return one row per pair of transacting accounts, with the lower-degree one as ``minor``.

    ``pays`` flags an edge from ``minor`` to ``major``, and ``is_paid`` flags the reverse edge.
    """
    pairs = materialize(
        transfers(payments)
        .selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "src < dst AS forward",
        )
        .groupBy("src", "dst")
        .agg(
            expr("bool_or(forward) AS forward"),
            expr("bool_or(NOT forward) AS backward"),
        )
    )
    degrees = (
        pairs.selectExpr("explode(array(src, dst)) AS account")
        .groupBy("account")
        .count()
    )
    oriented_sql = """if(src_count <= dst_count,
        struct(src AS minor, dst AS major, forward AS pays, backward AS is_paid),
        struct(dst AS minor, src AS major, backward AS pays, forward AS is_paid)) AS pair"""
    return with_end_values(pairs, degrees).selectExpr(oriented_sql).select("pair.*")


def _find_three_cycles(pairs: DataFrame, pair_count: int) -> DataFrame:
    """List in ``thirds`` the accounts that complete a 3-cycle with each pair, once per direction.

    Each cycle is found at its lowest-degree account by intersecting two adjacency lists of
    higher-degree neighbours. For m pairs, no list exceeds sqrt(2m) entries, and hubs have the
    shortest. An account's lists are shuffled once to each partition that holds one of its
    neighbours, and are only combined with its pairs there, as rows stream through the join.
    """
    hot_keys = HotKeys.find(pairs, ["major"], pair_count)
    num_partitions = max(
        get_shuffle_partitions(pairs.sparkSession), pair_count // _PAIRS_PER_TASK
    )
    partition_id = pmod(F.hash(*hot_keys.join_keys), lit(num_partitions)).alias("task")

    def filter_neighbours(direction_flag: str) -> Column:
        return F.filter(flatten("bundles.pairs"), lambda pair: pair[direction_flag])[
            "major"
        ]

    adjacency = materialize(
        hot_keys.scatter(pairs.repartition("minor"), ["minor"])
        .groupBy("minor", partition_id)
        .agg(
            collect_list(struct(*hot_keys.join_keys, "pays", "is_paid")).alias("pairs")
        )
        .groupBy("minor")
        .agg(collect_list(struct("task", "pairs")).alias("bundles"))
        .withColumns(
            {
                "payees": filter_neighbours("pays"),
                "payers": filter_neighbours("is_paid"),
            }
        )
    )
    probe_side = (
        adjacency.filter("size(payees) > 0 AND size(payers) > 0")
        .select("minor", "payees", "payers", inline("bundles"))
        .repartitionById(num_partitions, "task")
        .select("*", inline("pairs"))
    )
    major_adjacency = adjacency.selectExpr(
        "minor AS major", "payees AS its_payees", "payers AS its_payers"
    )
    build_side = (
        hot_keys.replicate(major_adjacency)
        .select("*", partition_id)
        .repartitionById(num_partitions, "task")
    )
    forward_sql = "if(pays, array_intersect(payers, its_payees), array())"
    backward_sql = "if(is_paid, array_intersect(payees, its_payers), array())"
    return probe_side.join(
        build_side.hint("shuffle_hash"), ["task", *hot_keys.join_keys]
    ).selectExpr("minor", "major", f"{forward_sql} || {backward_sql} AS thirds")


def round_trip_accounts(payments: DataFrame) -> DataFrame:
    """Return accounts on a cycle of two or three payments, with cycle counts for each length."""
    pairs, pair_count = materialize_counted(_orient_edges_by_degree(payments))
    endpoints_sql = "explode(array(minor, major)) AS account_number"
    two_cycles = pairs.filter("pays AND is_paid").selectExpr(
        endpoints_sql, "1 AS of_two", "0 AS of_three"
    )
    # Emit one row per endpoint with the pair's total cycle count; only third accounts need a row per cycle.
    three_cycles = (
        _find_three_cycles(pairs, pair_count)
        .selectExpr(
            "size(thirds) AS loops", "posexplode(array(minor, major) || thirds)"
        )
        .selectExpr(
            "col AS account_number", "0 AS of_two", "if(pos < 2, loops, 1) AS of_three"
        )
    )
    return (
        union_by_name([two_cycles, three_cycles.filter("of_three > 0")])
        .groupBy("account_number")
        .agg(
            F.sum("of_two").alias("two_step_loops"),
            F.sum("of_three").alias("three_step_loops"),
        )
    )
