"""Score proximity to known launderers using personalized PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fundsift.functions.columns import zero_if_null
from fundsift.graph.traversal import Links, payment_edges
from fundsift.operators.skew import join_lookup
from fundsift.sources.scratch import IterationState, materialize

_STEPS_PER_CHECKPOINT = 5

# Restart mass is collected in a virtual pool node, which distributes it on behalf of the source
# accounts. Each iteration is then a single join and sum, with no total to collect on the driver.
# Account node IDs are prefixed so that they cannot collide with the pool's ID.
_POOL = "pool"


def _node_id_sql(account_col: str) -> str:
    return f"concat('#', {account_col})"


def _build_transitions(
    edges: DataFrame, accounts: DataFrame, source_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of score that ``src`` sends to ``dst`` per step."""
    senders = accounts.withColumnRenamed("account_number", "src")
    edge_transitions = join_lookup(
        edges, senders, ["src"], spread_by=["dst"]
    ).selectExpr(
        f"{_node_id_sql('src')} AS src",
        f"{_node_id_sql('dst')} AS dst",
        f"{damping}D * wires / wires_sent AS share",
        "is_source",
    )
    restart_transitions = accounts.selectExpr(
        f"{_node_id_sql('account_number')} AS src",
        f"'{_POOL}' AS dst",
        f"if(wires_sent > 0, 1 - {damping}D, 1) AS share",
        "is_source",
    )
    account_transitions = edge_transitions.unionByName(restart_transitions)
    pool_transitions = (
        account_transitions.filter("is_source")
        .groupBy("dst")
        .agg(lit(_POOL).alias("src"), (F.sum("share") / source_count).alias("share"))
    )
    return account_transitions.drop("is_source").unionByName(pool_transitions)


def _propagate_scores(transitions: DataFrame, steps: int) -> DataFrame:
    """Compute node scores by power iteration, starting with all score in the pool node."""
    checkpoints = IterationState()
    scores = transitions.sparkSession.sql(f"SELECT '{_POOL}' AS account, 1D AS held")
    with Links(materialize(transitions)) as links:
        for step in range(1, steps + 1):
            contributions = links.follow(scores).selectExpr(
                "dst AS account", "held * share AS held"
            )
            scores = contributions.groupBy("account").agg(expr("sum(held) AS held"))
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = checkpoints.advance(scores)
    return scores


def risk_propagation(
    payments: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's risk score, using senders of known laundering payments as sources.

    In each step, an account distributes a ``damping`` fraction of its score to its payees, weighted
    by payment count. The remainder, and the full score of accounts with no outgoing payments, is
    split evenly among the sources. Scores sum to 1, or are all 0 if there are no sources.
    """
    edges = materialize(payment_edges(payments))
    accounts = materialize(
        edges.selectExpr(
            "stack(2, src, wires, fraud_wires, dst, 0L, 0L) AS (account_number, wires, fraud_wires)"
        )
        .groupBy("account_number")
        .agg(
            expr("sum(fraud_wires) > 0 AS is_source"), expr("sum(wires) AS wires_sent")
        )
    )
    source_count = accounts.filter("is_source").count()
    if source_count == 0:
        return accounts.select("account_number", "is_source", lit(0.0).alias("score"))

    node_scores = _propagate_scores(
        _build_transitions(edges, accounts, source_count, damping), steps
    )
    pool_score = node_scores.filter(col("account") == _POOL).first().held
    score = zero_if_null("held") + when(
        col("is_source"), pool_score / source_count
    ).otherwise(0.0)
    return (
        accounts.withColumn("account", expr(_node_id_sql("account_number")))
        .join(node_scores, "account", "left")
        .select("account_number", "is_source", score.alias("score"))
    )
