"""Streaming alerts raised on payment arrival. Payments must arrive in ``txn_id`` order.

Order within a micro-batch does not matter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, dense_rank, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from fundsift.analyses.history import DEFAULT_SPIKE_LIMITS, SpikeLimits, pct_of_previous
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.money import total
from fundsift.functions.payments import SENDER
from fundsift.operators.folds import previous_row
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.ranking import deduplicate_keep_last
from fundsift.sources.scratch import materialize
from fundsift.sources.warehouse import KeyedTable, Table, Warehouse
from fundsift.streaming.runtime import build_foreach_batch_writer, start


def _union_with_state(batch_df: DataFrame, state_table: KeyedTable) -> DataFrame:
    """Union a micro-batch's payments (flagged ``is_new``) with their accounts' stored state."""
    payments = batch_df.withColumn("is_new", lit(True))
    if not state_table.exists():
        return payments
    state_df = materialize(
        state_table.read(matching=batch_df.select(*state_table.keys))
    )
    return payments.unionByName(state_df.withColumn("is_new", lit(False)))


def structuring_alerts(warehouse: Warehouse) -> Table:
    """Return the table with one alert per sender that has ever triggered the structuring rule."""
    return warehouse.table("structuring_alerts")


def start_structuring_alerts(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Alert once per sender, on the just-under-threshold payment that completes the pattern.

    Only a sender's first ``limits.min_band_wires`` such payments are kept in state. Spark drops
    the rest map-side, before the shuffle.
    """
    state_table = warehouse.lookup_table("structuring_first_payments", SENDER)
    # A replayed micro-batch's payments may already be in state; duplicates share a dense rank.
    arrival_no = dense_rank().over(Window.partitionBy(*SENDER).orderBy("txn_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranked = _union_with_state(batch_df, state_table).withColumn(
            "arrival_no", arrival_no
        )
        first_payments = materialize(
            ranked.filter(col("arrival_no") <= limits.min_band_wires)
        )
        alerts = (
            first_payments.groupBy(*SENDER)
            .agg(
                F.max("txn_id").alias("alert_txn_id"),
                max_by("txn_time", "txn_id").alias("alert_time"),
                F.min("txn_id").alias("first_txn_id"),
                total("amount_paid").alias("total_sent"),
                (limits.is_structuring(count("*")) & bool_or("is_new")).alias(
                    "just_met"
                ),
            )
            .filter("just_met")
            .drop("just_met")
        )
        structuring_alerts(warehouse).append_once(alerts, batch_id)
        state_table.upsert(first_payments.select(batch_df.columns).distinct())

    in_band_df = payments.filter(limits.in_band()).select(
        *SENDER, "txn_id", "txn_time", "amount_paid"
    )
    return start(
        build_foreach_batch_writer(in_band_df, process_batch),
        warehouse,
        "structuring_alerts",
        every,
    )


def amount_spikes(warehouse: Warehouse) -> Table:
    """Return the table of payments far larger than the previous arrival from the same account."""
    return warehouse.table("amount_spikes")


def start_amount_spikes(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: SpikeLimits = DEFAULT_SPIKE_LIMITS,
) -> StreamingQuery:
    """Flag amount spikes on arrival, keeping only each account's latest payment in state.

    Per-key stateful operators would send all of a high-volume account's new payments to one task.
    An ordered scan of the micro-batch avoids this skew by distributing them across tasks.
    """
    state_table = warehouse.lookup_table(
        "last_payments", ["from_account"], precedence="txn_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = previous_row("txn_id", "amount_paid")
        spikes = (
            with_window_aggregates(
                _union_with_state(batch_df, state_table),
                state_table.keys,
                ["txn_id"],
                previous=previous,
            )
            .filter("is_new")
            .selectExpr(
                "txn_id",
                "from_account",
                "previous.txn_id AS previous_txn_id",
                "previous.amount_paid AS previous_amount",
                "amount_paid AS current_amount",
            )
            .filter(limits.is_spike())
            .withColumn("pct_of_previous", pct_of_previous().cast("double"))
        )
        # Write spikes first: a retry could not recompute them once the state has been updated.
        amount_spikes(warehouse).append_once(spikes, batch_id)
        state_table.upsert(
            deduplicate_keep_last(batch_df, state_table.keys, ["txn_id"])
        )

    amounts = payments.select("from_account", "txn_id", "amount_paid")
    return start(
        build_foreach_batch_writer(amounts, process_batch),
        warehouse,
        "amount_spikes",
        every,
    )
