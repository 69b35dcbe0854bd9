"""Time-based payment pattern detection. Payments with a null timestamp are ignored."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, negative, struct, when

from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.columns import descending_sort_keys, zero_if_null
from fundsift.functions.money import ratio, widen_amount, total
from fundsift.functions.payments import SENDER, TIME_ORDER, is_labelled, is_transfer
from fundsift.functions.times import DAY, interval
from fundsift.operators.folds import Fold, max_of, min_of, row_count, sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.pruning import bloom_prefilter
from fundsift.operators.time_joins import (
    join_as_of,
    aggregate_leading_window,
    aggregate_trailing_window,
    with_time_shifted_copies,
)
from fundsift.sources.scratch import materialize, materialize_counted


def _drop_null_timestamps(payments: DataFrame) -> DataFrame:
    return payments.filter(isnotnull("txn_time"))


def structuring_within(
    payments: DataFrame, span: timedelta = DAY, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find in-band payments whose trailing ``span`` window reaches the structuring threshold."""
    columns = ["txn_id", *SENDER, "txn_time", "amount_paid"]
    in_band = materialize(
        _drop_null_timestamps(payments).filter(limits.in_band()).select(columns)
    )
    return aggregate_trailing_window(
        in_band.drop("amount_paid"),
        in_band,
        SENDER,
        span,
        includes="end",
        wire_count=row_count(),
        total_sent=sum_of(widen_amount("amount_paid")),
        first_wire=min_of("txn_time"),
    ).filter(limits.is_structuring("wire_count"))


def velocity_peak(
    payments: DataFrame, span: timedelta = DAY, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the earliest peak of each sender that exceeds the velocity threshold within ``span``.

    A payment enters the sliding window at its timestamp and exits ``span`` later, so window totals
    are running sums of those deltas. At equal timestamps, exits sort before entries. Only senders
    whose all-time count exceeds the threshold are sorted, pre-aggregated to one row per timestamp.
    """
    timestamped = _drop_null_timestamps(payments)
    candidate_senders = (
        timestamped.groupBy(*SENDER)
        .count()
        .filter(limits.is_high_velocity("count"))
        .drop("count")
    )
    timestamp_totals, num_rows = materialize_counted(
        bloom_prefilter(timestamped, candidate_senders)
        .groupBy(*SENDER, "txn_time")
        .agg(
            count("*").alias("wires"),
            count("amount_paid").alias("priced"),
            total("amount_paid").alias("paid"),
        )
    )
    window_events, is_exit = with_time_shifted_copies(timestamp_totals, span)

    def sliding_sum(col_name: str) -> Fold:
        return sum_of(when(is_exit, -col(col_name)).otherwise(col(col_name)))

    window_totals = with_window_aggregates(
        window_events,
        SENDER,
        ["txn_time", ~is_exit],
        rough_count=2 * num_rows,
        peak_wires=sliding_sum("wires"),
        priced_wires=sliding_sum("priced"),
        amount=sliding_sum("paid"),
        total_wires=sum_of(when(~is_exit, col("wires"))).of_group(),
    )
    peak_sort_key = struct(
        negative("peak_wires"),
        col("txn_time").alias("peak_end"),
        "peak_wires",
        when(col("priced_wires") > 0, col("amount")).alias("peak_amount"),
    )
    return (
        window_totals.filter(limits.is_high_velocity("peak_wires"))
        .groupBy(*SENDER, "total_wires")
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(
            *SENDER,
            "peak.peak_end",
            "peak.peak_wires",
            "peak.peak_amount",
            "total_wires",
        )
    )


def payment_history_context(
    payments: DataFrame, span: timedelta = 7 * DAY
) -> DataFrame:
    """Compare each payment with its account's strictly earlier payments within ``span``."""
    valid_payments = _drop_null_timestamps(payments).filter(isnotnull("from_account"))
    history = aggregate_trailing_window(
        valid_payments.select("from_account", "amount_paid", *TIME_ORDER),
        valid_payments,
        ["from_account"],
        span,
        includes="start",
        wires=row_count(),
        priced_wires=sum_of(isnotnull("amount_paid").cast("int")),
        prior_total=sum_of(widen_amount("amount_paid")),
        prior_max=max_of("amount_paid"),
        previous_time=max_of("txn_time"),
    )
    prior_avg = ratio("prior_total", "priced_wires")
    return history.select(
        "txn_id",
        "from_account",
        "amount_paid",
        zero_if_null("wires").alias("prior_wires"),
        prior_avg.alias("prior_avg"),
        "prior_max",
        "previous_time",
        when(col("prior_total") > 0, ratio("amount_paid", prior_avg)).alias(
            "times_usual"
        ),
    )


def dormant_reactivations(
    payments: DataFrame,
    min_dormancy: timedelta = 14 * DAY,
    min_amount: Decimal = Decimal(10_000),
) -> DataFrame:
    """Find payments above an account's prior maximum after it sent nothing for ``min_dormancy``.

    Purchased and hijacked accounts tend to stay dormant until needed. If several payments share
    the reactivation minute, only the largest counts, and its history includes only strictly
    earlier payments.
    """
    histories = with_window_aggregates(
        _drop_null_timestamps(payments).filter(isnotnull("from_account")),
        ["from_account"],
        ["txn_time", *descending_sort_keys("amount_paid"), "txn_id"],
        silent_since=max_of("txn_time").before(),
        earlier_wires=row_count().before(),
        earlier_max=max_of("amount_paid").before(),
    )
    amount_paid = col("amount_paid")
    return (
        histories.filter(
            col("txn_time") >= col("silent_since") + interval(min_dormancy)
        )
        .filter(
            (amount_paid >= min_amount) & (amount_paid > zero_if_null("earlier_max"))
        )
        .select(
            "txn_id",
            *SENDER,
            "txn_time",
            "amount_paid",
            "silent_since",
            "earlier_wires",
            "earlier_max",
        )
    )


def dispersal_after_fraud(payments: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Aggregate the receiver's onward payments within ``span`` of each known laundering payment."""
    timestamped = _drop_null_timestamps(payments)
    fraud_receipts = timestamped.filter(
        is_labelled() & isnotnull("to_account")
    ).selectExpr("txn_id", "to_account AS account", "txn_time", "amount_received")
    is_outgoing = "from_account IS NOT NULL AND NOT from_account <=> to_account"
    onward_totals = aggregate_leading_window(
        materialize(fraud_receipts),
        timestamped.filter(is_outgoing).withColumnRenamed("from_account", "account"),
        ["account"],
        span,
        onward_wires=row_count(),
        onward_amount=sum_of(widen_amount("amount_paid")),
        first_onward=min_of("txn_time"),
    )
    return onward_totals.withColumnRenamed("account", "to_account").fillna(
        {"onward_wires": 0}
    )


def pass_through_payments(
    payments: DataFrame, span: timedelta = DAY, min_share: Decimal = Decimal("0.9")
) -> DataFrame:
    """Find payments forwarding nearly all of the account's latest receipt in the same currency."""
    transfers = _drop_null_timestamps(payments).filter(is_transfer())
    sent = transfers.select(
        "from_account", "to_account", "amount_paid", "payment_currency", *TIME_ORDER
    )
    received = transfers.selectExpr(
        "to_account AS from_account",
        "from_account AS account",
        "amount_received AS amount",
        "receiving_currency AS currency",
        *TIME_ORDER,
    )
    amount_paid = col("amount_paid")
    source_amount = col("source.amount")
    return (
        join_as_of(sent, received, ["from_account"], "source")
        .filter(col("txn_time") <= col("source.txn_time") + interval(span))
        .filter("payment_currency = source.currency")
        .filter(
            (amount_paid > 0)
            & amount_paid.between(source_amount * min_share, source_amount)
        )
        .selectExpr(
            "txn_id",
            "from_account",
            "to_account",
            "amount_paid",
            "source.txn_id AS source_txn_id",
            "source.account AS source_account",
            "source.amount AS source_amount",
        )
    )
