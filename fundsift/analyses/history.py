"""Window analyses over each sender's history: ranks, running totals, spikes and next payments.

Windows are partitioned by account number, regardless of bank. To analyse only known laundering,
pass the result of :func:`get_labelled_payments` to :func:`rank_by_amount`, :func:`running_total`
or :func:`next_wire`.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fundsift.analyses.portfolio import sender_totals
from fundsift.functions.columns import descending_sort_keys
from fundsift.functions.money import (
    round_to_cents,
    percent,
    rounded_ratio,
    widen_amount,
)
from fundsift.functions.payments import SENDER, TIME_ORDER, is_labelled
from fundsift.operators.folds import previous_row, row_count, sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.pruning import bloom_prefilter
from fundsift.operators.ranking import rank_with_ties
from fundsift.sources.scratch import materialize, materialize_counted

_HISTORY_PARTITION_KEYS = ("from_account",)


@dataclass(frozen=True)
class SpikeLimits:
    """Thresholds for spike detection.

    A spike exceeds ``factor`` times the previous amount, which must itself exceed ``min_previous``.
    """

    factor: Decimal = Decimal(5)
    min_previous: Decimal = Decimal(1000)

    def is_spike(self) -> Column:
        """Return the spike predicate on the ``previous_amount`` and ``current_amount`` columns."""
        previous = col("previous_amount")
        return (previous > self.min_previous) & (
            col("current_amount") > previous * self.factor
        )


DEFAULT_SPIKE_LIMITS = SpikeLimits()


def pct_of_previous() -> Column:
    """Return ``current_amount`` as a percentage of ``previous_amount`` (exact decimal, scale 1)."""
    return percent("current_amount", "previous_amount", 1)


def get_labelled_payments(payments: DataFrame) -> DataFrame:
    """Materialize the small set of known laundering payments, so the input is scanned only once."""
    columns = ["txn_id", *SENDER, "txn_time", "amount_paid", "payment_format"]
    return materialize(payments.filter(is_labelled()).select(columns))


def rank_by_amount(payments: DataFrame) -> DataFrame:
    """Rank each account's payments by descending amount, breaking ties by lowest ``txn_id``."""
    projected = payments.select(
        "txn_id", *SENDER, "amount_paid", "payment_format", "txn_time"
    )
    sort_keys = [*descending_sort_keys("amount_paid"), "txn_id"]
    return with_window_aggregates(
        projected, _HISTORY_PARTITION_KEYS, sort_keys, rank_by_amount=row_count()
    )


def running_total(payments: DataFrame) -> DataFrame:
    """Compute each account's cumulative amount sent, including the current payment."""
    projected = payments.select("txn_id", *SENDER, "txn_time", "amount_paid")
    return with_window_aggregates(
        projected,
        _HISTORY_PARTITION_KEYS,
        TIME_ORDER,
        running_total=sum_of(widen_amount("amount_paid")),
    )


def amount_spikes(
    payments: DataFrame,
    limits: SpikeLimits = DEFAULT_SPIKE_LIMITS,
    labelled_only: bool = True,
) -> DataFrame:
    """Find payments whose amount spikes relative to the account's previous payment.

    With ``labelled_only``, only known laundering payments are returned. The previous payment can
    have any label.
    """
    histories = payments.select(*SENDER, *TIME_ORDER, "amount_paid", "is_laundering")
    num_rows = None
    if labelled_only:
        labelled_accounts = payments.filter(is_labelled()).select(
            *_HISTORY_PARTITION_KEYS
        )
        histories, num_rows = materialize_counted(
            bloom_prefilter(histories, labelled_accounts)
        )
    previous = previous_row("amount_paid")
    with_previous = with_window_aggregates(
        histories,
        _HISTORY_PARTITION_KEYS,
        TIME_ORDER,
        rough_count=num_rows,
        previous=previous,
    )
    if labelled_only:
        with_previous = with_previous.filter(is_labelled())
    return (
        with_previous.selectExpr(
            "txn_id",
            *SENDER,
            "previous.amount_paid AS previous_amount",
            "amount_paid AS current_amount",
        )
        .filter(limits.is_spike())
        .withColumn(
            "amount_increase",
            round_to_cents(col("current_amount") - col("previous_amount")),
        )
        .withColumn("pct_of_previous", pct_of_previous())
    )


def next_wire(payments: DataFrame) -> DataFrame:
    """Pair each payment with the account's next payment, unless the next amount is null."""
    previous = previous_row("txn_id", "from_bank", "txn_time", "amount_paid")
    return (
        with_window_aggregates(
            payments, _HISTORY_PARTITION_KEYS, TIME_ORDER, earlier=previous
        )
        .filter("earlier IS NOT NULL AND amount_paid IS NOT NULL")
        .selectExpr(
            "earlier.txn_id",
            "from_account",
            "earlier.from_bank",
            "earlier.txn_time",
            "earlier.amount_paid AS current_amount",
            "txn_time AS next_time",
            "amount_paid AS next_amount",
        )
        .withColumn(
            "change_in_amount",
            round_to_cents(col("next_amount") - col("current_amount")),
        )
    )


def labelled_account_stats(payments: DataFrame) -> DataFrame:
    """Aggregate all payments, regardless of label, for each sender with known laundering."""
    return (
        sender_totals(payments)
        .filter("fraud_count > 0")
        .select(
            *SENDER,
            "total_wires",
            "fraud_count",
            round_to_cents("total_amount").alias("total_amount"),
            round_to_cents(rounded_ratio("total_amount", "priced_wires", 2)).alias(
                "avg_amount"
            ),
            round_to_cents("max_wire").alias("max_wire"),
        )
    )


def account_risk_rank(payments: DataFrame) -> DataFrame:
    """Rank senders with known laundering by ``fraud_count``; ties share a rank."""
    senders = materialize(labelled_account_stats(payments))
    return rank_with_ties(senders, "fraud_count", SENDER, "risk_rank")
