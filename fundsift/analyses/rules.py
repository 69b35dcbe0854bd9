"""The three detection rules: structuring, high velocity and currency layering."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from fundsift.functions.columns import ColumnOrName, as_column, zero_if_null
from fundsift.functions.money import ratio, total
from fundsift.functions.payments import CURRENCY_PAIR, SENDER, is_conversion


@dataclass(frozen=True)
class RuleLimits:
    """Alert thresholds, accepted by every job that applies a detection rule."""

    # Inclusive bounds of the structuring band, just under the 10,000 reporting threshold.
    band_low: Decimal = Decimal(9000)
    band_high: Decimal = Decimal(9999)
    min_band_wires: int = 3
    max_normal_wires: int = 50
    max_normal_conversions: int = 5

    def in_band(self) -> Column:
        """Check whether the amount paid is in the structuring band, regardless of currency."""
        return col("amount_paid").between(self.band_low, self.band_high)

    def is_structuring(self, band_wire_count: ColumnOrName) -> Column:
        """Check whether the in-band payment count reaches the structuring threshold."""
        return as_column(band_wire_count) >= self.min_band_wires

    def is_high_velocity(self, wire_count: ColumnOrName) -> Column:
        """Check whether the payment count exceeds the velocity threshold."""
        return as_column(wire_count) > self.max_normal_wires

    def is_layering(self, conversion_count: ColumnOrName) -> Column:
        """Check whether a currency pair's conversion count exceeds the layering threshold."""
        return as_column(conversion_count) > self.max_normal_conversions


DEFAULT_LIMITS = RuleLimits()


def structuring(payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS) -> DataFrame:
    """Find senders that split funds into several payments just under the reporting threshold."""
    return (
        payments.filter(limits.in_band())
        .groupBy(*SENDER)
        .agg(
            count("*").alias("wire_count"),
            total("amount_paid").alias("total_sent"),
            ratio(total("amount_paid"), count("*")).alias("avg_amount"),
            F.min("amount_paid").alias("min_amount"),
            F.max("amount_paid").alias("max_amount"),
        )
        .filter(limits.is_structuring("wire_count"))
    )


def high_velocity(
    payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find senders whose all-time payment count exceeds the velocity threshold."""
    return (
        payments.groupBy(*SENDER)
        .agg(
            count("*").alias("total_wires"),
            total("amount_paid").alias("total_amount"),
            F.min("txn_time").alias("first_wire"),
            F.max("txn_time").alias("last_wire"),
        )
        .filter(limits.is_high_velocity("total_wires"))
    )


def currency_mismatch(
    payments: DataFrame,
    limits: RuleLimits = DEFAULT_LIMITS,
    sender: Sequence[str] = SENDER,
) -> DataFrame:
    """Find senders that repeatedly convert the same currency pair in the same direction.

    ``to_bank`` is a representative value: the minimum receiving bank in the group.
    """
    return (
        payments.filter(is_conversion())
        .groupBy(*sender, *CURRENCY_PAIR)
        .agg(
            F.min("to_bank").alias("to_bank"),
            count("*").alias("mismatch_count"),
            total("amount_paid").alias("total_amount"),
        )
        .filter(limits.is_layering("mismatch_count"))
    )


def conversion_pair_key() -> Column:
    """Return a grouping key: the currency pair for conversions, null for all other payments."""
    return when(is_conversion(), struct(*CURRENCY_PAIR)).alias("pair")


def rule_counts(payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate the inputs of all three rules in a single scan, with one row per sender.

    ``conversions`` is the count for the sender's most frequent currency pair, and ``confirmed``
    indicates whether the sender has any payment labelled as laundering.
    """
    pair_totals = payments.groupBy(*SENDER, conversion_pair_key()).agg(
        count("*").alias("wires"),
        count_if(limits.in_band()).alias("band_wires"),
        total("amount_paid").alias("amount"),
        F.sum("is_laundering").alias("fraud_count"),
    )
    return pair_totals.groupBy(*SENDER).agg(
        F.sum("wires").alias("total_wires"),
        F.sum("band_wires").alias("band_wires"),
        zero_if_null(F.max(when(isnotnull("pair"), col("wires")))).alias("conversions"),
        F.sum("amount").alias("total_amount"),
        (zero_if_null(F.sum("fraud_count")) > 0).alias("confirmed"),
    )


def rule_conditions(limits: RuleLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Map each rule name to its alert condition on the output of :func:`rule_counts`."""
    return {
        "structuring": limits.is_structuring("band_wires"),
        "velocity": limits.is_high_velocity("total_wires"),
        "currency_mismatch": limits.is_layering("conversions"),
    }
