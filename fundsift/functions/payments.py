"""Shared keys, predicates and derived columns for the payments table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, when

# Rules key senders by account number and bank. Histories, profiles and graphs ignore the bank.
SENDER = ("from_account", "from_bank")
CURRENCY_PAIR = ("payment_currency", "receiving_currency")
# Timestamps have minute precision and often tie; arrival order breaks ties. Nulls sort first.
TIME_ORDER = ("txn_time", "txn_id")


def is_labelled() -> Column:
    """Check whether the payment is labelled as confirmed laundering."""
    return col("is_laundering") == 1


def is_transfer() -> Column:
    """Check whether the payment is between two distinct, non-null account numbers."""
    return col("from_account") != col("to_account")


def is_conversion() -> Column:
    """Check whether the currencies differ; null if either is null, so rules exclude the payment."""
    return col("payment_currency") != col("receiving_currency")


def mismatch_flag() -> Column:
    """Return the mismatch model feature: 0 if both currencies are non-null and equal, else 1."""
    return coalesce(is_conversion(), lit(True)).cast("int")


def txn_date() -> Column:
    """Return the calendar date of the payment."""
    return col("txn_time").cast("date").alias("txn_date")


def wire_id() -> Column:
    """Derive the payment's wire message ID from ``txn_id``."""
    sequence_number = col("txn_id") + 1
    # format_string is slow, and only numbers below 100,000 need zero-padding.
    unpadded = concat(lit("WT-"), sequence_number.cast("string"))
    padded = format_string("WT-%06d", sequence_number)
    return when(sequence_number >= 100_000, unpadded).otherwise(padded).alias("wire_id")
