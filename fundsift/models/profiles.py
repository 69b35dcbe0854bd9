"""Behavior profiles of sending accounts, used as input to the risk model.

A profile combines two mergeable aggregates: account totals, and behavior counts (payments per
receiving bank, currency and format). Distinct counts and the most frequent format are derived from
the behavior counts, so no set of values is ever held in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from fundsift.functions.columns import most_frequent, zero_if_null
from fundsift.functions.money import ratio, total
from fundsift.functions.payments import mismatch_flag
from fundsift.models.codes import CodeBook
from fundsift.sources.scratch import materialize

# None of these features is derived from the label.
ACCOUNT_FEATURES = (
    "total_wires",
    "total_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "std_amount",
    "unique_banks",
    "unique_currencies",
    "mismatch_rate",
    "format_code",
)
BEHAVIOR_COLUMNS = ("to_bank", "payment_currency", "payment_format")


def filter_known_senders(payments_df: DataFrame) -> DataFrame:
    """Return payments with a non-null sender, since only these belong to a profile."""
    return payments_df.filter("from_account IS NOT NULL")


def is_fraud(fraud_count: Column) -> Column:
    """Return the account label: 1 if it has sent a known laundering payment, else 0."""
    return (zero_if_null(fraud_count) > 0).cast("int").alias("is_fraud")


def get_account_labels(payments_df: DataFrame) -> DataFrame:
    """Return the ``is_fraud`` label for each sending account."""
    return (
        filter_known_senders(payments_df)
        .groupBy("from_account")
        .agg(is_fraud(F.sum("is_laundering")))
    )


def build_total_aggregates() -> list[Column]:
    """Return the aggregate expressions for account totals."""
    return [
        count("*").alias("wires"),
        count("amount_paid").alias("total_wires"),
        total("amount_paid").alias("total_amount"),
        F.max("amount_paid").alias("max_amount"),
        F.min("amount_paid").alias("min_amount"),
        stddev_samp("amount_paid").alias("std_amount"),
        F.sum(mismatch_flag()).alias("mismatches"),
        total("amount_received").alias("total_received"),
        F.sum("is_laundering").alias("fraud_count"),
    ]


def build_behavior_structs() -> list[Column]:
    """Return one struct per behavior column, holding its name (``habit``) and ``value``."""
    return [
        struct(lit(column).alias("habit"), col(column).cast("string").alias("value"))
        for column in BEHAVIOR_COLUMNS
    ]


def assemble_profiles(totals_df: DataFrame, behavior_counts_df: DataFrame) -> DataFrame:
    """Join account totals and behavior counts into profiles, without ``format_code``."""
    values_by_column = {
        column: when(col("habit") == column, col("value"))
        for column in BEHAVIOR_COLUMNS
    }
    behavior_stats_df = behavior_counts_df.groupBy("from_account").agg(
        count(values_by_column["to_bank"]).alias("unique_banks"),
        count(values_by_column["payment_currency"]).alias("unique_currencies"),
        most_frequent(values_by_column["payment_format"], "wires").alias(
            "common_format"
        ),
    )
    return totals_df.join(behavior_stats_df, "from_account").select(
        "from_account",
        "total_wires",
        zero_if_null("total_amount").alias("total_amount"),
        zero_if_null(ratio("total_amount", "total_wires")).alias("avg_amount"),
        zero_if_null("max_amount").alias("max_amount"),
        zero_if_null("min_amount").alias("min_amount"),
        zero_if_null("std_amount").alias("std_amount"),
        "unique_banks",
        "unique_currencies",
        ratio("mismatches", "wires").alias("mismatch_rate"),
        "common_format",
        zero_if_null("total_received").alias("total_received"),
        zero_if_null("fraud_count").alias("fraud_count"),
        is_fraud(col("fraud_count")),
    )


def build_profiles(payments_df: DataFrame) -> DataFrame:
    """Build one profile per ``from_account``, without ``format_code``. Null metrics become 0."""
    sent_df = filter_known_senders(payments_df)
    behavior_counts_df = (
        sent_df.select("from_account", inline(array(*build_behavior_structs())))
        .groupBy("from_account", "habit", "value")
        .agg(count("*").alias("wires"))
    )
    return assemble_profiles(
        sent_df.groupBy("from_account").agg(*build_total_aggregates()),
        behavior_counts_df,
    )


def with_format_code(profiles_df: DataFrame, codes: CodeBook) -> DataFrame:
    """Add ``format_code`` and move the account and feature columns to the front.

    Unseen formats get the next unused code.
    """
    encoded_df = codes.encode(
        profiles_df,
        "common_format",
        "format_code",
        "from_account",
        unseen_like_null=False,
    )
    leading_cols = ["from_account", *ACCOUNT_FEATURES]
    return encoded_df.select(
        *leading_cols,
        *(name for name in encoded_df.columns if name not in leading_cols)
    )


def build_encoded_profiles(payments_df: DataFrame) -> tuple[DataFrame, CodeBook]:
    """Materialize and encode the profiles, returning them with the fitted format codes."""
    profiles_df = materialize(build_profiles(payments_df))
    codes = CodeBook.learn(profiles_df, ["common_format"])
    return with_format_code(profiles_df, codes), codes
