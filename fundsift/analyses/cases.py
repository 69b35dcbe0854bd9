"""Enrich alerts with owners from the accounts table and find unregistered accounts.

The accounts table contains duplicates, joint accounts and nulls. It is always reduced to the join
grain first, so joins never duplicate payments. A null account or bank never matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
)

from fundsift.analyses.flows import explode_payment_sides
from fundsift.analyses.rules import (
    DEFAULT_LIMITS,
    RuleLimits,
    rule_counts,
    rule_conditions,
)
from fundsift.functions.money import widen_amount, total
from fundsift.functions.payments import SENDER, TIME_ORDER
from fundsift.operators.folds import row_count, sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import HotKeys
from fundsift.sources.scratch import materialize


def _get_account_owners(accounts: DataFrame) -> DataFrame:
    """Rename the account keys to match ``SENDER`` and drop rows with a null key or owner id."""
    renamed = accounts.withColumnsRenamed(
        {"account_number": "from_account", "bank_id": "from_bank"}
    )
    return renamed.dropna(subset=[*SENDER, "owner_id"])


def alert_feed(
    payments: DataFrame, accounts: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return flags and owners for senders that trigger a rule or have known laundering payments."""
    conditions = rule_conditions(limits)
    flags = {
        "structuring": conditions["structuring"],
        "velocity": conditions["velocity"],
        "layering": conditions["currency_mismatch"],
        "confirmed": col("confirmed"),
    }
    alerts = (
        rule_counts(payments, limits)
        .withColumns(flags)
        .withColumn("alert_count", sum(col(flag).cast("int") for flag in flags))
        .filter("alert_count > 0")
    )
    owners = (
        _get_account_owners(accounts)
        .groupBy(*SENDER)
        .agg(sort_array(collect_set("owner_id")).alias("owner_ids"))
    )
    return alerts.join(owners, list(SENDER), "left").select(
        *SENDER,
        *flags,
        "alert_count",
        "total_wires",
        "total_amount",
        coalesce("owner_ids", array()).alias("owner_ids"),
    )


def structuring_evidence(
    payments: DataFrame, accounts: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each structuring alert's payments, numbered by time, with case totals and the owner.

    For joint accounts, the owner with the lowest id is used, with whichever of their recorded
    names sorts first.
    """
    detail_columns = ["txn_time", "to_account", "amount_paid", "payment_currency"]
    in_band = materialize(
        payments.filter(limits.in_band()).select("txn_id", *SENDER, *detail_columns)
    )
    case_payments = with_window_aggregates(
        in_band,
        SENDER,
        TIME_ORDER,
        item_no=row_count(),
        case_wires=row_count().of_group(),
        case_total=sum_of(widen_amount("amount_paid")).of_group(),
    ).filter(limits.is_structuring("case_wires"))
    owner_struct = struct(
        "owner_id", isnull("owner_name").alias("unnamed"), "owner_name"
    )
    owners = (
        _get_account_owners(accounts)
        .groupBy(*SENDER)
        .agg(F.min(owner_struct).alias("owner"))
    )
    enriched = HotKeys.find(in_band, SENDER).join(
        case_payments, owners, spread_by=["txn_id"]
    )
    return enriched.select(
        "txn_id",
        *SENDER,
        "item_no",
        *detail_columns,
        "case_wires",
        "case_total",
        "owner.owner_id",
        "owner.owner_name",
    )


def owner_structuring(
    payments: DataFrame, accounts: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find owners whose just-under-threshold payments trigger an alert across multiple accounts.

    A joint account's payments count for each of its owners.
    """
    by_sender = (
        payments.filter(limits.in_band())
        .groupBy(*SENDER)
        .agg(count("*").alias("wires"), total("amount_paid").alias("amount"))
    )
    owner_accounts = _get_account_owners(accounts).select("owner_id", *SENDER)
    return (
        HotKeys.find(owner_accounts, SENDER)
        .join(owner_accounts.distinct(), by_sender, spread_by=["owner_id"], how="inner")
        .groupBy("owner_id")
        .agg(
            F.sum("wires").alias("wire_count"),
            F.sum("amount").alias("total_sent"),
            count("*").alias("accounts_used"),
            (~limits.is_structuring(F.max("wires"))).alias("missed_by_account_rule"),
        )
        .filter(limits.is_structuring("wire_count") & (col("accounts_used") > 1))
    )


def unknown_accounts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find sending or receiving (account, bank) pairs that are missing from ``accounts``.

    ``number_known`` is true if the number is registered elsewhere, which suggests a wrong bank id.
    """
    account_keys = ["account_number", "bank_id"]
    active_accounts = (
        explode_payment_sides(payments)
        .dropna(subset=account_keys)
        .groupBy(*account_keys)
        .agg(
            count_if("outgoing").alias("sent"),
            count_if(~col("outgoing")).alias("received"),
            F.min("txn_time").alias("first_seen"),
        )
    )
    known_numbers = (
        accounts.select("account_number")
        .distinct()
        .withColumn("number_known", lit(True))
    )
    return (
        active_accounts.join(
            accounts.select(*account_keys).distinct(), account_keys, "left_anti"
        )
        .join(known_numbers, "account_number", "left")
        .fillna({"number_known": False})
    )
