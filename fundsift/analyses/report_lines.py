"""Risk report metrics, with one row per rendered line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, inline, lit, struct

from fundsift.analyses import portfolio, rules
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.columns import descending_sort_keys
from fundsift.functions.money import round_to_cents, percent
from fundsift.functions.payments import CURRENCY_PAIR, SENDER
from fundsift.functions.wording import (
    render_bar,
    format_thousands,
    pad_right,
    plain,
    strip_trailing_zeros,
)
from fundsift.operators.ranking import rank_rows
from fundsift.operators.stacking import union_with_source
from fundsift.sources.scratch import materialize

# Report line templates. Readers and downstream scripts depend on the exact text.
_SENDER_ALERT_TEMPLATE = "  [ALERT] Account %s | Bank %s | %s wires | $%s"
_CONVERSION_ALERT_TEMPLATE = "  [ALERT] Account %s | %s -> %s | %s times | $%s"
_RISKY_ACCOUNT_TEMPLATE = (
    "  #%s Account %s | Bank %s | Fraud: %s | Total: $%s | Risk: %s%%"
)
_FORMAT_RISK_TEMPLATE = "  %s | %s | %s%% fraud | %s total"
# Overview lines in display order, as (metric column, template, decimal places).
_OVERVIEW_METRICS = (
    ("total_transactions", "  Payments reviewed: %s", 0),
    ("confirmed_fraud", "  Known laundering cases: %s", 0),
    ("total_volume", "  Money sent in all: $%s", 2),
    ("avg_transaction", "  Mean payment: $%s", 2),
    ("unique_accounts", "  Sending accounts: %s", 0),
    ("unique_banks", "  Sending banks: %s", 0),
    ("fraud_rate_pct", "  Share known to be laundering: %s%%", 3),
)

_FIGURE_TYPE = "decimal(38,3)"


def _with_metrics(df: DataFrame, count_col: str, metric: Column) -> DataFrame:
    return df.withColumns(
        {"wires": col(count_col), "figure": metric.cast(_FIGURE_TYPE)}
    )


def _render_lines(
    df: DataFrame, output_cols: tuple[str, ...], template: str, *format_args: Column
) -> DataFrame:
    line_text = format_string(template, *format_args).alias("line_text")
    return df.select("position", *output_cols, "wires", "figure", line_text)


def _build_overview_lines(totals: DataFrame) -> DataFrame:
    line_structs = (
        struct(
            lit(position).alias("position"),
            col(name).cast(_FIGURE_TYPE).alias("figure"),
            format_string(template, format_thousands(name, places)).alias("line_text"),
        )
        for position, (name, template, places) in enumerate(_OVERVIEW_METRICS, start=1)
    )
    return portfolio.summarize_sender_totals(totals).select(
        inline(array(*line_structs))
    )


def _build_sender_alert_lines(
    alerts: DataFrame, formatted_count: Column, top: int | None
) -> DataFrame:
    ranked = rank_rows(alerts, [*descending_sort_keys("wires"), *SENDER], top)
    format_args = *map(plain, SENDER), formatted_count, format_thousands("figure", 2)
    return _render_lines(ranked, SENDER, _SENDER_ALERT_TEMPLATE, *format_args)


def _build_conversion_lines(
    payments: DataFrame, limits: RuleLimits, top: int | None
) -> DataFrame:
    """Build conversion alert lines, aggregating each account across banks (unlike the rule run)."""
    keys = ("from_account", *CURRENCY_PAIR)
    mismatches = rules.currency_mismatch(payments, limits, sender=["from_account"])
    alerts = _with_metrics(mismatches, "mismatch_count", round_to_cents("total_amount"))
    ranked = rank_rows(alerts, [*descending_sort_keys("figure"), *keys], top)
    format_args = *map(plain, keys), plain("wires"), format_thousands("figure", 2)
    return _render_lines(ranked, keys, _CONVERSION_ALERT_TEMPLATE, *format_args)


def _build_risky_account_lines(totals: DataFrame, top: int | None) -> DataFrame:
    accounts = _with_metrics(
        totals.filter("fraud_count > 0"), "total_wires", round_to_cents("total_amount")
    )
    ranked = rank_rows(accounts, [*descending_sort_keys("fraud_count"), *SENDER], top)
    output_cols = (*SENDER, "fraud_count")
    fraud_rate = strip_trailing_zeros(percent("fraud_count", "wires", 2))
    format_args = (
        plain("position"),
        *map(plain, output_cols),
        format_thousands("figure", 2),
        fraud_rate,
    )
    return _render_lines(ranked, output_cols, _RISKY_ACCOUNT_TEMPLATE, *format_args)


def _build_payment_format_lines(payments: DataFrame) -> DataFrame:
    fraud_rates = portfolio.format_fraud_rate(payments, places=3)
    metrics = _with_metrics(fraud_rates, "total_transactions", col("fraud_rate_pct"))
    ranked = rank_rows(metrics, [*descending_sort_keys("figure"), "payment_format"])
    padded_cols = pad_right("payment_format", 15), pad_right(render_bar("figure"), 10)
    format_args = (
        *padded_cols,
        strip_trailing_zeros("figure"),
        format_thousands("wires"),
    )
    return _render_lines(
        ranked, ("payment_format",), _FORMAT_RISK_TEMPLATE, *format_args
    )


def _build_sections(
    payments: DataFrame, limits: RuleLimits, top: int | None
) -> dict[int, DataFrame]:
    totals = materialize(portfolio.sender_totals(payments))
    structuring_alerts = _with_metrics(
        rules.structuring(payments, limits), "wire_count", round_to_cents("total_sent")
    )
    velocity_alerts = _with_metrics(
        totals.filter(limits.is_high_velocity("total_wires")),
        "total_wires",
        round_to_cents("total_amount"),
    )
    return {
        1: _build_overview_lines(totals),
        2: _build_sender_alert_lines(structuring_alerts, plain("wires"), top),
        3: _build_sender_alert_lines(velocity_alerts, format_thousands("wires"), top),
        4: _build_conversion_lines(payments, limits, top),
        5: _build_risky_account_lines(totals, top),
        6: _build_payment_format_lines(payments),
    }


def report_lines(
    payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS, top: int = 5
) -> DataFrame:
    """Return the data lines of all six sections, limiting sections 2 to 5 to ``top`` rows each.

    ``figure`` holds the overview metric, the alert amount or the payment format's fraud rate.
    """
    return union_with_source(
        "section_no", _build_sections(payments, limits, top)
    ).select(
        "section_no",
        col("position").cast("int"),
        *SENDER,
        *CURRENCY_PAIR,
        "payment_format",
        "wires",
        "fraud_count",
        "figure",
        "line_text",
    )


def all_alert_lines(
    payments: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the rendered lines of sections 2 to 6 without a top-N limit."""
    sections = _build_sections(payments, limits, top=None)
    del sections[1]
    return union_with_source("section_no", sections).select(
        "section_no", "position", "line_text"
    )
