"""Tests for rule boundary conditions, using hand-computed results, and for rule query plans."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from fundsift.analyses import history, rules
from fundsift.plans.history_run import run_history
from fundsift.plans.report import write_report
from fundsift.plans.rule_run import run_rules
from fundsift.sources.tables import read_payments
from tests.support.compare import assert_rows
from tests.support.tables import time_at, make_payment, make_payments_df


def test_structuring_uses_inclusive_bounds_and_groups_by_bank(spark):
    boundary_payments = [
        make_payment("A", amount=amount)
        for amount in (8999.99, 9000, 9500, 9999, 9999.01)
    ]
    multi_bank_payments = [
        make_payment("B", amount=9500, from_bank=bank) for bank in (1, 1, 2, 2)
    ]
    alerts_df = rules.structuring(
        make_payments_df(spark, boundary_payments + multi_bank_payments)
    )
    assert_rows(alerts_df, [("A", 1, 3, 28499, 28499 / 3, 9000, 9999)])


def test_high_velocity_requires_more_than_50_payments(spark):
    alerts_df = rules.high_velocity(
        make_payments_df(spark, [make_payment("A")] * 50 + [make_payment("B")] * 51)
    )
    assert_rows(alerts_df, [("B", 1, 51, 5100, time_at(), time_at())])


def test_currency_mismatch_requires_six_conversions_with_non_null_currencies(spark):
    payments = [make_payment("A", receiving_currency="Yen")] * 5
    payments += [
        make_payment("B", receiving_currency="Yen", to_bank=bank)
        for bank in (9, 9, 9, 4, 4, 4)
    ]
    payments += [make_payment("C", receiving_currency=None)] * 6
    alerts_df = rules.currency_mismatch(make_payments_df(spark, payments))
    assert_rows(alerts_df, [("B", 1, "Euro", "Yen", 4, 6, 600)])


def test_amount_spike_must_strictly_exceed_both_thresholds(spark):
    payments = []
    for account, previous_amount, current_amount in (
        ("A", 2000, 12000),
        ("B", 1000, 9000),
        ("C", 2000, 10000),
    ):
        payments += [
            make_payment(account, amount=previous_amount),
            make_payment(account, amount=current_amount, is_laundering=1),
        ]
    payments += [make_payment("D", amount=2000), make_payment("D", amount=10001)]
    payments_df = make_payments_df(spark, payments)
    labelled_spike = (1, "A", 1, 2000, 12000, 10000, 600)
    unlabelled_spike = (7, "D", 1, 2000, 10001, 8001)
    assert_rows(history.amount_spikes(payments_df), [labelled_spike])
    all_spikes_df = history.amount_spikes(payments_df, labelled_only=False)
    assert_rows(all_spikes_df, [labelled_spike, (*unlabelled_spike, Decimal("500.1"))])


def test_run_rules_applies_custom_limits_and_counts_results_per_rule(spark, warehouse):
    payments = [make_payment(account, amount=450) for account in "AABBBC"]
    limits = rules.RuleLimits(
        band_low=Decimal(400), band_high=Decimal(499), min_band_wires=2
    )
    result = run_rules(make_payments_df(spark, payments), warehouse, limits, top=None)
    expected_counts = {
        "structuring": 2,
        "velocity": 0,
        "currency_mismatch": 0,
        "format_rate": 1,
    }
    assert result.counts == expected_counts
    alerts_df = result.lists()["structuring"].select("position", "from_account")
    assert_rows(alerts_df, [(1, "B"), (2, "A")])


def test_run_history_excludes_non_laundering_payments_except_for_spikes(
    spark, warehouse
):
    payments = [
        make_payment("A", amount=100, is_laundering=1),
        make_payment("A", amount=2000),
        make_payment("A", amount=12000, is_laundering=1),
    ]
    result = run_history(make_payments_df(spark, payments), warehouse)
    expected = [
        *(("amount_rank", 0, 2), ("amount_rank", 2, 1)),
        *(("running_total", 0, 100), ("running_total", 2, 12100)),
        *(("spike", 2, 600), ("next_wire", 0, 11900), ("account_rank", None, 1)),
    ]
    assert_rows(result.rows.select("analysis", "txn_id", "figure"), expected)
    assert list(result.counts.values()) == [2, 2, 1, 1, 1]


def test_report_is_single_text_file_with_ordered_sections(spark, warehouse):
    fx_payment = make_payment("Zoë", amount=9000.005, receiving_currency="Yen")
    payments = [fx_payment, fx_payment | {"from_bank": 2}] * 3
    payments += [make_payment("BUSY")] * 1_000 + [
        make_payment("BUSY", is_laundering=1)
    ] * 2
    report = write_report(
        make_payments_df(spark, payments), warehouse, as_of=datetime(2024, 3, 18, 6)
    )

    (report_file,) = Path(report.folder).glob("*.txt")
    lines = [
        line
        for line in report_file.read_text(encoding="utf-8").splitlines()
        if line.strip("-")
    ]
    assert lines == [
        "ANTI-MONEY-LAUNDERING RISK REPORT",
        "Generated 2024-03-18 06:00:00 UTC",
        "Section 1: Portfolio overview",
        "  Payments reviewed: 1,008",
        "  Known laundering cases: 2",
        "  Money sent in all: $154,200.03",
        "  Mean payment: $152.98",
        "  Sending accounts: 2",
        "  Sending banks: 2",
        "  Share known to be laundering: 0.198%",
        "Section 2: Structuring alerts",
        "Action required: file a suspicious-activity report (SAR) on each account.",
        "  [ALERT] Account Zoë | Bank 1 | 3 wires | $27,000.02",
        "  [ALERT] Account Zoë | Bank 2 | 3 wires | $27,000.02",
        "Section 3: High-velocity alerts",
        "Action required: put each account through enhanced due diligence.",
        "  [ALERT] Account BUSY | Bank 1 | 1,002 wires | $100,200.00",
        "Section 4: Currency-mismatch alerts",
        "Action required: review these conversions for layering.",
        "  [ALERT] Account Zoë | Euro -> Yen | 6 times | $54,000.03",
        "Section 5: Highest-risk accounts",
        "Action required: review and freeze these accounts at once.",
        "  #1 Account BUSY | Bank 1 | Fraud: 2 | Total: $100,200.00 | Risk: 0.2%",
        "Section 6: Fraud rate by payment format",
        "  ACH             | #          | 0.198% fraud | 1,008 total",
    ]


def test_structuring_plan_uses_predicate_pushdown_and_column_pruning(
    spark, stored_dir, capsys
):
    rules.structuring(read_payments(spark, stored_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(amount_paid,9000" in plan
    assert (
        "ReadSchema: struct<from_bank:bigint,from_account:string,amount_paid:decimal"
        in plan
    )
    assert "partial_count" in plan
