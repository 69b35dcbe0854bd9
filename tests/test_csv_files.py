"""Tests for profiling and loading CSV files. Malformed lines are synthetic test data."""

import csv
import gzip
import io
import os
from random import Random

import pytest

from fundsift.analyses.exploration import profile_lines
from fundsift.analyses.rules import RuleLimits
from fundsift.plans.daily import apply_delivery, get_payment_history_table
from fundsift.sources.csv_files import (
    compute_delivery_fingerprint,
    read_lines,
    split_fields,
)
from tests.support.awkward import HEADER, csv_line
from tests.support.compare import assert_rows
from tests.support.tables import make_df, make_payment, make_payments_df, setting


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    return delivery_dir


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, records = Random(6), []
    for line_number in range(2_000):
        fields = [
            "".join(rng.choices('a,"\\ é\uffff\U0001f600', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        records.append((line_number, buffer.getvalue(), fields))
    lines_df = make_df(
        spark, (record[:2] for record in records), "number int, line string"
    )
    assert_rows(lines_df.select("*", split_fields(lines_df.line)), records)


def test_profile_counts_valid_and_malformed_lines(spark, delivery):
    lines = [
        csv_line(make_payment(f"A{n}"), is_laundering=label)
        for n, label in enumerate("00x10")
    ]
    (delivery / "1.csv").write_text("\n".join(["", "", "short", *lines[:2]]))
    (delivery / "2.csv").write_text(
        "\n".join(['\ufeffAccount,"Bank, to",Account', *lines[2:]])
    )
    (delivery / "3.csv").write_text(HEADER)
    column_names = ["Account", "Bank, to", "Account"]
    expected = [("shape", 1, "rows", 6), ("shape", 2, "columns", 3)]
    expected += [("column", n, name, None) for n, name in enumerate(column_names, 1)]
    expected += [
        ("preview", n, line, None) for n, line in enumerate(["short", *lines[:4]], 1)
    ]
    expected += [("label", 1, "0", 3), ("label", 2, "1", 1), ("label", 3, "x", 1)]
    with setting(spark, "spark.sql.files.maxPartitionBytes", 64):
        assert_rows(profile_lines(read_lines(spark, str(delivery))), expected)


def _make_csv_text(*payments: dict) -> str:
    return "\n".join([HEADER, *map(csv_line, payments)])


def test_fingerprint_changes_when_file_is_rewritten_with_same_size(spark, delivery):
    fingerprints = set()
    for mtime, amount in enumerate((1500, 9500)):
        (delivery / "a.csv").write_text(
            _make_csv_text(make_payment("A", amount=amount))
        )
        os.utime(delivery / "a.csv", (mtime, mtime))
        fingerprints.add(compute_delivery_fingerprint(spark, str(delivery)))
    assert len(fingerprints) == 2


def test_apply_delivery_is_idempotent_and_returns_only_new_alerts(
    spark, warehouse, tmp_path
):
    near_threshold = {"amount": 9500}
    to_yen = {"receiving_currency": "Yen"}
    history_df = make_payments_df(
        spark,
        [make_payment("KNOWN", **near_threshold)] * 2
        + [make_payment(None, **near_threshold)],
    )
    monday_payments = [
        make_payment(account, **near_threshold)
        for account in ("KNOWN", "NEW", None, "NEW", "NEW", "NEW")
    ]
    for day, payments in (
        ("monday", monday_payments),
        ("tuesday", [make_payment("FX", **to_yen)] * 2),
    ):
        (tmp_path / day).mkdir()
        (tmp_path / day / "a.csv").write_text(_make_csv_text(*payments))
    limits = RuleLimits(min_band_wires=2, max_normal_wires=3, max_normal_conversions=1)
    expected = {
        "monday": [
            ("structuring", 1, "NEW", 1, None, None, 0, 4, 38_000, "a.csv", 5),
            ("structuring", 2, None, 1, None, None, 1, 2, 19_000, "a.csv", 4),
            ("velocity", 1, "NEW", 1, None, None, 0, 4, 38_000, "a.csv", 7),
        ],
        "tuesday": [
            ("currency_mismatch", 1, "FX", 1, "Euro", "Yen", 0, 2, 200, "a.csv", 3)
        ],
    }
    for day in ("monday", "tuesday", "tuesday", "monday"):
        assert_rows(
            apply_delivery(str(tmp_path / day), warehouse, history_df, limits),
            expected[day],
        )
    assert_rows(
        get_payment_history_table(warehouse).read().select("txn_id"),
        [(n,) for n in range(11)],
    )
