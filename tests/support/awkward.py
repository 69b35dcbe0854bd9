"""Small edge-case tables that stress the limits of the schemas. All data is synthetic, and the
malformed lines and messages are intentional.

One hot account sends a third of the payments, timestamps and amounts include ties and boundary
values, one payment is heavily duplicated, and any field may be null, empty or a near-duplicate.
"""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

from fundsift.sources.schemas import MESSAGE_FIELDS, PAYMENT_FIELDS
from tests.support.tables import time_at, make_payment

HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "café",
    "cafe\u0301",
    'a&b<c>,"d"',
    "x" * 300,
    "\uff5e",
    "\U0001f600",
]
_ACCOUNTS = [f"A{i:02}" for i in range(70)] + ["8000E1230", "000000012", "hot", "HOT "]
_CURRENCIES = ["Euro"] * 6 + ["Yen", "US Dollar"]
_FORMATS = ["ACH", "Wire", "Wire", "Cash", "Credit Card", "wire"]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        "0",
        "-1",
        "-0.5",
        "-250.005",
        "0.000001",
        "1.005",
        "1000",
        "1000.000001",
        "5000",
    ),
    *("8999.99", "9000", "9999", "9999.01", "45000", "123456789012345678.123456"),
]


def _make_random_payment(rng: Random) -> dict:
    def maybe_replace(
        value: object, edge_cases: list, probability: float = 0.04
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else value

    def sample_account(hot_key_probability: float) -> object:
        return maybe_replace(
            maybe_replace(rng.choice(_ACCOUNTS), _EDGE_CASE_STRINGS, 0.15),
            ["HOT"],
            hot_key_probability,
        )

    txn_time = time_at(minutes=30 * rng.randrange(48 * 10))
    edge_case_times = [
        None,
        txn_time + timedelta(microseconds=1),
        txn_time - timedelta(microseconds=1),
    ]
    cents = rng.choice(
        [rng.randrange(900_000, 1_000_000), int(10 ** rng.uniform(3, 8))]
    )
    row = make_payment(
        sample_account(1 / 3),
        sample_account(1 / 5),
        maybe_replace(Decimal(cents) / 100, _EDGE_CASE_AMOUNTS, 0.2),
        txn_time=maybe_replace(txn_time, edge_case_times, 0.1),
        from_bank=maybe_replace(1, [None, 2, -7], 0.1),
        to_bank=maybe_replace(rng.randrange(1, 5), [None, 2**62]),
        payment_currency=maybe_replace(rng.choice(_CURRENCIES), _EDGE_CASE_STRINGS),
        receiving_currency=maybe_replace(rng.choice(_CURRENCIES), _EDGE_CASE_STRINGS),
        payment_format=maybe_replace(
            rng.choice(_FORMATS), [*_EDGE_CASE_STRINGS, "AC\x01H", "\x02", "a\r\nb"]
        ),
        is_laundering=maybe_replace(int(rng.random() < 0.1), [None, 2, -1], 0.02),
    )
    return row | {
        "amount_received": maybe_replace(
            row["amount_paid"], [None, Decimal(cents) / 8], 0.2
        )
    }


def payments() -> list[dict]:
    rng = Random(7)
    rows = [_make_random_payment(rng) for _ in range(1_600)]
    rows += [
        make_payment("HOT", "A01", 9500, txn_time=datetime(2024, 3, 10, 2, 30))
    ] * 120
    rows += [
        make_payment(None, None, None, from_bank=None, txn_time=time_at(minutes=n))
        for n in range(55)
    ]
    rows += [dict.fromkeys(PAYMENT_FIELDS)] * 2
    rows += [
        make_payment("OLD", txn_time=datetime(1969, 12, 31, 23, 59), is_laundering=1)
    ] * 51
    for name, size in (("PAIR", 2), ("RING", 7)):
        cycle = [f"{name}{i % size}" for i in range(size + 1)]
        rows += [make_payment(*edge, is_laundering=1) for edge in pairwise(cycle)]
    for name, dormant_hours in (("WOKEN", 14 * 24), ("DOZING", 14 * 24 - 1)):
        rows += [
            make_payment(name),
            make_payment(name, amount=10_000, txn_time=time_at(hours=dormant_hours)),
        ]
    rows.append(make_payment("PAIR0", "RING3", is_laundering=1))
    rng.shuffle(rows)
    return [{"txn_id": 61 * i, **row} for i, row in enumerate(rows)]


def make_accounts() -> list[dict]:
    rng = Random(8)
    rows = [
        {
            "account_number": rng.choice(
                [*_ACCOUNTS[10:], *_EDGE_CASE_STRINGS, *["HOT"] * 30]
            ),
            "bank_id": rng.choice([1, 1, 1, 2, 3, None]),
            "bank_name": rng.choice(["First Bank", "first bank", *_EDGE_CASE_STRINGS]),
            "owner_id": rng.choice([None, *range(40)]),
            "owner_name": rng.choice(["Owner One", "owner one", *_EDGE_CASE_STRINGS]),
        }
        for _ in range(250)
    ]
    return rows + rows[:30]


def _to_printable_text(value: object) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y/%m/%d %H:%M}"
    return "".join(filter(str.isprintable, "" if value is None else str(value)))


def csv_line(row: dict, **texts: str) -> str:
    """Format a payment as a CSV line, overriding any fields given in ``texts``."""
    buffer = io.StringIO()
    fields = (texts.get(name, _to_printable_text(row[name])) for name in PAYMENT_FIELDS)
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_payment_lines() -> list[dict]:
    valid_payment = make_payment("A01")
    edge_cases_by_field = {
        "txn_time": [
            "2024/02/30 10:00",
            "2024/3/4 10:00",
            "2024/03/04 10:00:00",
            " ",
            "today",
        ],
        "from_bank": ["007", " +7 ", "1.0", "7x", str(2**63), " "],
        "to_bank": ["-0", "0x10", "1e3"],
        "amount_received": ["1,250.00", "nan", ".5", "5.", "1e18", "1e3d"],
        "amount_paid": ["1.2E+3", " -0.0000005 ", "Infinity", "9" * 18, "9" * 19, "."],
        "is_laundering": ["2", "1.0", str(2**31), "yes", " 1"],
    }
    edge_case_lines = [
        csv_line(valid_payment, **{name: text})
        for name, texts in edge_cases_by_field.items()
        for text in texts
    ]
    edge_case_lines += [
        None,
        "",
        " ",
        HEADER,
        "," * 10,
        "," * 11,
        csv_line(valid_payment)[:40],
        csv_line(valid_payment) + ",x",
    ]
    edge_case_lines += [
        "," * 30_000,
        *(
            csv_line(valid_payment, to_account=text)
            for text in ("a\uffffb", '"', "a\\")
        ),
    ]
    regular_lines = [csv_line(row) for row in payments()[:300]]
    lines_by_file = {
        "b.csv": [HEADER, *regular_lines[:200], *edge_case_lines],
        "B.csv": ["", *regular_lines[200:]],
        "a only header.csv": ["\ufeff" + HEADER.upper()],
        "no+header%20.csv": regular_lines[:3],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_batch_xml(
    *messages: str, attributes: str = 'bank="A &amp; B" date="2024-03-04"'
) -> str:
    content = "\n  ".join(messages)
    return f"<?xml version='1.0'?>\n<WireTransferBatch {attributes}>{content}</WireTransferBatch>"


def make_stored_wires() -> list[dict]:
    wire_ids = [None, "", *(f"WT-{row['txn_id'] + 1:06}" for row in payments()[:200])]
    defaults = dict.fromkeys(MESSAGE_FIELDS) | {
        "txn_time": "soon",
        "parsed_at": time_at(days=-30),
    }
    overrides = [
        {},
        {"payment_format": "Wire", "is_laundering": 2},
        {"payment_format": "Telex"},
    ]
    return [
        {"wire_id": wire_id, **defaults, **overrides[n % 3]}
        for n, wire_id in enumerate(wire_ids)
    ]
