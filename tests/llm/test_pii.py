"""PII tests. All names, addresses, card numbers and phone numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, struct, transform, when

from fundsift.llm.identifiers import identifier_spans
from fundsift.llm.pii import DisclosurePolicy, sanitise
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    get_executed_plan,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.compare import assert_rows

CARD = "4111 1111 1111 1111"
PHONE = "+1 555 010 0199"
FRAGMENTS = [
    *"@.-+ (9a😀\n",
    "a@b.c",
    "x.y",
    "1.2.3.4",
    "255.",
    "256",
    "007",
    CARD,
    PHONE,
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(match: str) -> list[int]:
        return [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]

    def is_valid_card(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(get_reversed_digits(match))
        )
        return 14 <= len(get_reversed_digits(match)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(get_reversed_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def select_pii_spans(docs_df):
    spans = identifier_spans(col("text"))
    return docs_df.select(
        "doc_id", transform(spans, lambda s: struct(s.kind, s.start, s.end))
    )


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 25))) for n in range(3_000)]
    assert_rows(
        select_pii_spans(make_documents_df(spark, rows)),
        [(n, reference_pii_spans(text)) for n, text in rows],
    )


def test_long_inputs_run_in_linear_time_without_stack_overflow(spark):
    long_texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
    ]
    email_spans = [("email", 6 * n, 6 * n + 5) for n in range(20_000)]
    expected = [
        (0, []),
        (1, []),
        (2, []),
        (3, [("email", 0, 400_003)]),
        (4, email_spans),
    ]
    assert_rows(
        select_pii_spans(
            make_documents_df(spark, enumerate([*long_texts, "a@b.c " * 20_000]))
        ),
        expected,
    )


@pytest.fixture(scope="module")
def letters(spark):
    """Build 64 documents made unique by trailing dots. The email is in 4, so it carries 4 bits.

    "Zyxwell" and "Okafor" occur only with the email and disclose all 4 bits. "oka*" (16 rows)
    discloses 2 bits and "clinic" (8 rows) discloses 3. "seldom" co-occurs with it only twice.
    """
    contact_line = "Okafor Zyxwell, clinic: ob@example.org"
    rows = [
        (n, f"{contact_line} {'seldom ' * (n < 2)}- - - a a a a a OKAFOR")
        for n in range(4)
    ]
    rows += [(n, "okay a") for n in range(4, 16)] + [
        (n, "clinic a") for n in range(16, 20)
    ]
    rows += [(n, "a") for n in range(20, 64)]
    return make_documents_df(spark, [(n, text + "." * n) for n, text in rows])


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            DisclosurePolicy(),
            "oka* [term], clinic: [email] [term] - - - a a a a a oka*",
        ),
        (
            DisclosurePolicy(min_support=3),
            "oka* [term], clinic: [email] seldom - - - a a a a a oka*",
        ),
        (
            DisclosurePolicy(max_disclosure=0.7),
            "oka* [term], [term]: [email] [term] - - - a a a a a oka*",
        ),
        (
            DisclosurePolicy(
                generalise=lambda term: when(term.isin("zyxwell", "a"), "someone")
            ),
            "[term] someone, clinic: [email] [term] - - - a a a a a [term]",
        ),
    ],
)
def test_terms_above_disclosure_threshold_are_generalised_or_redacted(
    letters, policy, expected
):
    texts = {row.doc_id: row.text for row in sanitise(letters, policy).collect()}
    assert (texts[0], texts[4], texts[16]) == (
        expected,
        "okay a....",
        "clinic a" + "." * 16,
    )


def test_term_risk_ignores_distance_and_duplicate_documents(spark):
    filler = "one two three four five six seven"
    cases = [
        (f"Zyxwell {filler} zw@example.org", f"[term] {filler} [email]"),
        (f"zw@example.org {PHONE} Zyxwell", "[email] [phone] [term]"),
        *[("Quaint words of cc@example.org", "Quaint words of [email]")] * 3,
        *[(f"Okafor {filler} ob@example.org", f"[term] {filler} [email]")] * 9,
        ("ob@example.org Okafor", "[email] [term]"),
        *[(f"{filler} {n}",) * 2 for n in range(40)],
    ]
    result_df = sanitise(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


def test_handles_edge_cases_overlapping_spans_and_skewed_entity(spark):
    long_text = make_random_text("long", 20_000)
    redaction_cases = [
        (None, f"\ufeff😀 {CARD}\ufeff", "\ufeff😀 [card]\ufeff", [("card", 3, 22)]),
        (1, "+1 10.20.30.40 55!", "[phone][ip]!", [("phone", 0, 17), ("ip", 3, 14)]),
        (
            1,
            f"{long_text} 1.1.1.1",
            f"{long_text} [ip]",
            [("ip", len(long_text) + 1, len(long_text) + 8)],
        ),
        *[(2, "Qq a@b.cd", "[term] [email]", [("term", 0, 2), ("email", 3, 9)])] * 30,
        (2, "Qq a@b.cd!", "[term] [email]!", [("term", 0, 2), ("email", 3, 9)]),
    ]
    docs_df = make_documents_df(
        spark, [row[:2] for row in redaction_cases] + make_edge_case_documents()
    )
    expected = [
        (doc_id, text, *COLLIDING_COLUMNS, spans)
        for doc_id, _, text, spans in redaction_cases
    ]
    expected += [(*row, *COLLIDING_COLUMNS, []) for row in make_edge_case_documents()]
    result_df = sanitise(docs_df)
    assert_rows(result_df, expected)
    assert "Python" not in get_executed_plan(result_df)


def test_handles_empty_input(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
