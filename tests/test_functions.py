"""Tests for column expressions: rounding, strict parsing, formatting and timezone-naive timestamps."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from fundsift.functions import money, parsing, times, wording
from fundsift.functions.payments import wire_id
from tests.support.tables import make_df


def evaluate(spark, column_fn, value_type: str, values) -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = Random(1)
    pairs = [(Decimal("49996"), 10**7), (Decimal("1"), 200), (Decimal("-1"), 200)]
    pairs += [
        (
            Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-6),
            rng.randrange(1, 400),
        )
        for digits in range(3, 24)
        for _ in range(20)
    ]
    df = make_df(spark, pairs, "part decimal(24,6), whole bigint")
    for numerator, denominator, actual in df.select(
        "*", money.rounded_ratio("part", "whole", 2)
    ).collect():
        cents = int(abs(Fraction(numerator)) / denominator * 100 + Fraction(1, 2))
        assert actual == Decimal(cents).scaleb(-2).copy_sign(numerator)


def test_percent_is_null_for_zero_denominator(spark):
    actual = evaluate(
        spark,
        lambda denominator: money.percent(lit(1), denominator, 3),
        "bigint",
        [0, 3],
    )
    assert actual == {0: None, 3: Decimal("33.333")}


def test_parse_amount_accepts_only_finite_numbers_in_range(spark):
    valid = {
        "12.5": "12.5",
        " \t+012.50\n": "12.5",
        ".5": "0.5",
        "5.": "5",
        "1E+3": "1000",
        "1e-06": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "1e-99999999": "0",
        "0e99": "0",
        "0" * 50 + "1." + "0" * 50: "1",
        "9" * 18: "9" * 18,
    }
    invalid = [
        "",
        " ",
        ".",
        "nan",
        "inf",
        "1,250.00",
        "1 0",
        "1e18",
        "1e999",
        "1d",
        "0x1",
        "1_0",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parsing.parse_amount, "string", expected) == expected


def test_parse_integer_rejects_non_integers_and_overflow(spark):
    expected = {"007": 7, " +2\n": 2, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    expected |= dict.fromkeys(["", "1.0", "1e1", "2147483648", "+", "true"])
    actual = evaluate(
        spark, lambda text: parsing.parse_integer(text, "int"), "string", expected
    )
    assert actual == expected


def test_parse_minute_requires_valid_timestamp_in_exact_format(spark):
    expected = {
        "2024/02/29 23:59": datetime(2024, 2, 29, 23, 59),
        "2024/03/10 02:30": datetime(2024, 3, 10, 2, 30),
    }
    expected |= dict.fromkeys(["2023/02/29 10:00", "2024/03/04 24:00"])
    expected |= dict.fromkeys(["2024/3/4 10:00", "2024/03/04 10:00 ", "2024/03/04"])
    assert evaluate(spark, parsing.parse_minute, "string", expected) == expected


def test_wall_time_round_trips_through_instant(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ]
    actual = evaluate(
        spark,
        lambda ts: times.as_wall_time(times.as_instant(ts)),
        "timestamp_ntz",
        timestamps,
    )
    assert actual == {ts: ts for ts in timestamps}


def test_wire_id_is_zero_padded_without_truncation(spark):
    df = make_df(spark, [(0,), (99_998,), (99_999,), (1_234_566,)], "txn_id bigint")
    actual = [row.wire_id for row in df.select(wire_id()).collect()]
    assert actual == ["WT-000001", "WT-099999", "WT-100000", "WT-1234567"]


@pytest.mark.parametrize(
    ("rate", "text", "bar"),
    [("0.746", "0.746", "#" * 7), ("0", "0.0", ""), ("1.2", "1.2", "#" * 12)],
)
def test_rates_are_formatted_without_trailing_zeros(spark, rate, text, bar):
    rate_col = lit(rate).cast("decimal(38,3)")
    formatted_df = spark.range(1).select(
        wording.strip_trailing_zeros(rate_col),
        wording.pad_right(wording.render_bar(rate_col), 10),
    )
    assert tuple(formatted_df.first()) == (text, bar.ljust(10))
