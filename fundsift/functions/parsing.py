"""Strict parsing of raw strings into typed values. Invalid input returns null.

Spark's casts alone are too permissive: for example, they accept ``2024/2/3`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

from fundsift.functions.money import AMOUNT_TYPE

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}/\d{2}/\d{2} \d{2}:\d{2}\z"


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse an integer that fits ``integer_type``, allowing a sign and surrounding whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal of magnitude below 1e18, rounded half away from zero to six places."""
    # A value such as 1e-99999999 rounds to zero, but casting it to decimal would take minutes.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-7
    value = when(is_near_zero, lit(0).cast(AMOUNT_TYPE)).otherwise(
        text.try_cast(AMOUNT_TYPE)
    )
    return when(text.rlike(_NUMBER_PATTERN), value)


def parse_minute(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy/MM/dd HH:mm`` format."""
    iso_text = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as a payments schema type. Strings pass through; empty strings become null."""
    if data_type == "string":
        return when(text != "", text)
    if data_type == "timestamp_ntz":
        return parse_minute(text)
    if data_type == AMOUNT_TYPE:
        return parse_amount(text)
    return parse_integer(text, data_type)
