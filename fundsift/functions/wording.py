"""Formatting helpers for report values. Missing values are rendered as ``null``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_number,
    greatest,
    length,
    lit,
    regexp_replace,
    repeat,
    rpad,
)

from fundsift.functions.columns import ColumnOrName, as_column, zero_if_null


def plain(value: ColumnOrName) -> Column:
    """Cast a value to string, rendering a missing value as ``null``."""
    return coalesce(as_column(value).cast("string"), lit("null"))


def format_thousands(number: ColumnOrName, places: int = 0) -> Column:
    """Format with comma separators and ``places`` decimals, rounding half away from zero."""
    return plain(format_number(F.round(number, places), places))


def strip_trailing_zeros(rate: ColumnOrName) -> Column:
    """Strip trailing zeros, keeping at least one decimal: 0.500 gives 0.5 and 2.00 gives 2.0."""
    return regexp_replace(plain(rate), r"(\.\d+?)0*$", "$1")


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces to ``width`` characters without truncating longer text."""
    text = plain(text)
    return rpad(text, greatest(length(text), lit(width)), " ")


def render_bar(rate: ColumnOrName) -> Column:
    """Render a bar with one ``#`` for each full tenth of a percentage point."""
    return repeat(lit("#"), zero_if_null(floor(as_column(rate) * 10)).cast("int"))
