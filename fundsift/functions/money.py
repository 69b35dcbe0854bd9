"""Exact arithmetic on amounts and rates.

Amounts stay decimal from source to report, so results do not depend on partitioning.
Amounts in different currencies are summed without conversion: there is no exchange rate table.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod

from fundsift.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"


def widen_amount(amount: ColumnOrName) -> Column:
    """Widen a payment amount so that Spark sums it with the full 38-digit precision."""
    return as_column(amount).cast("decimal(28,6)")


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of payment amounts, or null if there are none."""
    return F.sum(widen_amount(amount))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places, half away from zero."""
    return F.round(amount, 2).cast("decimal(38,2)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the decimal quotient rounded half away from zero, or null if ``denominator`` is zero.

    Spark's decimal division may keep only six decimal places, so double rounding would turn
    0.0049996 into 0.01. Subtracting the remainder first makes the division exact.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, not {places}")
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    remainder = try_mod(numerator, denominator * lit(Decimal(1).scaleb(-places - 1)))
    return F.round(try_divide(numerator - remainder, denominator), places)


def percent(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """Return ``100 * numerator / denominator`` as a decimal, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(as_column(numerator) * lit(Decimal(100)), denominator, places)
