"""Aggregates whose partial results over adjacent row ranges can be merged.

This lets :func:`fundsift.operators.ordered.with_window_aggregates` split one group across many
tasks. All folds ignore nulls and return null if there are no non-null values.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, last, least, lit, struct

from fundsift.functions.columns import ColumnOrName, as_column


class WindowFrame(Enum):
    """The rows of an ordered group that a fold aggregates, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    GROUP = auto()


@dataclass(frozen=True, eq=False)
class Fold:
    """A mergeable aggregate of ``value``, by default cumulative through the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    reach: WindowFrame = WindowFrame.SO_FAR

    def before(self) -> "Fold":
        """Return a copy that aggregates the rows strictly before the current row."""
        return replace(self, reach=WindowFrame.BEFORE)

    def after(self) -> "Fold":
        """Return a copy that aggregates the rows strictly after the current row."""
        if self.depends_on_order:
            raise ValueError("a fold that depends on row order can only look back")
        return replace(self, reach=WindowFrame.AFTER)

    def of_group(self) -> "Fold":
        """Return a copy that aggregates the entire group."""
        return replace(self, reach=WindowFrame.GROUP)

    def on(self, value: Column) -> "Fold":
        """Return a copy that applies the same aggregate to ``value``."""
        return replace(self, value=value)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near + far, near, far)


def sum_of(value: ColumnOrName) -> Fold:
    """Return a fold that sums the values."""
    return Fold(as_column(value), F.sum, _null_safe_add)


def row_count() -> Fold:
    """Return a fold that counts rows. With the default frame, this is the 1-based row number."""
    return sum_of(lit(1))


def min_of(value: ColumnOrName) -> Fold:
    """Return a fold that takes the minimum value."""
    return Fold(as_column(value), F.min, least)


def max_of(value: ColumnOrName) -> Fold:
    """Return a fold that takes the maximum value."""
    return Fold(as_column(value), F.max, greatest)


def last_of(value: ColumnOrName) -> Fold:
    """Return a fold that takes the last non-null value."""
    return Fold(
        as_column(value),
        lambda column: last(column, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


def previous_row(*columns: str) -> Fold:
    """Lag ``columns`` by one row as a struct, preserving nulls. Null on a group's first row."""
    return last_of(struct(*columns)).before()
