"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    isnull,
    lit,
    negative,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def with_computed(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, but prevent inlining of an expensive expression into later filters."""
    return df.withColumn(name, explode_outer(array(expression)))


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(column, lit(0))


def descending_sort_keys(column: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that order a numeric column descending, with nulls last.

    Unlike ``Column.desc``, these are plain values, so they can be compared with range boundaries.
    """
    return [isnull(column), negative(column)]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning zero if none do."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the lowest value."""
    value = as_column(value)
    candidate = struct(negative(count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]
