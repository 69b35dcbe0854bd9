"""Ordinal encoding of categorical columns, fitted once and stored with the model that uses it."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullifzero,
    when,
)

from fundsift.operators.folds import row_count
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import join_lookup
from fundsift.sources.scratch import materialize

# Maximum number of codes to inline as array literals. High-cardinality columns, such as free text,
# need a join instead.
MAX_INLINE_CODES = 200


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's distinct values from 0 in code point order, with null last.

    Returns one row per ``column_name`` and ``category``, with its ``code`` and count (``wires``).
    """
    categories_df = (
        df.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("wires"))
    )
    sort_keys = [isnull("category"), "category"]
    indexed_df = with_window_aggregates(
        materialize(categories_df), ["column_name"], sort_keys, number=row_count()
    )
    return indexed_df.selectExpr(
        "column_name", "category", "int(number - 1) AS code", "wires"
    )


class CodeBook:
    """An ordinal encoder backed by a lookup table from :func:`build_category_codes`."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "CodeBook":
        """Fit an encoder on the distinct values of ``columns`` in ``df``."""
        return cls(build_category_codes(df, columns))

    @cached_property
    def _inline_codes(self) -> list[Row] | None:
        rows = self.table.take(MAX_INLINE_CODES + 1)
        return (
            sorted(rows, key=lambda row: row.code)
            if len(rows) <= MAX_INLINE_CODES
            else None
        )

    def encode(
        self,
        df: DataFrame,
        input_col: str,
        output_col: str,
        id_col: str,
        unseen_like_null: bool,
    ) -> DataFrame:
        """Add the category code of ``input_col`` as ``output_col``.

        Null always gets the code after the last non-null category. Unseen values share that code
        if ``unseen_like_null`` is set, and otherwise get the first code not in the lookup table.
        """
        if self._inline_codes is None:
            codes_df = self.table.filter(col("column_name") == input_col)
            null_code, next_code = codes_df.agg(count("category"), count("*")).first()
            lookup_df = codes_df.select(
                col("category").alias(input_col), col("code").alias(output_col)
            )
            encoded_df = join_lookup(df, lookup_df, [input_col], spread_by=[id_col])
        else:
            categories = [
                row.category
                for row in self._inline_codes
                if row.column_name == input_col
            ]
            non_null_values = [
                category for category in categories if category is not None
            ]
            null_code = len(non_null_values)
            next_code = len(categories)
            position = array_position(
                lit(non_null_values).cast("array<string>"), col(input_col)
            )
            encoded_df = df.withColumn(output_col, nullifzero(position) - 1)
        unseen_code = null_code if unseen_like_null else next_code
        fallback = when(isnull(input_col), null_code).otherwise(unseen_code)
        return encoded_df.withColumn(
            output_col, coalesce(output_col, fallback).cast("int")
        )
