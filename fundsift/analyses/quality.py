"""Data quality checks for stored tables: column profiles, label counts, previews and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, element_at, lit, when

from fundsift.functions.columns import zero_if_null, sum_where
from fundsift.operators.folds import min_of, row_count
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.stacking import union_by_name
from fundsift.sources.schemas import PAYMENT_FIELDS


def _count_column_values(df: DataFrame, column: str, position: int) -> DataFrame:
    counts = df.groupBy(df[column].alias("value")).count()
    return counts.selectExpr(
        f"{position} AS position", "value IS NOT NULL AS filled", "count"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and most frequent value's count.

    Works with any schema. Each column is aggregated in its own type by a single-column scan.
    """
    column_names = lit(df.columns)
    indexed_columns = list(enumerate(df.columns, start=1))
    # Ensure every column gets a row, even if the input is empty.
    positions = df.sparkSession.range(1, len(indexed_columns) + 1, numPartitions=1)
    frequencies = union_by_name(
        _count_column_values(df, name, position) for position, name in indexed_columns
    )
    stats = (
        union_by_name([frequencies, positions.selectExpr("int(id) AS position")])
        .groupBy("position")
        .agg(
            zero_if_null(F.sum("count")).alias("total_rows"),
            sum_where(~col("filled"), "count").alias("null_count"),
            count_if("filled").alias("distinct_count"),
            zero_if_null(F.max(when(col("filled"), col("count")))).alias("top_count"),
        )
    )
    return stats.select(
        element_at(column_names, col("position")).alias("column_name"), "*"
    )


def label_distribution(payments: DataFrame) -> DataFrame:
    """Count payments per label, most frequent first. Null labels are excluded."""
    counts = payments.dropna(subset="is_laundering").groupBy("is_laundering").count()
    return counts.orderBy(desc("count"), "is_laundering")


def first_rows(payments: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` payments in ingestion order."""
    return payments.orderBy("txn_id").limit(num_rows)


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find payments that match an earlier one on every payment field.

    First occurrences are excluded, so removing the returned rows deduplicates the table.
    """
    with_group_stats = with_window_aggregates(
        payments,
        list(PAYMENT_FIELDS),
        ["txn_id"],
        first_txn_id=min_of("txn_id").of_group(),
        copies=row_count().of_group(),
    )
    return with_group_stats.filter("txn_id > first_txn_id").select(
        "txn_id", "first_txn_id", "copies", "from_account", "txn_time", "amount_paid"
    )
