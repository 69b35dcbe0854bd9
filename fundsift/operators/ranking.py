"""Rankings and exact quantiles without a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
)

from fundsift.functions.columns import ColumnOrName, descending_sort_keys, zero_if_null
from fundsift.operators.folds import row_count, sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import join_lookup
from fundsift.sources.scratch import materialize_counted

_SKETCH_ACCURACY = 1_000


def rank_rows(
    df: DataFrame, order: Sequence[ColumnOrName], top: int | None = None
) -> DataFrame:
    """Add a 1-based ``position`` by a total order, optionally limited to the first ``top`` rows."""
    if top is None:
        materialized, count = materialize_counted(df)
        return with_window_aggregates(
            materialized, [], order, rough_count=count, position=row_count()
        )
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(top).withColumn("position", position)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key. Tasks drop duplicates before the shuffle, which avoids skew."""
    latest_first = Window.partitionBy(*keys).orderBy(
        *(desc(column) for column in order)
    )
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def rank_with_ties(
    df: DataFrame, measure: str, row_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a greater ``measure``, as in SQL RANK.

    Only the distinct values of the measure are sorted. ``df`` is scanned more than once.
    """
    value_counts = df.groupBy(measure).agg(F.count("*").alias("_ties"))
    cumulative_counts = with_window_aggregates(
        value_counts, [], descending_sort_keys(measure), _above=sum_of("_ties").before()
    )
    ranks = cumulative_counts.select(
        measure, (zero_if_null("_above") + 1).alias(output_col)
    )
    return join_lookup(df, ranks, [measure], spread_by=row_keys)


def _interpolate_quantile(
    ranked: DataFrame, keys: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Linearly interpolate each group's quantile using the ``_rank`` and ``_size`` columns."""
    target_rank = (col("_size") - 1) * probability + 1
    neighbours = ranked.filter(F.abs(col("_rank") - target_rank) < 1)
    lower, upper = F.min(value_col), F.max(value_col)
    quantile = lower + (upper - lower) * F.max(target_rank - floor(target_rank))
    return neighbours.groupBy(*keys).agg(quantile.alias(value_col))


def compute_group_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, probability: float
) -> DataFrame:
    """Compute the exact, linearly interpolated quantile of ``value_col`` per group, ignoring nulls.

    Spark's ``percentile`` gives the same result but collects a group's values in one task.
    """
    values = df.select(*keys, value_col, id_col).filter(isnotnull(value_col))
    ranked = with_window_aggregates(
        values,
        keys,
        [value_col, id_col],
        _rank=row_count(),
        _size=row_count().of_group(),
    )
    return _interpolate_quantile(ranked, keys, value_col, probability)


def compute_low_quantile(
    df: DataFrame, value_col: str, id_col: str, probability: float
) -> float | None:
    """Compute the exact global quantile, or return ``None`` if there are no non-null values.

    An approximate percentile gives a guaranteed upper bound, and only rows up to that bound are
    sorted, so a small ``probability`` is cheap. The bound varies between runs; the result does not.
    """
    margin = 2 / _SKETCH_ACCURACY
    approx_bound = percentile_approx(
        value_col, min(1.0, probability + 2 * margin), _SKETCH_ACCURACY
    )
    count, upper_bound, max_value = df.agg(
        F.count(value_col), approx_bound, F.max(value_col)
    ).first()
    if count == 0:
        return None
    if margin * count < 2:
        upper_bound = max_value
    candidates = df.select(value_col, id_col).filter(col(value_col) <= upper_bound)
    ranked = with_window_aggregates(
        candidates, [], [value_col, id_col], _rank=row_count()
    )
    return _interpolate_quantile(
        ranked.withColumn("_size", lit(count)), [], value_col, probability
    ).first()[0]
