"""Window functions over groups that are too large for one task.

A standard window sends a whole group to one task, and adaptive execution cannot split it. Here a
skewed group is range-partitioned into *segments*, using boundaries taken from a sample. Each
segment is windowed independently, then merged with a summary row holding the partial aggregates
of the other segments. The rows are shuffled once, as in a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from fundsift.functions.columns import ColumnOrName, as_column
from fundsift.operators.folds import Fold, WindowFrame
from fundsift.operators.skew import (
    SAMPLES_PER_BUCKET,
    has_key_in,
    join_null_safe,
    key_hash,
    sample_buckets,
)

_SORT_KEY_COLUMN = "_place"
_SEGMENT_COLUMN = "_segment"


@dataclass(frozen=True, eq=False)
class _SegmentBoundaries:
    """Sorted segment boundaries as an array literal, and the hashes of the keys they split."""

    points: Column
    count: int
    hashes: list[int]


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    *,
    rough_count: int | None = None,
    row_weight: int = 1,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, over a window partitioned by ``keys`` and sorted by ``order``.

    ``order`` is ascending with nulls first and must be unique within a group. Empty ``keys`` treat
    the whole input as one group. ``df`` is scanned more than once (all but the last scan read only
    the key, order and aggregated columns), so materialize it first if it is expensive or
    nondeterministic. Passing ``rough_count``, an approximate row count, saves one scan. A higher
    ``row_weight`` allows smaller segments for wide rows.
    """
    order = [as_column(column) for column in order]
    sort_fields = [column.alias(f"by{index}") for index, column in enumerate(order)]
    keyed = df.withColumn(
        _SORT_KEY_COLUMN, struct(key_hash(keys).alias("hash"), *sort_fields)
    )
    boundaries = _find_segment_boundaries(
        sample_buckets(keyed.select(_SORT_KEY_COLUMN), rough_count, row_weight)
    )
    if boundaries is None:
        return df.withColumns(
            {
                name: _build_window_expr(fold, keys, order)
                for name, fold in folds.items()
            }
        )

    segment_keys = [*keys, _SEGMENT_COLUMN]
    local_aggs = {
        f"_near_{name}": _build_window_expr(fold, segment_keys, order)
        for name, fold in folds.items()
    }
    windowed = (
        _assign_segments(keyed, boundaries)
        .drop(_SORT_KEY_COLUMN)
        .withColumns(local_aggs)
    )
    carryover = _compute_segment_carryover(
        _assign_segments(keyed.filter(has_key_in(keys, boundaries.hashes)), boundaries),
        keys,
        folds,
    )
    # Safe to broadcast at any input size: one row per hot-key segment, at most two per boundary.
    joined = join_null_safe(windowed, broadcast(carryover), segment_keys, "left")
    merged_aggs = {
        name: _merge_partial_aggregates(name, fold) for name, fold in folds.items()
    }
    return joined.withColumns(merged_aggs).drop(
        _SEGMENT_COLUMN, *local_aggs, *(f"_far_{name}" for name in folds)
    )


def _find_segment_boundaries(sample: DataFrame | None) -> _SegmentBoundaries | None:
    """Place a boundary wherever a single key spans a whole bucket of the sorted sample."""
    if sample is None:
        return None
    step = SAMPLES_PER_BUCKET
    is_boundary = (
        f"(place, i) -> i % {step} = 0 AND get(sorted, i - {step}).hash = place.hash"
    )
    result = (
        sample.agg(sort_array(collect_list(_SORT_KEY_COLUMN)).alias("sorted"))
        .selectExpr(f"filter(sorted, {is_boundary}) AS cuts")
        .selectExpr("to_json(cuts) AS points", "cuts.hash AS hashes")
        .first()
    )
    if not result.hashes:
        return None
    sort_key_type = sample.schema[_SORT_KEY_COLUMN].dataType.simpleString()
    points = from_json(lit(result.points), f"array<{sort_key_type}>")
    return _SegmentBoundaries(points, len(result.hashes), sorted(set(result.hashes)))


def _assign_segments(df: DataFrame, boundaries: _SegmentBoundaries) -> DataFrame:
    """Add a segment ID by counting boundaries at or before each row (binary search in codegen)."""
    df = df.withColumn(_SEGMENT_COLUMN, lit(0))
    segment = col(_SEGMENT_COLUMN)
    for power in reversed(range(boundaries.count.bit_length())):
        stride = 2**power
        reached_boundary = get(boundaries.points, segment + (stride - 1)) <= col(
            _SORT_KEY_COLUMN
        )
        df = df.withColumn(
            _SEGMENT_COLUMN, segment + when(reached_boundary, stride).otherwise(0)
        )
    return df


def _build_window_expr(
    fold: Fold, keys: Sequence[str], order: Sequence[Column]
) -> Column:
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort order and
    # use an unbounded-preceding frame instead.
    if fold.reach is WindowFrame.AFTER:
        order = [column.desc() for column in order]
    frame_ends = {
        WindowFrame.SO_FAR: Window.currentRow,
        WindowFrame.GROUP: Window.unboundedFollowing,
    }
    window = Window.partitionBy(*keys).orderBy(*order)
    frame = window.rowsBetween(
        Window.unboundedPreceding, frame_ends.get(fold.reach, -1)
    )
    return fold.aggregate(fold.value).over(frame)


def _compute_segment_carryover(
    segmented: DataFrame, keys: Sequence[str], folds: dict[str, Fold]
) -> DataFrame:
    """For each segment, aggregate every fold over the whole segments within its window frame."""
    summaries = segmented.groupBy(*keys, _SEGMENT_COLUMN).agg(
        *(
            _aggregate_segment(fold).alias(f"_own_{name}")
            for name, fold in folds.items()
        )
    )
    carryover_columns = []
    for name, fold in folds.items():
        segment_fold = (fold.before() if fold.reach is WindowFrame.SO_FAR else fold).on(
            col(f"_own_{name}")
        )
        carryover_columns.append(
            _build_window_expr(segment_fold, keys, [col(_SEGMENT_COLUMN)]).alias(
                f"_far_{name}"
            )
        )
    return summaries.select(*keys, _SEGMENT_COLUMN, *carryover_columns)


def _aggregate_segment(fold: Fold) -> Column:
    if fold.depends_on_order:
        return max_by(fold.value, when(fold.value.isNotNull(), col(_SORT_KEY_COLUMN)))
    return fold.aggregate(fold.value)


def _merge_partial_aggregates(name: str, fold: Fold) -> Column:
    local = col(f"_near_{name}")
    carryover = col(f"_far_{name}")
    return (
        coalesce(carryover, local)
        if fold.reach is WindowFrame.GROUP
        else fold.merge(local, carryover)
    )
