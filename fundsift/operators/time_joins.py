"""As-of joins and time-window aggregates that avoid a per-key cross join.

*Probes* (the left side) are matched to *events* with the same key. Both need a non-null
``txn_time`` and a unique ``txn_id``. They are unioned, sorted and evaluated with running
aggregates, so an account with a billion payments costs a distributed sort, not a quadratic join.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from fundsift.functions.times import interval, time_bucket
from fundsift.operators.folds import Fold, last_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.pruning import bloom_prefilter
from fundsift.sources.scratch import materialize_counted

_IS_PROBE = "_probe"
_IS_SHIFTED = "_is_echo"


def with_time_shifted_copies(
    df: DataFrame, span: timedelta
) -> tuple[DataFrame, Column]:
    """Return the rows plus copies shifted ``span`` later, and a predicate matching the copies."""
    is_shifted = col(_IS_SHIFTED)
    txn_time = col("txn_time")
    duplicated = df.withColumn(_IS_SHIFTED, expr("explode(array(false, true))"))
    shifted_time = when(is_shifted, txn_time + interval(span)).otherwise(txn_time)
    return duplicated.withColumn("txn_time", shifted_time), is_shifted


def _select_fold_inputs(
    events: DataFrame, keys: Sequence[str], folds: dict[str, Fold]
) -> DataFrame:
    values = (fold.value.alias(f"_value_{name}") for name, fold in folds.items())
    return events.select(*keys, "txn_time", "txn_id", *values)


def _union_probes_and_events(probes: DataFrame, events: DataFrame) -> DataFrame:
    tagged_probes = probes.withColumn(_IS_PROBE, lit(True))
    return tagged_probes.unionByName(
        events.withColumn(_IS_PROBE, lit(False)), allowMissingColumns=True
    )


def join_as_of(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct column holding the latest same-key event strictly before each probe.

    Timestamp ties are broken by the highest ``txn_id``. The struct is null if no event matches.
    """
    event_struct = struct(*(column for column in events.columns if column not in keys))
    combined = _union_probes_and_events(
        probes, events.select(*keys, "txn_time", "txn_id", event_struct.alias("_event"))
    )
    order = ["txn_time", ~col(_IS_PROBE), "txn_id"]
    windowed = with_window_aggregates(
        combined, keys, order, **{output_col: last_of("_event")}
    )
    return windowed.filter(_IS_PROBE).select(*probes.columns, output_col)


def aggregate_trailing_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    span: timedelta,
    includes: Literal["start", "end"],
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregating the events in the ``span`` ending at the probe's time.

    ``includes`` selects the inclusive bound. Time is divided into buckets of length ``span``, so a
    window covers the end of one bucket and the start of the next. Every event therefore appears
    twice: at its own time, and at its expiry time in the next bucket. Within a probe's bucket, its
    window consists of the events that occur before it plus those that expire after it.
    """
    event_copies, is_expiry = with_time_shifted_copies(
        _select_fold_inputs(events, keys, folds), span
    )
    combined = _union_probes_and_events(probes, event_copies).withColumn(
        "_block", time_bucket("txn_time", span)
    )

    partial_folds = {}
    for name, fold in folds.items():
        value = col(f"_value_{name}")
        partial_folds[f"_new_{name}"] = fold.on(when(~is_expiry, value))
        partial_folds[f"_old_{name}"] = fold.on(when(is_expiry, value)).after()
    tiebreaker = col(_IS_PROBE) if includes == "end" else ~col(_IS_PROBE)
    windowed = with_window_aggregates(
        combined, [*keys, "_block"], ["txn_time", tiebreaker, "txn_id"], **partial_folds
    )
    results = {
        name: fold.merge(col(f"_new_{name}"), col(f"_old_{name}"))
        for name, fold in folds.items()
    }
    return (
        windowed.filter(_IS_PROBE)
        .withColumns(results)
        .select(*probes.columns, *results)
    )


def aggregate_leading_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    span: timedelta,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregating the events in ``(probe time, probe time + span]``.

    Optimized for few probes and many events. Time is bucketed as in
    :func:`aggregate_trailing_window`, but here the probe is duplicated, once per window bound, and
    its two partial results are merged. Events in buckets with no probe are pruned during the scan.
    """
    bucket = time_bucket("txn_time", span)
    probe_bounds, is_window_end = with_time_shifted_copies(probes, span)
    probe_bounds = probe_bounds.withColumn("_block", bucket)
    event_values = _select_fold_inputs(events, keys, folds).withColumn("_block", bucket)
    candidate_events = bloom_prefilter(
        event_values, probe_bounds.select(*keys, "_block")
    )
    combined, count = materialize_counted(
        _union_probes_and_events(probe_bounds, candidate_events)
    )

    partial_folds, results = {}, []
    for name, fold in folds.items():
        start_col = f"_opening_{name}"
        end_col = f"_closing_{name}"
        partial_folds[end_col] = fold.on(col(f"_value_{name}"))
        partial_folds[start_col] = partial_folds[end_col].after()
        partial_result = when(is_window_end, col(end_col)).otherwise(col(start_col))
        results.append(fold.aggregate(partial_result).alias(name))
    return (
        with_window_aggregates(
            combined,
            [*keys, "_block"],
            ["txn_time", _IS_PROBE, "txn_id"],
            rough_count=count,
            **partial_folds,
        )
        .filter(_IS_PROBE)
        .groupBy(probes.drop("txn_time").columns)
        .agg(F.min("txn_time").alias("txn_time"), *results)
        .select(*probes.columns, *folds)
    )
