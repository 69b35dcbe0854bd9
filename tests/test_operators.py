"""Tests that generic operators match brute-force results and distribute hot keys across partitions."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, spark_partition_id

from fundsift.operators import ranking, time_joins
from fundsift.operators.folds import (
    last_of,
    max_of,
    min_of,
    previous_row,
    row_count,
    sum_of,
)
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.pruning import bloom_prefilter
from fundsift.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    broadcast_if_small,
    join_lookup,
    repartition_small_scan,
)
from tests.support.compare import assert_rows
from tests.support.tables import time_at, make_df

pytestmark = pytest.mark.usefixtures("small_shares")

SCHEMA = "txn_id bigint, key string, txn_time timestamp_ntz, value bigint"
WINDOW_DURATION = timedelta(hours=5)


def _make_random_rows() -> list[tuple]:
    rng = Random(3)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{n}" for n in range(20)]
    values = [None] * 60 + list(range(-20, 40))
    timestamps = [time_at(hours=hour) for hour in [7] * 40 + list(range(40))]
    return [(n, *map(rng.choice, (keys, timestamps, values))) for n in range(600)]


ROWS = _make_random_rows()


def _aggregate_values(agg_fn, rows):
    values = [row[3] for row in rows if row[3] is not None]
    return agg_fn(values) if values else None


def _get_rows_with_same_key(row):
    return sorted(
        (other for other in ROWS if other[1] == row[1]), key=lambda r: (r[2], r[0])
    )


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, SCHEMA)


def test_window_aggregates_match_brute_force_for_every_frame(rows):
    result_df = with_window_aggregates(
        rows,
        ["key"],
        ["txn_time", "txn_id"],
        number=row_count(),
        so_far=sum_of("value"),
        low_before=min_of("value").before(),
        high_after=max_of("value").after(),
        overall=sum_of("value").of_group(),
        filled=last_of("value"),
        previous=previous_row("value"),
    )
    expected = []
    for row in ROWS:
        group = _get_rows_with_same_key(row)
        index = group.index(row)
        preceding = group[:index]
        cumulative = group[: index + 1]
        following = group[index + 1 :]
        aggregates = (
            _aggregate_values(sum, cumulative),
            _aggregate_values(min, preceding),
            _aggregate_values(max, following),
            _aggregate_values(sum, group),
        )
        previous = (preceding[-1][3],) if preceding else None
        expected.append(
            (
                *row,
                index + 1,
                *aggregates,
                _aggregate_values(lambda v: v[-1], cumulative),
                previous,
            )
        )
    assert_rows(result_df, expected)


def test_window_aggregates_distribute_single_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "id", "'hot' AS key", "sha2(string(id), 512) AS ballast"
    )
    numbered_df = with_window_aggregates(df, ["key"], ["id"], number=row_count())
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("number") == col("id") + 1).alias("right"), F.max("ballast")
    )
    partition_sizes = [row.right for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3


def test_order_dependent_aggregate_rejects_following_frame():
    with pytest.raises(ValueError, match="look back"):
        last_of("value").after()


def test_only_hot_keys_are_salted(rows):
    salted_df = HotKeys.find(rows, ["key"]).scatter(rows, ["txn_id"])
    salt_counts = dict(
        salted_df.groupBy("key").agg(count_distinct(SALT_COLUMN)).collect()
    )
    assert salt_counts.pop("hot") > 5
    assert salt_counts.pop(None) > 5
    assert set(salt_counts.values()) == {1}


def test_join_lookup_preserves_rows_and_matches_null_keys(spark, rows):
    names_by_key = {"hot": "H", None: "N", "k1": "one", "unused": "U"}
    lookup_df = make_df(spark, names_by_key.items(), "key string, name string")
    joined_df = join_lookup(rows, lookup_df, ["key"], spread_by=["txn_id"])
    assert_rows(joined_df, [(*row, names_by_key.get(row[1])) for row in ROWS])


def test_broadcast_hint_is_skipped_above_row_limit(rows):
    assert broadcast_if_small(rows, len(ROWS) - 1) is rows
    assert broadcast_if_small(rows, len(ROWS)) is not rows


def test_repartitions_only_file_scans_with_fewer_splits_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    single_file_path = str(tmp_path / "one 100% file")
    multi_file_path = str(tmp_path / "many")
    spark.range(1_000, numPartitions=1).write.parquet(single_file_path)
    spark.range(1_000, numPartitions=num_cores).write.parquet(multi_file_path)
    repartitioned_df = repartition_small_scan(spark.read.parquet(single_file_path))
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == num_cores
    for unchanged_df in (
        spark.read.parquet(multi_file_path),
        spark.range(1_000, numPartitions=1),
    ):
        assert repartition_small_scan(unchanged_df) is unchanged_df


def test_repartition_small_scan_does_not_execute_upstream_plan(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    failing_df = spark.read.parquet(str(tmp_path / "rows")).filter(
        "raise_error(string(id)) IS NULL"
    )
    assert repartition_small_scan(failing_df.distinct()).columns == ["id"]


@pytest.mark.parametrize(
    ("includes", "covers"),
    [
        ("start", lambda age: timedelta(0) < age <= WINDOW_DURATION),
        ("end", lambda age: timedelta(0) <= age < WINDOW_DURATION),
    ],
)
def test_trailing_window_matches_brute_force(rows, includes, covers):
    aggregates = {"total": sum_of("value"), "high": max_of("value")}
    result_df = time_joins.aggregate_trailing_window(
        rows.drop("value"), rows, ["key"], WINDOW_DURATION, includes, **aggregates
    )
    windows = (
        [e for e in _get_rows_with_same_key(row) if covers(row[2] - e[2])]
        for row in ROWS
    )
    assert_rows(
        result_df,
        [
            (*r[:3], _aggregate_values(sum, w), _aggregate_values(max, w))
            for r, w in zip(ROWS, windows)
        ],
    )


def test_leading_window_matches_brute_force(rows):
    aggregates = {"total": sum_of("value"), "low": min_of("value")}
    result_df = time_joins.aggregate_leading_window(
        rows.drop("value"), rows, ["key"], WINDOW_DURATION, **aggregates
    )
    windows = (
        [
            e
            for e in _get_rows_with_same_key(row)
            if row[2] < e[2] <= row[2] + WINDOW_DURATION
        ]
        for row in ROWS
    )
    assert_rows(
        result_df,
        [
            (*r[:3], _aggregate_values(sum, w), _aggregate_values(min, w))
            for r, w in zip(ROWS, windows)
        ],
    )


def test_as_of_join_excludes_events_with_equal_timestamp(rows):
    result_df = time_joins.join_as_of(rows.drop("value"), rows, ["key"], "event")
    prior_event_ids = (
        [None, *(e[0] for e in _get_rows_with_same_key(row) if e[2] < row[2])]
        for row in ROWS
    )
    expected = [(row[0], ids[-1]) for row, ids in zip(ROWS, prior_event_ids)]
    assert_rows(result_df.select("txn_id", "event.txn_id"), expected)


def test_rank_leaves_gaps_after_ties(spark):
    counts_df = make_df(spark, enumerate([5, 3, 3, 1]), "id bigint, cases bigint")
    ranked_df = ranking.rank_with_ties(counts_df, "cases", ["id"], "rank")
    assert_rows(ranked_df.select("cases", "rank"), [(5, 1), (3, 2), (3, 2), (1, 4)])


@pytest.mark.parametrize("size", [1, 2, 150, 20_000])
def test_low_quantile_is_exact(spark, size):
    values = np.random.default_rng(size).normal(size=size).round(3)
    df = make_df(spark, enumerate(values.tolist()), "id bigint, value double")
    actual = ranking.compute_low_quantile(df, "value", "id", 0.01)
    assert actual == pytest.approx(np.quantile(values, 0.01))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id % 10000, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 1000")
    filtered_df = bloom_prefilter(df, keys_df)
    assert filtered_df.filter("key IS NULL OR key < 1000").count() == 5_000
    assert filtered_df.count() < 5_020
