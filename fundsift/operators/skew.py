"""Hot key detection and salted joins.

Work is measured in *buckets*: the input divided by a small multiple of the shuffle partition
count. A key with more than one bucket of rows is hot. Hot keys are detected from a small sample,
which only affects partitioning and never changes a result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fundsift.session import get_shuffle_partitions
from fundsift.sources.files import iter_input_file_sizes

MIN_BUCKET_ROWS_SETTING = "spark.fundsift.minRowsPerShare"
MIN_ROWS_PER_BUCKET = 20_000
BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 16_384
SAMPLES_PER_BUCKET = 32

SALT_COLUMN = "_lane"

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key. At worst, a collision splits a small key needlessly."""
    return xxhash64(lit(0), *keys)


def has_key_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that is true when the row's :func:`key_hash` is in ``hashes``."""
    return key_hash(keys).isin(list(hashes))


def get_min_rows_per_bucket(spark: SparkSession, row_weight: int = 1) -> int:
    """Return the minimum bucket size for rows that each cost ``row_weight`` times a payment row."""
    return max(
        1,
        int(spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(MIN_ROWS_PER_BUCKET)))
        // row_weight,
    )


def sample_buckets(
    df: DataFrame, row_count: int | None = None, row_weight: int = 1
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_BUCKET`` rows per bucket; ``None`` if too small to split."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    target_buckets = min(
        BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), MAX_BUCKETS
    )
    num_buckets = min(
        target_buckets, row_count // get_min_rows_per_bucket(spark, row_weight)
    )
    if num_buckets < 2:
        return None
    return df.sample(
        fraction=min(1.0, num_buckets * SAMPLES_PER_BUCKET / row_count), seed=0
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys (at most ``MAX_BUCKETS``) and their number of salt values, ``lanes``."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    lanes: int = 1

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        row_weight: int = 1,
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df``. Even an approximate ``row_count`` saves a scan."""
        sample = sample_buckets(
            df.select(key_hash(keys).alias("hash")), row_count, row_weight
        )
        if sample is None:
            return cls(tuple(keys))
        hot_key_counts = dict(
            sample.groupBy("hash")
            .count()
            .filter(f"count > {SAMPLES_PER_BUCKET}")
            .collect()
        )
        num_salts = max(hot_key_counts.values(), default=0) // SAMPLES_PER_BUCKET + 1
        return cls(tuple(keys), tuple(sorted(hot_key_counts)), num_salts)

    def _lanes(self) -> Column:
        return when(has_key_in(self.keys, self.hashes), self.lanes).otherwise(1)

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT_COLUMN] if self.hashes else list(self.keys)

    def scatter(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt hot keys by hashing the ``spread_by`` columns, which should vary within a key."""
        if not self.hashes:
            return df
        return df.withColumn(SALT_COLUMN, pmod(F.hash(*spread_by), self._lanes()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if not self.hashes:
            return lookup
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._lanes() - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Perform a salted, null-safe join to ``lookup``, which must have one row per key."""
        salted = self.scatter(df, spread_by)
        return join_null_safe(salted, self.replicate(lookup), self.join_keys, how).drop(
            SALT_COLUMN
        )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe, many-to-one join, salting the hot keys of ``df``.

    Adaptive execution does not split a skewed join whose other side is an aggregate on the same
    key, which a lookup usually is. It still broadcasts the lookup if that turns out to be small.
    """
    return HotKeys.find(df, keys).join(df, lookup, spread_by, how)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def repartition_small_scan(
    df: DataFrame, max_partitions: float = math.inf
) -> DataFrame:
    """Repartition a small scan before an expensive per-row step. Large scans are unchanged.

    A small table has too few splits to use all cores. Only file sizes are inspected, so no Spark
    job runs. A DataFrame that is not file-backed has no known size and is returned unchanged.
    """
    if df.isStreaming:
        return df
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, max_partitions
    )
    num_splits = 0
    for size in iter_input_file_sizes(df):
        num_splits += math.ceil(size / _MIN_SPLIT_BYTES)
        if num_splits >= num_partitions:
            return df
    return df.repartition(num_partitions) if num_splits else df
