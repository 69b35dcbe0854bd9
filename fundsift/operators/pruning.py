"""Prune irrelevant rows before a shuffle or sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from fundsift.operators.skew import key_hash

# The false positive rate is under 1% for up to ten million keys and rises gradually beyond that.
BLOOM_FILTER_WORDS = 1 << 22

_BLOOM_MASK_SQL = (
    "(1L << int(_hash >> 58)) | (1L << int(_hash >> 52)) | (1L << int(_hash >> 46))"
)


def _with_filter_bits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bloom_columns = {
        "_word": pmod("_hash", lit(BLOOM_FILTER_WORDS)),
        "_bits": expr(_BLOOM_MASK_SQL),
    }
    return df.withColumn("_hash", key_hash(keys)).withColumns(bloom_columns)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows with a null-safe match on all columns of ``keys_df``, plus some false positives.

    The keys are broadcast as a Bloom filter of at most ``BLOOM_FILTER_WORDS`` rows, so ``df`` is
    not shuffled and hot keys cause no skew.
    """
    words = _with_filter_bits(keys_df, keys_df.columns).groupBy(
        col("_word").alias("_set_word")
    )
    bloom_filter = broadcast(words.agg(bit_or("_bits").alias("_set_bits")))
    might_contain = expr("_word = _set_word AND (_bits & _set_bits) = _bits")
    filtered = _with_filter_bits(df, keys_df.columns).join(
        bloom_filter, might_contain, "left_semi"
    )
    return filtered.drop("_hash", "_word", "_bits")
