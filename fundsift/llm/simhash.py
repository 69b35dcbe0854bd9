"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct

from fundsift.llm.arrays import CHUNK_SIZE
from fundsift.llm.corpus import row_key, text_bytes, wrap_rows
from fundsift.llm.hamming_join import hamming_classes
from fundsift.operators.ranking import deduplicate_keep_last
from fundsift.operators.skew import repartition_small_scan
from fundsift.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, CHUNK_SIZE - 1), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column.

    A bit is set if it is set in over half of the XXH64 hashes of the word shingles. Text is
    lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text_bytes())


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``row_key``, its ``fingerprint`` and its group's canonical key, ``leader``."""
    texts = repartition_small_scan(docs.select("doc_id", "text"))
    fingerprinted = materialize(
        texts.select(row_key(), simhash(shingle_words).alias("fingerprint"))
    )
    sort_key = struct(isnull("row_key.doc_id").alias("nameless"), "row_key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = hamming_classes(distinct.select("fingerprint"), max_distance)

    components = materialize(
        distinct.join(roots, "fingerprint", "left").selectExpr(
            "fingerprint", "first", "coalesce(root, fingerprint) AS root"
        )
    )
    # Materialize both sides of the last two joins so that Spark can split skewed partitions.
    root_leaders = materialize(
        components.groupBy("root").agg(F.min("first")["row_key"].alias("leader"))
    )
    leaders = materialize(
        components.join(root_leaders, "root").select("fingerprint", "leader")
    )
    return fingerprinted.join(leaders, "fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``. The id
    of a connected component is its smallest ``doc_id``, or null if all of them are null. Null,
    empty and blank texts have fingerprint 0 and are matched like any other. A shared ``doc_id``
    does not connect rows. Other columns are ignored. Empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "row_key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by text hash.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    leaders = materialize(groups.select(col("leader").alias("row_key")).distinct())
    # Duplicate rows are reduced map-side before the shuffle, which the join then reuses.
    deduplicated = deduplicate_keep_last(wrap_rows(docs), ["row_key"], ["row_key"])
    return deduplicated.join(leaders, "row_key", "left_semi").select("row.*")
