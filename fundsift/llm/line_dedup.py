"""Incremental line-level deduplication across documents, with support for inserts and deletes.

A line's *key* is the line with surrounding whitespace stripped and ASCII letters lowercased, stored
as a 128-bit hash in ``high`` and ``low``. A :class:`LineIndex` tracks exactly which documents
contain each key, and its cuckoo filters hold the keys found in at least two. The filters rule out
most lines before the lookup. Matches are verified against the exact counts, so a false positive
costs an extra lookup but never removes a line.

Texts are never modified in place: after a document is deleted from the index, lines dropped from
other documents because of it are restored the next time the index is applied.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    split,
    transform,
    when,
)

from fundsift.functions.columns import zero_if_null
from fundsift.llm.arrays import split_batches
from fundsift.llm.corpus import ROW_KEY_TYPE, doc_id, row_key, text_bytes, wrap_rows
from fundsift.llm.cuckoo import FILTER_SCHEMA, ShardedFilter
from fundsift.llm.lambdas import let
from fundsift.operators.skew import join_lookup
from fundsift.session import get_shuffle_partitions
from fundsift.sources.scratch import materialize
from fundsift.sources.tables import create_empty_df, create_single_row_df
from fundsift.sources.warehouse import VersionedFolder

MIN_CHARS = 10

_LINE_KEY_COLUMNS = ["high", "low"]
_LINE_SCHEMA = f"row_key {ROW_KEY_TYPE}, line_no int, high bigint, low bigint"
_REFERENCE_SCHEMA = "high bigint, low bigint, doc_id bigint"
_COUNT_SCHEMA = "high bigint, low bigint, holders bigint, first_holder bigint"


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``row_key``, ``line_no`` and hash for normalized lines of at least ``min_chars``."""
    for batch in split_batches(batches):
        positions, digests = [], bytearray()
        for row, text in enumerate(batch["text"].to_pylist()):
            for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    positions.append((row, line_no))
                    digests += xxhash.xxh3_128_digest(key)
        rows, line_nos = np.array(positions, np.int32).reshape(-1, 2).T
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        columns = [batch["row_key"].take(rows), line_nos, high, low]
        yield pa.record_batch(columns, names=["row_key", "line_no", *_LINE_KEY_COLUMNS])


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return when(drop_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )


def _line_count(text: Column) -> Column:
    newline_count = octet_length(text) - octet_length(F.replace(text, lit("\n")))
    return zero_if_null(newline_count).cast("bigint") + 1


@dataclass(frozen=True)
class LineIndex:
    """Immutable inverted index from lines to documents. Updates return a new index.

    Rows with the same ``doc_id`` count as one document. A row with a null ID is never indexed, as
    it could not be deleted later, but lines shared by indexed documents are still removed from it.
    """

    references: DataFrame
    counts: DataFrame
    repeated: ShardedFilter
    min_chars: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_chars: int = MIN_CHARS, shards: int | None = None
    ) -> "LineIndex":
        """Create an empty index for keys of at least ``min_chars`` code points.

        ``shards`` defaults to the number of shuffle partitions.
        """
        filters_df = create_empty_df(spark, FILTER_SCHEMA)
        return cls(
            create_empty_df(spark, _REFERENCE_SCHEMA),
            create_empty_df(spark, _COUNT_SCHEMA),
            ShardedFilter(filters_df, shards or get_shuffle_partitions(spark)),
            min_chars,
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. This operation is idempotent."""
        texts_df = docs.filter("doc_id IS NOT NULL").select(row_key(), text_bytes())
        lines_df = texts_df.mapInArrow(
            partial(_hash_lines, self.min_chars), _LINE_SCHEMA
        )
        references_df = lines_df.select(*_LINE_KEY_COLUMNS, "row_key.doc_id").distinct()
        added_df = materialize(
            references_df.join(
                self.references, [*_LINE_KEY_COLUMNS, "doc_id"], "left_anti"
            )
        )
        updates_df = (
            added_df.groupBy(*_LINE_KEY_COLUMNS)
            .agg(count("*").alias("added"), F.min("doc_id").alias("first_added"))
            .join(self.counts, _LINE_KEY_COLUMNS, "left")
            .selectExpr(
                *_LINE_KEY_COLUMNS,
                "coalesce(holders, 0) + added AS holders",
                "least(first_holder, first_added) AS first_holder",
                "coalesce(holders, 0) AS held_before",
            )
        )
        return self._changed(self.references.unionByName(added_df), updates_df)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Their texts are not required."""
        deleted_ids_df = materialize(doc_ids.select(doc_id()).distinct())
        affected_df = (
            self.references.join(deleted_ids_df, "doc_id", "left_semi")
            .select(*_LINE_KEY_COLUMNS)
            .distinct()
        )
        affected_df = materialize(affected_df.join(self.counts, _LINE_KEY_COLUMNS))
        remaining_df = self.references.join(deleted_ids_df, "doc_id", "left_anti")
        new_counts_df = (
            remaining_df.join(affected_df, _LINE_KEY_COLUMNS, "left_semi")
            .groupBy(*_LINE_KEY_COLUMNS)
            .agg(count("*").alias("staying"), F.min("doc_id").alias("first_staying"))
        )
        updates_df = affected_df.join(
            new_counts_df, _LINE_KEY_COLUMNS, "left"
        ).selectExpr(
            *_LINE_KEY_COLUMNS,
            "coalesce(staying, 0) AS holders",
            "first_staying AS first_holder",
            "holders AS held_before",
        )
        return self._changed(remaining_df, updates_df)

    def _changed(self, references_df: DataFrame, updates_df: DataFrame) -> "LineIndex":
        updates_df = materialize(updates_df)
        upserts_df = updates_df.filter("holders > 0").drop("held_before")
        counts_df = self.counts.join(
            updates_df, _LINE_KEY_COLUMNS, "left_anti"
        ).unionByName(upserts_df)
        filter_changes_df = updates_df.filter("(holders > 1) != (held_before > 1)")
        duplicate_filter = self.repeated.updated(
            filter_changes_df.selectExpr(*_LINE_KEY_COLUMNS, "holders > 1 AS joins"),
            counts_df.filter("holders > 1").select(*_LINE_KEY_COLUMNS),
        )
        return replace(
            self, references=references_df, counts=counts_df, repeated=duplicate_filter
        )

    def apply(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """Deduplicate shared lines, keeping each in the document with the smallest ``doc_id``.

        Returns every row with its deduplicated ``text``. ``with_counts`` adds or replaces
        ``n_lines`` (the original line count) and ``n_dropped``. A null or empty text counts as one
        empty line and is unchanged. Lines repeated only within a single document are kept.
        """
        texts_df = docs.select(row_key(), text_bytes())
        hash_lines = partial(_hash_lines, self.min_chars)
        candidates_df = materialize(
            self.repeated.likely_members(texts_df, hash_lines, _LINE_SCHEMA)
        )
        duplicates_df = self.counts.filter("holders > 1")
        dropped_df = (
            join_lookup(
                candidates_df,
                duplicates_df,
                _LINE_KEY_COLUMNS,
                ["row_key", "line_no"],
                "inner",
            )
            .filter("NOT row_key.doc_id <=> first_holder")
            .groupBy("row_key")
            .agg(collect_set("line_no").alias("dropped"))
        )
        joined_df = wrap_rows(docs).join(materialize(dropped_df), "row_key", "left")
        text = col("row.text")
        row = col("row").withField("text", _remove_lines(text, col("dropped")))
        if with_counts:
            row = row.withField("n_lines", _line_count(text))
            row = row.withField(
                "n_dropped", zero_if_null(array_size("dropped")).cast("bigint")
            )
        return joined_df.select(inline(array(row)))

    def save(self, folder: VersionedFolder) -> None:
        """Save the index as a single version so that its tables are updated atomically."""
        settings = {
            "shards": lit(self.repeated.shards),
            "min_chars": lit(self.min_chars),
        }

        def write(path: str) -> None:
            self.references.write.parquet(f"{path}/references")
            self.counts.write.parquet(f"{path}/counts")
            self.repeated.filters.write.parquet(f"{path}/filters")
            create_single_row_df(folder.spark, **settings).write.parquet(
                f"{path}/settings"
            )

        folder.publish(write)

    @classmethod
    def load(cls, folder: VersionedFolder) -> "LineIndex":
        """Load the latest version of the index from ``folder``."""
        path = folder.latest_folder()
        references_df, counts_df, filters_df, settings_df = (
            folder.spark.read.parquet(f"{path}/{name}")
            for name in ("references", "counts", "filters", "settings")
        )
        shards, min_chars = settings_df.first()
        return cls(
            references_df, counts_df, ShardedFilter(filters_df, shards), min_chars
        )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, with_counts: bool = True
) -> DataFrame:
    """Index a whole corpus and deduplicate its lines; see :meth:`LineIndex.apply`."""
    return (
        LineIndex.empty(docs.sparkSession, min_chars)
        .insert(docs)
        .apply(docs, with_counts)
    )
