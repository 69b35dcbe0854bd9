"""Versioned job outputs with atomic commits, stored as plain files.

Every write goes to a new version folder and is committed by creating an empty marker file with
the same name::

    payments/_commits/0000000/0000000002-full-5f1c09aa
    payments/0000000002-full-5f1c09aa/part-....parquet

An interrupted job leaves the last committed version in place, and readers never see a partial
update. Writes never delete data: retention of superseded records is a compliance decision. Each
output supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, struct, xxhash64

from fundsift.session import run_concurrently
from fundsift.sources.files import create_marker, get_folder_size, list_names
from fundsift.sources.scratch import new_scratch_path
from fundsift.sources.tables import create_empty_df

MAX_PARTS = 32
LOOKUP_BUCKETS = 32

_FULL = "full"
_PART = "part"
_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "_bucket"
_MARKERS_PER_PAGE = 1_000
# Captures a version's number and label. The label "from7" marks a compaction of versions 7 onward.
_VERSION_NAME_PATTERN = re.compile(r"(\d{10})-(full|part\d*|from(\d+))-[0-9a-f]{8}")


def _get_start_version(name: str) -> int:
    """Return the earliest version number that the named version covers."""
    version, label, compacted_from = _VERSION_NAME_PATTERN.fullmatch(name).groups()
    return 0 if label == _FULL else int(compacted_from or version)


class VersionedFolder:
    """An output of any file format: the latest full snapshot plus the parts added since."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _commits(self) -> Iterator[str]:
        """Yield active versions, newest first, without listing superseded commit log pages."""
        log_dir = f"{self.path}/_commits"
        compacted_from = float("inf")
        for page in reversed(list_names(self.spark, log_dir)):
            if int(page) * _MARKERS_PER_PAGE < compacted_from:
                for name in reversed(list_names(self.spark, f"{log_dir}/{page}")):
                    if int(name.split("-")[0]) < compacted_from:
                        yield name
                        compacted_from = _get_start_version(name)

    def _next_version(self) -> int:
        return int(next(self._commits(), "0").split("-")[0]) + 1

    def _commit(self, write: Callable[[str], None], label: str) -> str:
        version = self._next_version()
        name = f"{version:010d}-{label}-{uuid4().hex[:8]}"
        write(f"{self.path}/{name}")
        create_marker(
            self.spark,
            f"{self.path}/_commits/{version // _MARKERS_PER_PAGE:07d}/{name}",
        )
        return f"{self.path}/{name}"

    def _merge_beyond(
        self, max_parts: int, compact: Callable[[list[str], str], None]
    ) -> None:
        """Above ``max_parts`` versions, compact the newer half and older ones of similar size.

        A large old version is rewritten only once newer data amounts to at least half its size.
        """
        names = list(self._commits())
        if len(names) > max_parts:
            folders = [f"{self.path}/{name}" for name in names]
            sizes = [get_folder_size(self.spark, folder) for folder in folders]
            count = len(names) // 2 + 1
            while count < len(names) and sizes[count] <= 2 * sum(sizes[:count]):
                count += 1
            label = f"from{_get_start_version(names[count - 1])}"
            self._commit(lambda target: compact(folders[:count], target), label)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._commits())

    def publish(self, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new folder, commit it as a full snapshot and return its path."""
        return self._commit(write, _FULL)

    def current_folders(self) -> list[str]:
        """Return the folders of the active versions, newest first."""
        if folders := [f"{self.path}/{name}" for name in self._commits()]:
            return folders
        raise FileNotFoundError(f"nothing has been written to {self.path} yet")

    def latest_folder(self) -> str:
        """Return the folder of the latest committed version."""
        return self.current_folders()[0]

    def _unused_folders(self, finished: bool) -> list[str]:
        log_dir = f"{self.path}/_commits"
        pages = (
            list_names(self.spark, f"{log_dir}/{page}")
            for page in list_names(self.spark, log_dir)
        )
        committed = set().union(*pages)
        active = set(self._commits())
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch, list_names(self.spark, self.path)
        )
        unused = (
            name
            for name in names
            if name not in active and (name in committed) == finished
        )
        return [f"{self.path}/{name}" for name in unused]

    def superseded_folders(self) -> list[str]:
        """Return committed folders that no new reader needs, for a retention job to archive."""
        return self._unused_folders(finished=True)

    def unfinished_folders(self) -> list[str]:
        """Return the uncommitted folders of failed or in-progress writes."""
        return self._unused_folders(finished=False)


class Table(VersionedFolder):
    """A Parquet table that supports full overwrites and appends.

    With a ``schema``, a table that was never written reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if self.schema is None:
            return self.spark.read.parquet(*self.current_folders())
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.current_folders())

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``verify`` checks the written rows before the commit; if it raises, the table is unchanged.
        """
        reader = self.spark.read.schema(df.schema)

        def write_and_verify(folder: str) -> None:
            df.write.parquet(folder)
            if verify:
                verify(reader.parquet(folder))

        return reader.parquet(self.publish(write_and_verify))

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest commit if it was an append, otherwise ``None``."""
        match = re.search(rf"-{_PART}(\d+)-", next(self._commits(), ""))
        return match and int(match[1])

    def append_once(
        self, df: DataFrame, batch_id: int, max_parts: int = MAX_PARTS
    ) -> None:
        """Append a batch idempotently, skipping the write if the latest commit has its ID."""
        if self.last_batch() != batch_id:
            read = self.spark.read.parquet
            self._merge_beyond(
                max_parts, lambda parts, target: read(*parts).write.parquet(target)
            )
            self._commit(df.write.parquet, f"{_PART}{batch_id}")
        else:
            # Streaming state only advances when the micro-batch is evaluated.
            df.write.format("noop").mode("append").save()


@dataclass
class KeyedTable(VersionedFolder):
    """A merge-on-read Parquet table with upserts by key. Key comparison is null-safe.

    An upsert writes only its own rows, and reads take each key's rows from the latest version
    that has the key. With ``precedence``, the highest value of that column wins instead,
    regardless of upsert order. ``buckets`` hash-partitions the files by the first key.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: str | None = None
    buckets: int | None = None
    max_parts: int = MAX_PARTS

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.buckets)).alias(_BUCKET_COLUMN)

    def _save(self, df: DataFrame, folder: str) -> None:
        if not self.buckets:
            return df.write.parquet(folder)
        bucketed_df = df.select("*", self._bucket()).hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(folder)
        if not any(
            name.startswith(_BUCKET_COLUMN) for name in list_names(self.spark, folder)
        ):
            df.limit(0).write.parquet(f"{folder}/{_BUCKET_COLUMN}=0")

    def _write(self, df: DataFrame, label: str) -> DataFrame:
        versioned_df = df.withColumn(
            _VERSION_COLUMN, lit(self._next_version()).cast("bigint")
        )
        folder = self._commit(lambda target: self._save(versioned_df, target), label)
        return self.spark.read.schema(df.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        order_by = [desc(name) for name in (self.precedence, _VERSION_COLUMN) if name]
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(*order_by))
        return df.withColumn("_age", rank).filter("_age = 1").drop("_age")

    def read_versions(self, folders: Sequence[str] = ()) -> DataFrame:
        """Read ``folders`` (by default, all active versions), including superseded rows."""
        return self.spark.read.parquet(
            *folders or self.current_folders(), recursiveFileLookup=True
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``matching``.

        ``matching`` must include the first key column. Only the files in its buckets are read.
        """
        folders = self.current_folders()
        df = self.read_versions(folders)
        if matching is not None:
            if self.buckets:
                bucket_rows = matching.select(self._bucket()).distinct().collect()
                partition_dir = expr("split_part(_metadata.file_path, '/', -2)")
                df = df.filter(
                    partition_dir.isin(
                        [f"{_BUCKET_COLUMN}={bucket}" for (bucket,) in bucket_rows]
                    )
                )
            join_keys = matching.select(
                struct(*matching.columns).alias("_wanted")
            ).distinct()
            df = df.join(
                join_keys, struct(*matching.columns) == col("_wanted"), "left_semi"
            )
        return (self._newest(df) if len(folders) > 1 else df).drop(_VERSION_COLUMN)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing all rows with a matching key, and return the written rows."""
        stored_df = self._write(df, _PART)
        self._merge_beyond(
            self.max_parts,
            lambda parts, target: self._save(
                self._newest(self.read_versions(parts)), target
            ),
        )
        return stored_df


@dataclass(frozen=True)
class Warehouse:
    """The root folder for named job outputs."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts as long as the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def folder(self, name: str) -> VersionedFolder:
        """Return a folder for a non-table output, such as a report, an export or a model."""
        return VersionedFolder(self.spark, self.path(name))

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, keys: Sequence[str], precedence: str | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), keys, precedence)

    def lookup_table(
        self, name: str, keys: Sequence[str], precedence: str | None = None
    ) -> KeyedTable:
        """Return a bucketed keyed table for looking up the accounts in each micro-batch."""
        return KeyedTable(self.spark, self.path(name), keys, precedence, LOOKUP_BUCKETS)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return the written rows by table name."""

        def replace_table(name: str) -> DataFrame:
            return self.table(name).replace(tables[name])

        return dict(zip(tables, run_concurrently(self.spark, replace_table, tables)))
