"""File metadata on any file system that Spark supports (HDFS, object stores, local disks)."""

from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fundsift.session import changed_settings

_OPEN_COST_BYTES = 64 << 10
_LISTING_TASKS_PER_CORE = 4


def resolve_hadoop_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_relative_path(spark: SparkSession, folder: str, file_path: Column) -> Column:
    """Return a file's path relative to ``folder``, or its full path if ``folder`` is a glob."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    prefix = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    return substring_index(file_path, f"{prefix}/", -1)


def case_insensitive_glob(pattern: str) -> str:
    """Convert a lowercase glob pattern to a case-insensitive one."""
    return "".join(
        f"[{char}{char.upper()}]" if char.islower() else char for char in pattern
    )


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path from Spark, preserving literal ``+`` characters."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list many folders and read many small files per task.

    By default Spark starts a task for every folder, and one for every 32 files however small.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
    }
    return changed_settings(spark, settings)


def read_matching_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the non-empty files whose names match ``pattern`` as ``binaryFile`` rows."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )


def find_empty_files(files: DataFrame, pattern: str) -> DataFrame:
    """Return the ``path`` of each empty file, which :func:`read_matching_files` lists but skips."""
    spark = files.sparkSession
    hadoop = files.sparkSession._jvm.org.apache.hadoop
    # Concatenate in the JVM: fetching the names one by one would take minutes for a large folder.
    uris = hadoop.util.StringUtils.join("\n", files._jdf.inputFiles()).split("\n")
    uris_df = spark.createDataFrame(pa.table({"uri": uris}))
    path = regexp_replace(decode_path(uris_df.uri), "^([^/]*:)///", "$1/").alias("path")
    name_regex = hadoop.fs.GlobPattern.compile(pattern).pattern()
    matches_pattern = substring_index("path", "/", -1).rlike(
        rf"(?s)\A(?:{name_regex})\z"
    )
    paths = uris_df.select(path).filter(matches_pattern)
    return paths.join(files.select("path"), "path", "left_anti")


def find_skipped_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    loaded_files: DataFrame | None = None,
) -> DataFrame:
    """Return the ``file_name`` of each non-empty file in ``folder`` that a ``pattern`` read skips.

    Such a file has another extension, is in a subfolder, or is hidden by a leading ``_`` or dot.
    Pass the ``file_name`` of every file already read as ``loaded_files`` to avoid relisting them.
    """
    visible_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/[_.]{pattern}")
    hidden_paths = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
    paths = visible_files.select("path").union(
        spark.tvf.explode(lit(hidden_paths).cast("array<string>"))
    )
    file_name = get_relative_path(spark, folder, col("path")).alias("file_name")
    if loaded_files is None:
        loaded_files = read_matching_files(spark, folder, pattern).select(file_name)
    return paths.select(file_name).join(loaded_files, "file_name", "left_anti")


def build_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataStreamReader:
    """Build a file stream reader. Set at most one of the two micro-batch size limits."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    return reader.options(**{name: limit for name, limit in limits.items() if limit})


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def iter_input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each input file of ``df``."""
    spark = df.sparkSession
    for uri in df._jdf.inputFiles():
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        yield file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()
