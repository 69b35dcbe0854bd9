"""Find obsolete warehouse directories. Deletion is left to the owner's retention policy."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fundsift.sources.files import get_folder_size, resolve_hadoop_path
from fundsift.sources.warehouse import VersionedFolder, Warehouse

_COLUMNS = {"folder": pa.string(), "reason": pa.string(), "bytes": pa.int64()}
# Outputs are stored under the warehouse root, the round-trip directory or a delivery directory.
_OUTPUT_PATTERNS = ("*", "*/*", "*/*/*")


def _iter_versioned_folders(warehouse: Warehouse) -> Iterator[VersionedFolder]:
    for pattern in _OUTPUT_PATTERNS:
        file_system, commit_log_glob = resolve_hadoop_path(
            warehouse.spark, warehouse.path(f"{pattern}/_commits")
        )
        for file_status in file_system.globStatus(commit_log_glob):
            yield VersionedFolder(
                warehouse.spark, file_status.getPath().getParent().toString()
            )


def find_removable_folders(warehouse: Warehouse) -> DataFrame:
    """Return the ``folder``, ``reason`` and size in ``bytes`` of each removable directory.

    Deleting these ``superseded`` versions and ``unfinished`` writes does not change the rows
    visible to readers, but is only safe while no job is running.
    """
    rows = [
        dict(zip(_COLUMNS, (path, reason, get_folder_size(warehouse.spark, path))))
        for versioned_folder in _iter_versioned_folders(warehouse)
        for reason, paths in (
            ("superseded", versioned_folder.superseded_folders()),
            ("unfinished", versioned_folder.unfinished_folders()),
        )
        for path in paths
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(_COLUMNS))
    )
