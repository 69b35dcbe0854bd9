"""Publish multiple named result sets to a single table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundsift.operators.stacking import union_with_source
from fundsift.sources.warehouse import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedLists:
    """The published rows of all result sets, with row counts keyed by result set name."""

    rows: DataFrame
    counts: dict[str, int]

    def lists(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each result set, keyed by name."""
        name_column = col(self.rows.columns[0])
        return {name: self.rows.filter(name_column == name) for name in self.counts}


def publish_lists(
    result_sets: dict[str, DataFrame],
    name_column: str,
    column_types: dict[str, str],
    table: Table,
) -> PublishedLists:
    """Union and cast the result sets, overwrite ``table`` with them, and log their row counts."""
    cast_columns = (
        col(name).cast(data_type) for name, data_type in column_types.items()
    )
    published_df = table.replace(
        union_with_source(name_column, result_sets).select(name_column, *cast_columns)
    )
    counts = dict.fromkeys(result_sets, 0) | dict(
        published_df.groupBy(name_column).count().collect()
    )
    for name, count in counts.items():
        logger.info("%s: %d rows", name, count)
    return PublishedLists(published_df, counts)
