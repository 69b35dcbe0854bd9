"""Union multiple DataFrames into one."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, dfs: dict[str | int, DataFrame]) -> DataFrame:
    """Union with :func:`union_by_name`, recording each DataFrame's dict key in ``source_col``."""
    return union_by_name(
        df.withColumn(source_col, lit(name)) for name, df in dfs.items()
    )
