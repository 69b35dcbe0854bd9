"""Read input tables from a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType, StructType

from fundsift.sources.files import build_file_stream_reader, is_folder
from fundsift.sources.schemas import TABLE_SCHEMAS


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.tvf.inline(array().cast(ArrayType(StructType.fromDDL(schema)))).limit(
        0
    )


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(0, 1, numPartitions=1).withColumns(columns).select(*columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments fact table, the input to most analyses."""
    return read_table(spark, data_dir, "payments")


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream. Each new file is processed once, regardless of its age."""
    reader = build_file_stream_reader(spark, files_per_batch, bytes_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    path = f"{data_dir}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    # A file stream source requires a folder or a glob, so match the single file with a glob.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
