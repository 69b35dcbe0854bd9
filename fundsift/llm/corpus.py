"""Corpus table schemas and the document column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Approximate size of a document in payment rows. Hot keys are split more finely by this factor.
DOCUMENT_WEIGHT = 64


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint, regardless of the source integer type."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes for processing in Python workers."""
    return text_or_empty().cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null key for joining results to rows. Rows with equal ID and text share it."""
    # Cast to the materialized type, or joins with stored keys would need an extra cast and shuffle.
    return (
        struct(doc_id(), xxhash64(text_or_empty())).cast(ROW_KEY_TYPE).alias("row_key")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
