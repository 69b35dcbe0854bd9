"""Predefined corpus queries: each takes a session and a data directory and returns a DataFrame.

Each runs an operator with default settings over a full table. Texts and ids are output as digests.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fundsift.llm.corpus import read_corpus, text_or_empty
from fundsift.llm.decontamination import flag_contamination
from fundsift.llm.identifiers import KINDS
from fundsift.llm.language_id import fit_language_models, identify_languages
from fundsift.llm.line_dedup import drop_repeated_lines
from fundsift.llm.packing import pack_documents
from fundsift.llm.pii import sanitise
from fundsift.llm.records import read_index, read_records, write_records
from fundsift.llm.simhash import find_near_duplicate_groups
from fundsift.llm.substring_dedup import remove_repeated_strings
from fundsift.sources.scratch import new_scratch_path


def get_reference_sql(query_name: str) -> str:
    """Return the query's unoptimised DuckDB SQL equivalent, used as a specification and test."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return pack_documents(read_corpus(spark, data_dir)).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind and all of its redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitise(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records, then read them back joined with their index."""
    records_dir = new_scratch_path(spark, "records")
    write_records(read_corpus(spark, data_dir), records_dir)
    records = read_records(spark, records_dir).withColumn("ids_crc32", crc32("ids"))
    index = read_index(spark, records_dir).select("shard", "offset", "start")
    return records.join(index, ["shard", "offset"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after keeping shared lines only in the first document with them."""
    deduplicated = drop_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    models = fit_language_models(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop(
        "text"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicate substrings of at least 200 bytes."""
    n_removed_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_strings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(kept) + {n_removed_sql} AS n_bytes",
        f"{n_removed_sql} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and report the matching benchmark items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contamination(read_corpus(spark, data_dir), benchmark)
