"""Read folders of payment CSV files with header rows.

Files are read as lines and parsed with an explicit schema, so that a malformed line can be
quarantined with its text, file and line number. Large files are read in parallel splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from fundsift.functions.columns import with_computed
from fundsift.functions.parsing import parse_as
from fundsift.operators.folds import sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import broadcast_if_small, repartition_small_scan
from fundsift.sources.files import (
    case_insensitive_glob,
    decode_path,
    build_file_stream_reader,
    read_matching_files,
    get_relative_path,
)
from fundsift.sources.schemas import PAYMENT_FIELDS
from fundsift.sources.scratch import materialize

CSV_GLOB = case_insensitive_glob("*.{csv,csv.gz,csv.bz2}")

# Matches a field and its trailing comma. Quotes are literal unless they enclose the whole field.
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'

_SPLIT_KEYS = ["file_name", "split_start"]
# Equivalent to 128 TB of text at Spark's default split size.
_MAX_BROADCAST_SPLITS = 1_000_000


@dataclass(frozen=True)
class Delivery:
    """The files in a folder whose names match ``pattern``. Jobs also accept a plain folder path.

    If a gateway has renamed the sender's files or split them into volumes, each in a subfolder and
    with a header, ``origins`` maps each ``volume`` to its source ``file_name`` and ``line_offset``.
    """

    folder: str
    pattern: str = CSV_GLOB
    origins: DataFrame | None = None

    @classmethod
    def of(cls, delivery: "Delivery | str") -> "Delivery":
        """Convert a folder path to a ``Delivery``, or return an existing one unchanged."""
        return cls(delivery) if isinstance(delivery, str) else delivery

    def traced(self, records: DataFrame) -> DataFrame:
        """Restore the source file names and line numbers in :func:`parse_file_records` output."""
        if self.origins is None:
            return records
        with_volume = records.withColumn(
            "volume", expr("split_part(file_name, '/', -2)")
        )
        origins = broadcast_if_small(self.origins, _MAX_BROADCAST_SPLITS)
        joined = with_volume.drop("file_name").join(origins, "volume")
        return joined.withColumn("line_no", expr("line_no + line_offset")).select(
            records.columns
        )


def _with_file_metadata(df: DataFrame, folder: str) -> DataFrame:
    path = decode_path(col("_metadata.file_path"))
    line = when(df.value.endswith("\r"), rtrim("value", lit("\r"))).otherwise(df.value)
    return df.select(
        get_relative_path(df.sparkSession, folder, path).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        line.alias("line_text"),
    )


def _load_lines(
    reader: DataFrameReader | DataStreamReader, delivery: Delivery
) -> DataFrame:
    text_reader = reader.format("text").options(
        pathGlobFilter=delivery.pattern, lineSep="\n"
    )
    return _with_file_metadata(text_reader.load(delivery.folder), delivery.folder)


def read_lines(spark: SparkSession, delivery: Delivery | str) -> DataFrame:
    """Read lines as ``file_name``, ``split_start`` and ``line_text``, in order within a split."""
    return _load_lines(spark.read, Delivery.of(delivery))


def stream_lines(
    spark: SparkSession, delivery: Delivery | str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_lines`. Move files in only once they are fully written."""
    return _load_lines(
        build_file_stream_reader(spark, files_per_batch), Delivery.of(delivery)
    )


def list_delivery_files(spark: SparkSession, delivery: Delivery | str) -> DataFrame:
    """Return the ``file_name``, ``length`` and ``modificationTime`` of each non-empty CSV file."""
    delivery = Delivery.of(delivery)
    files = read_matching_files(spark, delivery.folder, delivery.pattern)
    file_name = get_relative_path(spark, delivery.folder, files.path).alias("file_name")
    return files.select(file_name, "length", "modificationTime")


def compute_delivery_fingerprint(spark: SparkSession, delivery: Delivery | str) -> str:
    """Return a short digest that changes when a file is added, removed, renamed or rewritten."""
    digest_expr = "hex(coalesce(bit_xor(xxhash64(*)), 0))"
    return list_delivery_files(spark, delivery).selectExpr(digest_expr).first()[0]


def compute_content_hash(spark: SparkSession, delivery: Delivery | str) -> int:
    """Hash the source file names and their lines, regardless of where the files are stored."""
    delivery = Delivery.of(delivery)
    lines = delivery.traced(read_lines(spark, delivery).withColumn("line_no", lit(0)))
    line_hash = xxhash64("file_name", "line_text").cast("decimal(20,0)")
    return int(lines.agg(F.sum(line_hash)).first()[0] or 0) % 2**64


def _unquote_field(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings.

    Spark's ``from_csv`` fails the whole job on a line with too many commas, and truncates a line
    at the character that it uses as a line separator.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and ``reason``, the first error. Only invalid lines keep their text."""
    typed_columns = {}
    error_cases = [f"WHEN size(fields) != {len(PAYMENT_FIELDS)} THEN 'field_count'"]
    for index, (name, data_type) in enumerate(PAYMENT_FIELDS.items()):
        field_expr = f"get(fields, {index})"
        typed_columns[name] = parse_as(expr(field_expr), data_type)
        if data_type != "string":
            error_cases.append(
                f"WHEN {name} IS NULL AND {field_expr} != '' THEN '{name}'"
            )
    return (
        with_computed(lines, "fields", split_fields(col("line_text")))
        .withColumns(typed_columns)
        .withColumn("reason", expr(f"CASE {' '.join(error_cases)} END"))
        .withColumn("line_text", expr("if(reason IS NULL, NULL, line_text)"))
        .drop("fields")
    )


def _compute_split_offsets(indexed_lines: DataFrame) -> DataFrame:
    """Compute per-split offsets that convert a task's two counters to ``line_no`` and ``txn_id``.

    Only this summary table is sorted, and it has one row per file split.
    """
    first_line_is_valid = (
        "min(line_counter) <=> min(line_counter) FILTER (WHERE reason IS NULL)"
    )
    splits = indexed_lines.groupBy(_SPLIT_KEYS).agg(
        count("*").alias("lines"),
        # A file's first line is its header even if it parses as a valid record.
        expr(
            f"count(record_counter) - int(split_start = 0 AND {first_line_is_valid}) AS records"
        ),
        F.max("line_counter").alias("last_line"),
        F.max("record_counter").alias("last_record"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    return with_window_aggregates(
        materialize(splits), [], _SPLIT_KEYS, records_so_far=sum_of("records")
    ).select(
        *_SPLIT_KEYS,
        expr("records_so_far - 1 - last_record AS record_shift"),
        (cumulative_lines - col("last_line")).alias("line_shift"),
    )


def parse_file_records(lines: DataFrame) -> DataFrame:
    """Parse and validate the output of :func:`read_lines` or a :func:`stream_lines` micro-batch.

    Returns one row per line that is neither a header nor empty: ``file_name``, ``line_no``, the
    typed payment fields and, if the line is rejected, ``reason`` and ``line_text``. ``txn_id``
    numbers the valid lines from 0, ordered by file name and line number.

    Files are read once and lines are never shuffled: a task counts the lines and the valid records
    as it reads them, and within a split both numbers are its counters plus a constant offset.
    """
    counters = {
        "line_counter": monotonically_increasing_id(),
        "record_counter": when(isnull("reason"), monotonically_increasing_id()),
    }
    indexed_lines = materialize(_validate_lines(lines).withColumns(counters))
    offsets = broadcast_if_small(
        materialize(_compute_split_offsets(indexed_lines)), _MAX_BROADCAST_SPLITS
    )
    records = indexed_lines.join(offsets, _SPLIT_KEYS).selectExpr(
        "file_name",
        "line_counter + line_shift AS line_no",
        "record_counter + record_shift AS txn_id",
        *PAYMENT_FIELDS,
        "reason",
        "line_text",
    )
    return records.filter("line_no > 1 AND (reason IS NULL OR line_text != '')")


def parse_archived_records(payment_lines: DataFrame) -> DataFrame:
    """Parse a table of archived lines like :func:`parse_file_records`, but without ``txn_id``."""
    return _validate_lines(
        repartition_small_scan(payment_lines.filter("line_no != 1 AND line_text != ''"))
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with their source file and line number."""
    return records.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return rejected lines. ``reason`` is ``field_count`` or the first invalid field's name."""
    return records.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
