"""Profile raw CSV files before validation and ingestion.

Counts come from one full scan. Headers cannot be identified row by row, so all lines are counted
and each file's first line is then subtracted. Only the first few files are read a second time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullif,
    row_number,
    size,
    when,
)

from fundsift.functions.columns import descending_sort_keys, zero_if_null
from fundsift.operators.ranking import rank_rows
from fundsift.operators.stacking import union_with_source
from fundsift.sources.csv_files import split_fields
from fundsift.sources.schemas import PAYMENT_FIELDS
from fundsift.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LINE_ORDER = ["file_name", "split_start", "read_order"]


def _with_read_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("read_order", monotonically_increasing_id())


def _count_lines_by_label(lines: DataFrame) -> DataFrame:
    """Count non-empty lines (``n``) per file and label (``item``).

    Each non-empty header is offset by an extra row with a count of -1.
    The label is null if it is empty or the line has the wrong number of fields.
    """
    is_well_formed = size("fields") == len(PAYMENT_FIELDS)
    label = when(is_well_formed, nullif(element_at("fields", -1), lit("")))
    line_groups = materialize(
        _with_read_order(lines)
        .withColumn("fields", split_fields(col("line_text")))
        .groupBy("file_name", expr("line_text != '' AS filled"), label.alias("item"))
        .agg(
            expr("count(*) AS n"),
            expr("min(if(split_start = 0, read_order, NULL)) AS since"),
        )
    )
    first_group = expr("min_by(struct(filled, item), since) AS first")
    headers = line_groups.groupBy("file_name").agg(first_group).filter("first.filled")
    non_empty_counts = line_groups.filter("filled").select("file_name", "item", "n")
    return non_empty_counts.union(headers.select("file_name", "first.item", lit(-1)))


def _parse_column_names(lines: DataFrame, file_stats: DataFrame) -> list[str]:
    header_file = file_stats.filter("has_header").orderBy("file_name").first()
    if header_file is None:
        return []
    first_split = lines.filter(
        (col("file_name") == header_file.file_name) & (col("split_start") == 0)
    )
    header = _with_read_order(first_split).orderBy(_LINE_ORDER).limit(1)
    return header.select(
        split_fields(ltrim("line_text", lit(_BYTE_ORDER_MARK)))
    ).first()[0]


def _get_preview_rows(
    lines: DataFrame, file_stats: DataFrame, num_rows: int
) -> DataFrame:
    preview_files = (
        file_stats.filter("data_lines > 0").orderBy("file_name").take(num_rows)
    )
    in_preview_file = col("file_name").isin([file.file_name for file in preview_files])
    has_header = col("file_name").isin(
        [file.file_name for file in preview_files if file.has_header]
    )
    non_empty_lines = lines.filter(in_preview_file & (col("line_text") != ""))
    first_lines = rank_rows(
        _with_read_order(non_empty_lines), _LINE_ORDER, top=2 * num_rows
    )
    is_first_line = (
        row_number().over(Window.partitionBy("file_name").orderBy("position")) == 1
    )
    data_lines = first_lines.withColumn("is_header", has_header & is_first_line).filter(
        "NOT is_header"
    )
    return rank_rows(data_lines, _LINE_ORDER, top=num_rows)


def profile_lines(lines: DataFrame, preview_rows: int = 5) -> DataFrame:
    """Return the ``shape``, ``column`` names, ``preview`` and ``label`` counts of the input files.

    Takes the result of :func:`fundsift.sources.csv_files.read_lines`. Counts include invalid
    lines. Column names come from the first file that has a header.
    """
    line_counts = _count_lines_by_label(lines)
    file_stats = line_counts.groupBy("file_name").agg(
        expr("sum(n) AS data_lines"), expr("min(n) < 0 AS has_header")
    )
    label_counts = (
        line_counts.dropna(subset="item")
        .groupBy("item")
        .agg(expr("sum(n) AS n"))
        .filter("n > 0")
    )
    names = _parse_column_names(lines, file_stats)
    columns = lines.sparkSession.tvf.posexplode(lit(names).cast("array<string>"))
    shape_expr = f"stack(2, 1, 'rows', lines, 2, 'columns', {len(names)}L) AS (position, item, n)"
    sections = {
        "shape": line_counts.agg(zero_if_null(F.sum("n")).alias("lines")).selectExpr(
            shape_expr
        ),
        "column": columns.selectExpr("pos + 1 AS position", "col AS item"),
        "preview": _get_preview_rows(lines, file_stats, preview_rows).selectExpr(
            "position", "line_text AS item"
        ),
        "label": rank_rows(label_counts, [*descending_sort_keys("n"), "item"]),
    }
    return union_with_source("section", sections).select(
        "section", col("position").cast("int"), "item", "n"
    )
