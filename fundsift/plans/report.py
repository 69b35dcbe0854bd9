"""Write the daily management risk report as a single text file."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from fundsift.analyses.report_lines import report_lines
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.times import utc_now
from fundsift.sources.warehouse import Warehouse

REPORT = "risk_report"
REPORT_LINES = "risk_report_lines"

# Maps each section number to its title and required action, if any.
SECTIONS = {
    1: ("Portfolio overview", None),
    2: (
        "Structuring alerts",
        "file a suspicious-activity report (SAR) on each account",
    ),
    3: ("High-velocity alerts", "put each account through enhanced due diligence"),
    4: ("Currency-mismatch alerts", "review these conversions for layering"),
    5: ("Highest-risk accounts", "review and freeze these accounts at once"),
    6: ("Fraud rate by payment format", None),
}
_SEPARATOR_LINE = "-" * 72

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """The report's stored data lines and the directory containing its text file."""

    lines: DataFrame
    folder: str


def _build_headings(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Build the report title and section headings, each at position 0 of its section."""
    headings = {
        0: f"ANTI-MONEY-LAUNDERING RISK REPORT\nGenerated {as_of:%Y-%m-%d %H:%M:%S} UTC"
    }
    for section_no, (title, action) in SECTIONS.items():
        instruction = f"\nAction required: {action}." if action else ""
        headings[section_no] = (
            f"\nSection {section_no}: {title}{instruction}\n{_SEPARATOR_LINE}"
        )
    heading_structs = (
        struct(lit(section_no), lit(0), lit(text))
        for section_no, text in headings.items()
    )
    return spark.tvf.inline(array(*heading_structs)).toDF(
        "section_no", "position", "line_text"
    )


def write_report(
    payments: DataFrame,
    warehouse: Warehouse,
    limits: RuleLimits = DEFAULT_LIMITS,
    top: int = 5,
    as_of: datetime | None = None,
) -> Report:
    """Overwrite the report and its table of data lines. ``as_of`` is in UTC and defaults to now."""
    lines_df = warehouse.table(REPORT_LINES).replace(
        report_lines(payments, limits, top)
    )
    headings_df = _build_headings(warehouse.spark, as_of or utc_now())
    report_df = (
        headings_df.unionByName(lines_df.select(headings_df.columns))
        .coalesce(1)
        .sortWithinPartitions("section_no", "position")
        .select("line_text")
    )
    output_dir = warehouse.folder(REPORT).publish(report_df.write.text)
    logger.info("report written to %s", output_dir)
    return Report(lines_df, output_dir)
