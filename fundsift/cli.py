"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentError, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from fundsift import queries
from fundsift.analyses.exploration import profile_lines
from fundsift.analyses.history import DEFAULT_SPIKE_LIMITS, SpikeLimits
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.plans import (
    adhoc,
    anomaly_run,
    casework,
    classifier_run,
    daily,
    history_run,
    load,
    monitoring,
    report,
    retention,
    risk_run,
    rule_run,
    wires,
)
from fundsift.session import build_session
from fundsift.sources.csv_files import read_lines
from fundsift.sources.tables import read_payments, read_table, read_table_stream
from fundsift.sources.warehouse import Warehouse
from fundsift.streaming import activity, arrivals, day_close, ingest, messages, profiles

# A command's output DataFrames, keyed by display title.
Results = dict[str, DataFrame]

# Errors caused by invalid arguments, where a short message is more useful than a traceback.
_USER_ERRORS = (
    AnalysisException,
    ArgumentError,
    FileNotFoundError,
    load.LoadCheckError,
    monitoring.DeliveryChangedError,
)

# Maps each streaming job name to its start function and source tables.
_STREAMING_JOBS: dict[str, tuple[Callable[..., StreamingQuery], tuple[str, ...]]] = {
    "velocity": (activity.start_velocity_alerts, ("payments",)),
    "bursts": (activity.start_payment_bursts, ("payments",)),
    "format-rates": (activity.start_daily_format_rates, ("payments",)),
    "day-close": (day_close.start_day_close, ("payments",)),
    "structuring": (arrivals.start_structuring_alerts, ("payments",)),
    "spikes": (arrivals.start_amount_spikes, ("payments",)),
    "profiles": (profiles.start_account_profiles, ("payments",)),
    "messages": (ingest.start_message_upsert, ("wire_messages",)),
    "anomalies": (messages.start_anomaly_scoring, ("wire_messages",)),
    "confirmations": (messages.start_message_match, ("payments", "wire_messages")),
}

# Display sort order for stored results that have no position column.
_PRINT_ORDER = {
    "amount_rank": ("from_account", "figure"),
    "running_total": ("from_account", "figure"),
    "spike": ("-figure", "txn_id"),
    "next_wire": ("-abs(figure)", "txn_id"),
    "account_rank": ("figure", "from_account"),
    "anomalies_by_format": ("-ai_flagged", "payment_format"),
    "anomalies_caught": ("anomaly_score", "txn_id"),
    risk_run.RISK_DISTRIBUTION: ("tier_no",),
    classifier_run.PAYMENT_SCORES: ("NOT flagged", "-fraud_score", "txn_id"),
    wires.MESSAGES_BY_FORMAT: ("-stored", "payment_format"),
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``36 hours`` or ``1 day``."""
    number, unit = text.split()
    return timedelta(**{f"{unit.removesuffix('s')}s": int(number)})


def amount(text: str) -> Decimal:
    """Parse a decimal number, raising ``ValueError`` on invalid input."""
    return Decimal(repr(float(text)))


_RULE_LIMIT_OPTIONS = {
    "--band-low": {"type": amount, "help": "least amount that counts as structuring"},
    "--band-high": {
        "type": amount,
        "help": "greatest amount that counts as structuring",
    },
    "--min-band-wires": {
        "type": int,
        "help": "payments in the band that raise an alert",
    },
    "--max-normal-wires": {
        "type": int,
        "help": "most payments without a velocity alert",
    },
    "--max-normal-conversions": {
        "type": int,
        "help": "most conversions without an alert",
    },
}
_SPIKE_LIMIT_OPTIONS = {
    "--factor": {
        "type": amount,
        "help": "a spike is above this multiple of the previous payment",
    },
    "--min-previous": {
        "type": amount,
        "help": "amount that the previous payment must exceed",
    },
}
_DATA_HELP = "folder that holds payments.parquet and the other input tables"
_ARGUMENTS = {
    "delivery": {"help": "folder of payment CSV files"},
    "batches": {"help": "folder of XML batch files"},
    "statement": {
        "help": "Spark SQL over the stored tables, such as payments and stored_wires"
    },
    "query": {
        "choices": queries.get_query_catalog(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": _STREAMING_JOBS},
    "data": {"help": _DATA_HELP},
    "--data": {
        "help": f"{_DATA_HELP}; default: the payments loaded into the warehouse"
    },
    "--warehouse": {
        "required": True,
        "help": "folder in which jobs keep their outputs",
    },
    "--bank": {"required": True, "help": "bank named in the exported batches"},
    "--date": {"required": True, "help": "date named in the exported batches"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one micro-batch; default: all new",
    },
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "--top": {"type": int, "help": "length of each list"},
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "end of training",
    },
    "--max-delay": {
        "type": duration,
        "help": "bound the state: wait so long, such as '3 days'",
    },
    **_RULE_LIMIT_OPTIONS,
    **_SPIKE_LIMIT_OPTIONS,
}


def _get_provided_options(args: Namespace, *names: str) -> dict[str, object]:
    """Return the named options, omitting any that the user did not set."""
    return {name: value for name in names if (value := getattr(args, name)) is not None}


def _resolve_limits(
    args: Namespace, defaults: RuleLimits | SpikeLimits = DEFAULT_LIMITS
) -> RuleLimits | SpikeLimits:
    return replace(
        defaults,
        **_get_provided_options(args, *(field.name for field in fields(defaults))),
    )


def _sort_for_display(results: Results) -> Results:
    def sort_result(title: str, df: DataFrame) -> DataFrame:
        sort_keys = _PRINT_ORDER.get(title) or {"position"}.intersection(df.columns)
        return df.orderBy(*map(expr, sort_keys)) if sort_keys else df

    return {title: sort_result(title, df) for title, df in results.items()}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _get_payments_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Warehouse]:
    warehouse = _open_warehouse(spark, args)
    if args.data:
        return read_payments(spark, args.data), warehouse
    return warehouse.table(load.PAYMENTS).read(), warehouse


def _run_explore(spark: SparkSession, args: Namespace) -> Results:
    """Show the size, columns, first rows and labels of a delivery."""
    profile = profile_lines(read_lines(spark, args.delivery))
    return {"delivery": profile.orderBy("section", "position")}


def _run_load(spark: SparkSession, args: Namespace) -> Results:
    """Replace the payments table with a delivery, setting bad lines aside."""
    result = load.load_delivery(args.delivery, _open_warehouse(spark, args))
    return {load.PAYMENTS: result.payments, load.REJECTED_LINES: result.rejected_lines}


def _run_rules(spark: SparkSession, args: Namespace) -> Results:
    """List the top cases of each rule and the fraud rate of each format."""
    payments, warehouse = _get_payments_and_warehouse(spark, args)
    result = rule_run.run_rules(
        payments, warehouse, _resolve_limits(args), **_get_provided_options(args, "top")
    )
    return _sort_for_display(result.lists())


def _run_daily(spark: SparkSession, args: Namespace) -> Results:
    """Add a delivery to the payment history and list the alerts that it newly raises."""
    payments, warehouse = _get_payments_and_warehouse(spark, args)
    alerts = daily.apply_delivery(
        args.delivery, warehouse, payments, _resolve_limits(args)
    )
    return {daily.NEW_ALERTS: alerts}


def _run_history(spark: SparkSession, args: Namespace) -> Results:
    """Analyse the histories of accounts with known laundering."""
    options = {
        "limits": _resolve_limits(args, DEFAULT_SPIKE_LIMITS),
        **_get_provided_options(args, "top"),
    }
    result = history_run.run_history(
        *_get_payments_and_warehouse(spark, args), **options
    )
    return _sort_for_display(result.lists())


def _run_report(spark: SparkSession, args: Namespace) -> Results:
    """Write the risk report for managers."""
    payments, warehouse = _get_payments_and_warehouse(spark, args)
    lines = report.write_report(
        payments, warehouse, _resolve_limits(args), **_get_provided_options(args, "top")
    ).lines
    return {report.REPORT: lines.orderBy("section_no", "position").select("line_text")}


def _run_casework(spark: SparkSession, args: Namespace) -> Results:
    """Publish the alert feed and the evidence for structuring filings."""
    payments, warehouse = _get_payments_and_warehouse(spark, args)
    accounts = read_table(spark, args.data, "accounts")
    limits = _resolve_limits(args)
    return {
        casework.ALERTS: casework.publish_alerts(payments, accounts, warehouse, limits),
        casework.CASE_PAYMENTS: casework.write_case_files(
            payments, accounts, warehouse, limits
        ),
    }


def _run_export(spark: SparkSession, args: Namespace) -> Results:
    """Export all payments as XML batch files."""
    wires.export_payments(
        *_get_payments_and_warehouse(spark, args), args.bank, args.date
    )
    return {}


def _run_ingest(spark: SparkSession, args: Namespace) -> Results:
    """Upsert the valid messages of XML batch files into the message table."""
    result = wires.ingest_batches(args.batches, _open_warehouse(spark, args))
    return _sort_for_display(
        {
            wires.MESSAGES_BY_FORMAT: result.by_format,
            wires.REJECTED_DOCUMENTS: result.rejected_documents.select(
                "batch_id", "file_name"
            ),
            wires.REJECTED_MESSAGES: result.rejected_messages,
        }
    )


def _run_anomalies(spark: SparkSession, args: Namespace) -> Results:
    """Fit the anomaly model and score every payment."""
    result = anomaly_run.run_anomaly_detection(
        *_get_payments_and_warehouse(spark, args)
    )
    return _sort_for_display(result.findings)


def _run_risk(spark: SparkSession, args: Namespace) -> Results:
    """Train the risk model and score every account."""
    result = risk_run.run_risk_scoring(*_get_payments_and_warehouse(spark, args))
    return _sort_for_display(result.findings)


def _run_classify(spark: SparkSession, args: Namespace) -> Results:
    """Learn from the known cases before a cut-off and flag the most suspicious later payments."""
    payments, warehouse = _get_payments_and_warehouse(spark, args)
    return _sort_for_display(
        classifier_run.run_classifier(payments, warehouse, args.cutoff)
    )


def _run_retention(spark: SparkSession, args: Namespace) -> Results:
    """List the folders of replaced versions and failed writes, which can be deleted."""
    folders = retention.find_removable_folders(_open_warehouse(spark, args))
    if args.output:
        folders.write.parquet(args.output)
    return {"removable": folders.orderBy(desc("bytes"))}


def _run_rescore(spark: SparkSession, args: Namespace) -> Results:
    """Score the senders of a new delivery with the saved risk model."""
    scores = risk_run.rescore_delivery(args.delivery, _open_warehouse(spark, args))
    return {risk_run.DELIVERY_SCORES: scores.orderBy("risk_score", ascending=False)}


def _run_monitor(spark: SparkSession, args: Namespace) -> Results:
    """Run all jobs on a delivery, resuming where an earlier run stopped."""
    warehouse = _open_warehouse(spark, args)
    return {
        "stages": monitoring.run_monitoring(
            args.delivery, warehouse, args.bank, args.date
        )
    }


def _run_sql(spark: SparkSession, args: Namespace) -> Results:
    """Run your own SQL over the stored tables."""
    tables = adhoc.read_warehouse_tables(_open_warehouse(spark, args))
    return {"answer": adhoc.run_sql(spark, args.statement, tables).rows}


def _run_query(spark: SparkSession, args: Namespace) -> Results:
    """Run one ready-made query on a data folder."""
    df = queries.get_query_catalog()[args.query](spark, args.data)
    if args.output:
        df.write.parquet(args.output)
        df = spark.read.parquet(args.output)
    return {args.query: df}


def _run_watch(spark: SparkSession, args: Namespace) -> Results:
    """Load CSV files as they land in a folder, each exactly once."""
    warehouse = _open_warehouse(spark, args)
    loader = ingest.start_file_loader(
        args.delivery, warehouse, args.every, args.files_per_batch
    )
    loader.awaitTermination()
    return {}


def _run_stream(spark: SparkSession, args: Namespace) -> Results:
    """Run a streaming job on the files that are added to a data folder's tables."""
    start_job, tables = _STREAMING_JOBS[args.job]
    job_params = inspect.signature(start_job).parameters
    options = _get_provided_options(args, "every", "max_delay")
    if not options.keys() <= job_params.keys():
        raise ArgumentError(
            None, f"{args.job} keeps no state per time window; omit --max-delay"
        )
    if "limits" in job_params:
        options["limits"] = _resolve_limits(args, job_params["limits"].default)
    input_streams = (
        read_table_stream(spark, args.data, table, args.files_per_batch)
        for table in tables
    )
    start_job(
        *input_streams, _open_warehouse(spark, args), **options
    ).awaitTermination()
    return {}


_STREAMING_OPTIONS = ("--warehouse", "--every", "--files-per-batch")
_COMMANDS = {
    "explore": (_run_explore, ["delivery"]),
    "load": (_run_load, ["delivery", "--warehouse"]),
    "daily": (_run_daily, ["delivery", "--warehouse", "--data", *_RULE_LIMIT_OPTIONS]),
    "rules": (_run_rules, ["--warehouse", "--data", "--top", *_RULE_LIMIT_OPTIONS]),
    "history": (
        _run_history,
        ["--warehouse", "--data", "--top", *_SPIKE_LIMIT_OPTIONS],
    ),
    "report": (_run_report, ["--warehouse", "--data", "--top", *_RULE_LIMIT_OPTIONS]),
    "casework": (_run_casework, ["data", "--warehouse", *_RULE_LIMIT_OPTIONS]),
    "export": (_run_export, ["--warehouse", "--data", "--bank", "--date"]),
    "ingest": (_run_ingest, ["batches", "--warehouse"]),
    "anomalies": (_run_anomalies, ["--warehouse", "--data"]),
    "risk": (_run_risk, ["--warehouse", "--data"]),
    "classify": (_run_classify, ["--warehouse", "--data", "--cutoff"]),
    "rescore": (_run_rescore, ["delivery", "--warehouse"]),
    "monitor": (_run_monitor, ["delivery", "--warehouse", "--bank", "--date"]),
    "sql": (_run_sql, ["statement", "--warehouse"]),
    "query": (_run_query, ["query", "data", "--output"]),
    "retention": (_run_retention, ["--warehouse", "--output"]),
    "watch": (_run_watch, ["delivery", *_STREAMING_OPTIONS]),
    "stream": (
        _run_stream,
        [
            "job",
            "data",
            *_STREAMING_OPTIONS,
            "--max-delay",
            *_RULE_LIMIT_OPTIONS,
            *_SPIKE_LIMIT_OPTIONS,
        ],
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "fundsift", description="Anti-money-laundering monitoring on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of each of its results."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fundsift").setLevel(logging.INFO)
    try:
        results = args.run(build_session(args.master), args)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {str(error).strip().splitlines()[0]}\n")
    for title, df in results.items():
        print(title)
        df.show(args.show, truncate=False)
