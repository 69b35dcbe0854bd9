"""Tables for case handlers: the alert feed and the evidence for filings."""

from pyspark.sql import DataFrame

from fundsift.analyses import cases
from fundsift.analyses.rules import DEFAULT_LIMITS, RuleLimits
from fundsift.functions.payments import SENDER
from fundsift.sources.warehouse import Warehouse

ALERTS = "account_alerts"
CASES = "structuring_cases"
CASE_PAYMENTS = "structuring_case_payments"


def publish_alerts(
    payments: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite the alert table and return it."""
    return warehouse.table(ALERTS).replace(cases.alert_feed(payments, accounts, limits))


def write_case_files(
    payments: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write the structuring cases and their supporting payments, and return the payments."""
    evidence = cases.structuring_evidence(payments, accounts, limits)
    case_payments = warehouse.table(CASE_PAYMENTS).replace(evidence)
    case_columns = [*SENDER, "owner_id", "owner_name", "case_wires", "case_total"]
    warehouse.table(CASES).replace(
        case_payments.filter("item_no = 1").select(*case_columns)
    )
    return case_payments
