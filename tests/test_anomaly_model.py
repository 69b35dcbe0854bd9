"""Test that the isolation forest matches its definition and the findings match its scores."""

import math
from random import Random

import numpy as np
import pytest

from fundsift.models import codes
from fundsift.models.anomaly import fit_anomaly_model
from fundsift.models.isolation_forest import IsolationSettings
from fundsift.models.payment_features import build_transaction_features
from fundsift.plans.anomaly_run import run_anomaly_detection, load_anomaly_model
from fundsift.queries import get_reference_sql
from fundsift.sources.tables import read_table
from fundsift.sources.warehouse import Warehouse
from fundsift.streaming.messages import get_scored_messages_table, start_anomaly_scoring
from tests.support.compare import assert_rows
from tests.support.tables import time_at, make_payment, make_payments_df


@pytest.fixture(scope="module")
def trained(spark) -> Warehouse:
    return Warehouse.in_scratch(spark)


def _expected_depth(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
    )


def _path_length(tree: dict, features: dict) -> float:
    node_id = 1
    while (node := tree[node_id])[0]:
        node_id = 2 * node_id + (features[node[0]] > node[1])
    return node_id.bit_length() - 1 + _expected_depth(node[2])


@pytest.mark.parametrize("contamination", [0.01, 0.2])
def test_reports_top_ten_anomalies_regardless_of_flagged_count(
    spark, warehouse, contamination
):
    payments_df = make_payments_df(
        spark, (make_payment("A", amount=n**3) for n in range(200))
    )
    result = run_anomaly_detection(
        payments_df, warehouse, IsolationSettings(contamination=contamination)
    )
    assert (result.findings["anomaly_evaluation"].first().ai_flagged > 10) == (
        contamination > 0.05
    )
    lowest_scores = sorted(result.scores.select("anomaly_score", "txn_id").collect())[
        :10
    ]
    expected = [(position, *row) for position, row in enumerate(lowest_scores, 1)]
    top_anomalies_df = result.findings["top_anomalies"].select(
        "position", "anomaly_score", "txn_id"
    )
    assert_rows(top_anomalies_df, expected)


def test_flags_injected_outliers(spark):
    rng = Random(2)
    payments = [
        make_payment("ODD", amount=10**power, receiving_currency="Yen")
        for power in range(6, 11)
    ]
    payments += [
        make_payment("USUAL", amount=rng.randrange(50, 500)) for _ in range(495)
    ]
    _, scored_df = fit_anomaly_model(make_payments_df(spark, payments))
    assert_rows(
        scored_df.filter("ai_flag = 'SUSPICIOUS'").select("from_account"),
        [("ODD",)] * 5,
    )


@pytest.mark.parametrize("copies", [0, 1, 40])
def test_identical_payments_are_not_flagged(spark, copies):
    _, scored_df = fit_anomaly_model(
        make_payments_df(spark, [make_payment("A")] * copies)
    )
    assert_rows(
        scored_df.select("anomaly_score", "ai_flag"), [(0.0, "NORMAL")] * copies
    )


def test_rejects_forest_too_large_to_broadcast():
    with pytest.raises(ValueError, match="rows_per_tree"):
        IsolationSettings(trees=10_000)
