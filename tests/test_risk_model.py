"""Tests for the risk model on held-out accounts and for the findings derived from its scores."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from fundsift.models import risk_findings, risk_reasons, splits
from fundsift.models.profiles import ACCOUNT_FEATURES
from fundsift.models.risk import (
    RiskSettings,
    sample_balanced_classes,
    compute_out_of_fold_scores,
    fit_risk_model,
    risk_category,
)
from fundsift.models.risk_reasons import explain_risk_scores
from fundsift.plans.risk_run import rescore_delivery, run_risk_scoring, load_risk_model
from fundsift.queries import risk
from fundsift.session import run_concurrently
from fundsift.sources.tables import read_payments
from fundsift.sources.warehouse import Warehouse
from tests.support.awkward import HEADER, csv_line
from tests.support.compare import assert_rows
from tests.support.tables import (
    make_df,
    assign_txn_ids,
    make_payment,
    make_payments_df,
    write_tables,
)

SCORED_SCHEMA = (
    "is_fraud int, split string, fraud_probability double, risk_score double"
)


def _make_labelled_payments(signal: bool) -> list[dict]:
    """Generate payments for 600 accounts, one sixth of which are labelled as laundering.

    If ``signal`` is true, laundering accounts tend to send larger amounts.
    """
    rng = Random(4)
    payments = [
        make_payment(None, is_laundering=1),
        make_payment("NO AMOUNT", amount=None, payment_format=None),
    ]
    for account_index in range(599):
        is_fraud = account_index % 6 == 0
        for payment_index in range(rng.randint(1, 5)):
            amount = round(rng.lognormvariate(8 if is_fraud and signal else 6, 1), 2)
            fields = {
                "to_bank": rng.randrange(4),
                "payment_format": rng.choice(["ACH", "Wire"]),
                "is_laundering": int(is_fraud and payment_index == 0),
            }
            payments.append(make_payment(f"A{account_index}", amount=amount, **fields))
    return payments


def _roc_auc(rows: list) -> float:
    positive_scores, negative_scores = (
        [row.risk_score for row in rows if row.is_fraud == label] for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@pytest.fixture(scope="module")
def trained(spark) -> Warehouse:
    return Warehouse.in_scratch(spark)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("signal"),
        payments=assign_txn_ids(_make_labelled_payments(signal=True)),
    )


@pytest.fixture(scope="module")
def run(spark, data_dir, trained):
    return run_risk_scoring(read_payments(spark, data_dir), trained)


@pytest.fixture(scope="module")
def scores(run) -> dict:
    return {row.from_account: row for row in run.scores.collect()}


def test_model_learns_injected_signal(run, scores):
    test_rows = [row for row in scores.values() if row.split == "test"]
    assert Counter(row.is_fraud for row in test_rows) == {0: 100, 1: 20}
    assert _roc_auc(test_rows) > 0.9

    ranked_features = sorted(
        run.findings["risk_feature_importance"].collect(), key=lambda row: row.position
    )
    importances = {row.feature: row.importance for row in ranked_features}
    assert importances.keys() == set(ACCOUNT_FEATURES)
    assert sum(importances.values()) == pytest.approx(1)
    assert ranked_features[0].feature.endswith("_amount")
    assert importances["mismatch_rate"] == importances["unique_currencies"] == 0


def test_training_is_independent_of_row_order_and_partitioning(spark, scores):
    _, retrained_scores_df = fit_risk_model(
        make_payments_df(
            spark, reversed(_make_labelled_payments(signal=True))
        ).repartition(3)
    )
    actual = dict(
        retrained_scores_df.select("from_account", "fraud_probability").collect()
    )
    assert actual == {account: row.fraud_probability for account, row in scores.items()}


def test_predefined_queries_match_risk_run_outputs(spark, data_dir, run):
    expected = {
        risk.stratified_split: run.scores,
        risk.account_risk_scoring_run: run.scores,
        risk.risk_distribution: run.findings["risk_distribution"],
        risk.investigation_queue: run.findings["investigation_queue"],
        risk.risk_model_metrics: run.findings["risk_model_metrics"],
        risk.risk_feature_importance: run.findings["risk_feature_importance"],
        risk.risk_threshold_curve: risk_findings.compute_threshold_curve(run.scores),
        risk.risk_score_reasons: explain_risk_scores(run.model, run.scores),
    }

    def assert_query_output(query) -> None:
        result_df = query(spark, data_dir)
        assert_rows(result_df, expected[query].select(result_df.columns).collect())

    run_concurrently(spark, assert_query_output, expected)


def test_risk_distribution_and_investigation_queue_match_scores(run, scores):
    category_counts = Counter(row.risk_category for row in scores.values())
    distribution_df = run.findings["risk_distribution"]
    assert_rows(
        distribution_df.select("risk_category", "account_count"),
        category_counts.items(),
    )

    top_risk_rows = sorted(
        scores.values(), key=lambda row: (-row.risk_score, row.from_account)
    )[:15]
    statuses = {0: "unconfirmed", 1: "CONFIRMED FRAUD"}
    queue_df = run.findings["investigation_queue"].select(
        "position", "from_account", "status"
    )
    expected = [
        (n, row.from_account, statuses[row.is_fraud])
        for n, row in enumerate(top_risk_rows, 1)
    ]
    assert_rows(queue_df, expected)


@pytest.mark.usefixtures("small_shares")
@pytest.mark.parametrize("max_broadcast", [risk_reasons.MAX_BROADCAST_LEAVES, 0])
def test_base_score_and_feature_contributions_sum_to_risk_score(
    run, scores, monkeypatch, max_broadcast
):
    monkeypatch.setattr(risk_reasons, "MAX_BROADCAST_LEAVES", max_broadcast)
    reasons_by_account = defaultdict(list)
    for row in explain_risk_scores(run.model, run.scores).orderBy("position").collect():
        reasons_by_account[row.from_account].append(row)
    assert reasons_by_account.keys() == {
        account for account, row in scores.items() if row.risk_score >= 40
    }
    for account, rows in reasons_by_account.items():
        contributions = [row.points for row in rows]
        assert contributions == sorted(contributions, reverse=True)
        reconstructed_score = rows[0].base_score + sum(contributions)
        assert reconstructed_score == pytest.approx(
            100 * scores[account].fraud_probability
        )
        feature_values = {row.feature: row.feature_value for row in rows}
        assert feature_values == {
            name: float(scores[account][name]) for name in ACCOUNT_FEATURES
        }


def test_saved_model_scores_delivery_independently_of_account_id_and_label(
    trained, scores, tmp_path
):
    account_mapping = {"A0": "A0", "A1": "NEW", "A6": "A7"}
    lines = [
        csv_line(
            row, from_account=account_mapping[row["from_account"]], is_laundering="1"
        )
        for row in _make_labelled_payments(signal=True)
        if row["from_account"] in account_mapping
    ]
    (tmp_path / "new.csv").write_text(
        "\n".join([HEADER, *lines, "a line broken on purpose"])
    )
    prior_scores = {account: row.risk_score for account, row in scores.items()}
    expected = [
        (target, target in prior_scores, prior_scores.get(target), prior_scores[source])
        for source, target in account_mapping.items()
    ]
    rescored_df = rescore_delivery(str(tmp_path), trained)
    assert_rows(
        rescored_df.drop("total_wires", "total_amount", "risk_category"), expected
    )


def test_unseen_format_is_encoded_with_next_available_code(spark, run):
    indexed_formats = enumerate(["ACH", "Wire", None, "Telex"])
    formats_df = make_df(spark, indexed_formats, "id int, common_format string")
    encoded_df = run.model.codes.encode(
        formats_df, "common_format", "code", "id", unseen_like_null=False
    )
    assert_rows(encoded_df.select("id", "code"), enumerate(range(4)))


def test_cross_validation_detects_injected_signal(spark, data_dir):
    assert _roc_auc(risk.risk_cross_validation(spark, data_dir).collect()) > 0.9


def test_cross_validation_auc_is_near_chance_without_signal(spark):
    payments_df = make_payments_df(spark, _make_labelled_payments(signal=False))
    rows = compute_out_of_fold_scores(
        payments_df, settings=RiskSettings(trees=20)
    ).collect()
    fold_counts = Counter((row.is_fraud, row.fold) for row in rows)
    assert fold_counts == {
        (label, n): 20 if label else 100 for label in (0, 1) for n in range(1, 6)
    }
    assert _roc_auc(rows) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(("accounts", "label"), [("", 0), ("ABC", 0), ("ABC", 1)])
def test_single_class_training_data_gives_constant_predictions(
    spark, warehouse, accounts, label
):
    payments_df = make_payments_df(
        spark, (make_payment(account, is_laundering=label) for account in accounts)
    )
    single_class_run = run_risk_scoring(payments_df, warehouse)
    assert_rows(
        single_class_run.scores.select("risk_score"), [(100.0 * label,)] * len(accounts)
    )
    assert set(load_risk_model(warehouse).importances().values()) == {0}
    assert explain_risk_scores(
        single_class_run.model, single_class_run.scores
    ).isEmpty()


@pytest.mark.usefixtures("small_shares")
def test_stratified_split_holds_out_exactly_20_percent_without_bias(spark):
    labels = [(f"{i:04}", int(i >= 1_002)) for i in range(1_015)]
    split_df = splits.stratified_split(
        make_df(spark, labels, "from_account string, is_fraud int")
    )
    test_rows = split_df.filter("split = 'test'").collect()
    assert Counter(row.is_fraud for row in test_rows) == {0: 200, 1: 3}
    assert sum(row.from_account < "0500" for row in test_rows) == pytest.approx(
        100, abs=25
    )


def test_risk_category_lower_bounds_are_inclusive(spark):
    category_by_score = {0.0: "LOW", 20.0: "MEDIUM", 40.0: "HIGH", 70.0: "CRITICAL"}
    category_by_score |= {19.9: "LOW", 39.9: "MEDIUM", 69.9: "HIGH", 100.0: "CRITICAL"}
    scores_df = make_df(
        spark, [(score,) for score in category_by_score], "risk_score double"
    )
    assert_rows(
        scores_df.select("risk_score", risk_category()), category_by_score.items()
    )


def test_metrics_and_threshold_curve_use_only_test_split(spark):
    predictions = [(0, "test", 0.1)] * 5 + [(0, "test", 0.9), (1, "train", 0.9)]
    predictions += [
        (1, "test", 0.5),
        (1, "test", 0.2),
        (1, "test", 0.7),
        (1, "test", 1.0),
    ]
    scores_df = make_df(
        spark, [(*row, round(100 * row[2], 1)) for row in predictions], SCORED_SCHEMA
    )
    legitimate_metrics = np.array([5 / 7, 5 / 6, 10 / 13])
    fraud_metrics = np.array([2 / 3, 1 / 2, 4 / 7])
    expected_metrics = [
        ("Legitimate", 6, 7, 5, *legitimate_metrics),
        ("Fraud", 4, 3, 2, *fraud_metrics),
        ("accuracy", 10, 10, 7, 0.7, 0.7, 0.7),
        ("macro avg", 10, 10, 7, *(legitimate_metrics + fraud_metrics) / 2),
        ("weighted avg", 10, 10, 7, *(0.6 * legitimate_metrics + 0.4 * fraud_metrics)),
    ]
    assert_rows(risk_findings.compute_model_metrics(scores_df), expected_metrics)

    curve = {
        row.cutoff: row[1:]
        for row in risk_findings.compute_threshold_curve(scores_df).collect()
    }
    assert sorted(curve) == list(range(0, 101, 5))
    assert curve[0] == (4, 6, 10, 4, 0.4, 1.0)
    assert curve[50] == (4, 6, 4, 3, 0.75, 0.75)
    assert curve[100] == (4, 6, 1, 1, 1.0, 0.25)
    train_only_curve_df = risk_findings.compute_threshold_curve(
        scores_df.filter("split = 'train'")
    )
    assert_rows(
        train_only_curve_df, [(cutoff, 0, 0, 0, 0, None, None) for cutoff in curve]
    )


@pytest.mark.parametrize(
    ("count", "tasks"), [(16_000, 8), (200_000, 12), (2_000_000, 16)]
)
def test_large_balanced_sample_has_expected_row_and_partition_counts(
    spark, count, tasks
):
    df = spark.range(count).selectExpr("id", "int(id % 2) AS label")
    sample_df = sample_balanced_classes(
        df, "label", "id", {0: count // 2, 1: count // 2}, count, 42
    )
    assert (sample_df.count(), sample_df.rdd.getNumPartitions()) == (count, tasks)
