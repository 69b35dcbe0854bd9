"""Tests for the payment classifier on synthetic data with laundering concentrated in a few accounts."""

from random import Random

import pytest

from fundsift.models.payment_classifier import (
    ClassifierSettings,
    _build_features,
    classify_payments,
    evaluate_classifier_flags,
)
from fundsift.models.risk import get_training_partition_count
from fundsift.operators.skew import HotKeys
from tests.support.compare import assert_rows
from tests.support.tables import time_at, make_payment, make_payments_df

CUTOFF = time_at(days=21)


def test_flags_laundering_after_cutoff_without_label_leakage(spark):
    rng, payments = Random(3), []
    for i in range(1_400):
        is_laundering = i % 100 == 7
        sender = "CROOK" if is_laundering else f"A{rng.randrange(40)}"
        txn_time = time_at(days=i / 50) if i < 1_399 else None
        payments.append(
            make_payment(sender, txn_time=txn_time, is_laundering=int(is_laundering))
        )
    relabelled_payments = [
        row | {"is_laundering": 1} if n >= 1_050 else row
        for n, row in enumerate(payments)
    ]
    settings = ClassifierSettings(trees=10, max_depth=4)
    predictions_df, relabelled_predictions_df = (
        classify_payments(make_payments_df(spark, rows), CUTOFF, settings)
        for rows in (payments, relabelled_payments)
    )
    assert_rows(
        predictions_df.drop("is_laundering"),
        relabelled_predictions_df.drop("is_laundering").collect(),
    )
    # Flagging 1% of the 350 test payments gives four flags, three of which are true positives.
    assert_rows(evaluate_classifier_flags(predictions_df), [(3, 1, 346, 0, 1.0, 0.75)])


@pytest.mark.parametrize(("label", "score"), [(1, 1.0), (None, 0.0)])
def test_score_is_constant_with_fewer_than_two_training_classes(spark, label, score):
    payments = [
        make_payment("A", is_laundering=label),
        *[make_payment("B", txn_time=CUTOFF)] * 2,
    ]
    expected = [(0, label, "train", score, False), (1, 0, "test", score, True)]
    predictions_df = classify_payments(make_payments_df(spark, payments), CUTOFF)
    assert_rows(predictions_df, [*expected, (2, 0, "test", score, False)])


def test_training_partition_count_scales_with_row_count():
    assert [
        get_training_partition_count(row_count) for row_count in (10, 16_000, 1_000_000)
    ] == [1, 8, 63]


def test_account_features_exclude_current_week_and_join_once_per_key(
    spark, monkeypatch
):
    join_keys, original_join = [], HotKeys.join

    def join_spy(hot_keys, *args, **kwargs):
        join_keys.append(hot_keys.keys)
        return original_join(hot_keys, *args, **kwargs)

    monkeypatch.setattr(HotKeys, "join", join_spy)
    payments = [
        make_payment("A", "B", txn_time=time_at(days=day), is_laundering=1)
        for day in (1, 9, 10, 22)
    ]
    payments.append(make_payment("B", "C", txn_time=time_at(days=2)))
    features_df = _build_features(make_payments_df(spark, payments), CUTOFF)
    features_by_txn = {row.txn_id: row[6:] for row in features_df.collect()}
    assert features_by_txn[0] == (
        2,
        2 / 3,
        0,
        0,
        0,
        0,
        2,
        2 / 3,
        2,
        2 / 3,
        2,
        2 / 3,
        2,
        2 / 3,
    )
    assert features_by_txn[3] == (
        3,
        3 / 4,
        0,
        0,
        1,
        0,
        3,
        3 / 4,
        4,
        3 / 5,
        3,
        3 / 4,
        4,
        3 / 5,
    )
    assert len(join_keys) == len(set(join_keys))
