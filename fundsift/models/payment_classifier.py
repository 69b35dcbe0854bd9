"""Payment-level laundering classifier, trained on labelled payments before a cutoff time.

Features come from the payment's own fields and from its two accounts' history in the training set.
The payment's own week is excluded from that history. This prevents target leakage and keeps
training payments comparable to later ones, for which same-week labels are not yet available.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from math import ceil

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lit,
    log,
    log1p,
    struct,
    when,
)

from fundsift.functions.columns import descending_sort_keys, zero_if_null
from fundsift.functions.payments import is_labelled, is_transfer, mismatch_flag
from fundsift.functions.times import DAY, time_literal, to_whole_seconds
from fundsift.models.risk import sample_balanced_classes
from fundsift.models.splits import SEED
from fundsift.operators.folds import row_count
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import HotKeys
from fundsift.operators.stacking import union_by_name
from fundsift.sources.scratch import materialize

_ACCOUNT_PAIR_KEYS = ("from_account", "to_account")
_FORMAT_KEYS = ("payment_format",)
_AMOUNT_BUCKET_KEYS = ("payment_currency", "size")
_NON_FEATURE_COLUMNS = ("txn_id", "is_laundering", "split")


@dataclass(frozen=True)
class ClassifierSettings:
    """Random forest hyperparameters and the fraction of test payments to flag.

    Each class is capped at roughly ``max_class_payments`` rows or ``max_imbalance`` times the size
    of the minority class, whichever is smaller.
    """

    trees: int = 60
    max_depth: int = 10
    max_class_payments: int = 5_000_000
    max_imbalance: int = 20
    flagged_share: Fraction = Fraction(1, 100)
    seed: int = SEED


DEFAULT_CLASSIFIER_SETTINGS = ClassifierSettings()


def _aggregate_weekly_counts(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ``record`` struct per key with total and weekly payment and laundering counts.

    The size of the collected ``weeks`` array is bounded by the date range.
    """
    grouped = train_df.dropna(subset=keys).groupBy(*keys, "week")
    weekly_df = grouped.agg(
        count("*").alias("wires"), count_if(is_labelled()).alias("cases")
    )
    history = struct(
        F.sum("wires").alias("wires"),
        F.sum("cases").alias("cases"),
        collect_list(struct("week", "wires", "cases")).alias("weeks"),
    )
    return weekly_df.groupBy(*keys).agg(history.alias("record"))


def _build_count_lookups(train_df: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Return a mapping from join keys to lookup tables of historical counts.

    An account's sent and received counts share a row, so a single join retrieves both.
    """
    sent_df = _aggregate_weekly_counts(train_df, ["from_account"]).toDF(
        "account", "sent"
    )
    received_df = _aggregate_weekly_counts(train_df, ["to_account"]).toDF(
        "account", "received"
    )
    accounts_df = materialize(sent_df.join(received_df, "account", "full"))
    other_lookups = {
        keys: materialize(_aggregate_weekly_counts(train_df, keys))
        for keys in (_FORMAT_KEYS, _ACCOUNT_PAIR_KEYS, _AMOUNT_BUCKET_KEYS)
    }
    return {
        (key,): accounts_df.withColumnRenamed("account", key)
        for key in _ACCOUNT_PAIR_KEYS
    } | other_lookups


def _count_excluding_own_week(history_col: str, count_field: str) -> Column:
    own_week = expr(
        f"get({history_col}.weeks, int(array_position({history_col}.weeks.week, week)) - 1)"
    )
    return zero_if_null(f"{history_col}.{count_field}") - zero_if_null(
        own_week[count_field]
    )


def _build_features(payments_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each payment's ``txn_id``, ``is_laundering`` and ``split``, then its features."""
    is_training = col("txn_time") < time_literal(cutoff)
    age_seconds = (time_literal(cutoff) - col("txn_time")).cast("bigint")
    base_features = {
        "log_amount": log1p("amount_paid"),
        "mismatch": mismatch_flag(),
        "transfer": is_transfer(),
    }
    base_df = features_df = payments_df.withColumns(
        {
            "split": when(is_training, "train").otherwise("test"),
            "week": when(is_training, floor(age_seconds / to_whole_seconds(7 * DAY))),
            "size": floor(2 * log("amount_paid")),
            **base_features,
        }
    )
    feature_names, num_payments = list(base_features), payments_df.count()
    for join_keys, lookup_df in _build_count_lookups(
        base_df.filter(is_training)
    ).items():
        history_cols = lookup_df.drop(*join_keys).columns
        history_features = {}
        for history_col in history_cols:
            wire_count = _count_excluding_own_week(history_col, "wires")
            case_count = _count_excluding_own_week(history_col, "cases")
            prefix = "_".join([*join_keys, history_col])
            history_features |= {
                f"{prefix}_wires": wire_count,
                f"{prefix}_rate": case_count / (wire_count + 1),
            }
        joined_df = HotKeys.find(base_df, join_keys, num_payments).join(
            features_df, lookup_df, spread_by=["txn_id"]
        )
        features_df = joined_df.withColumns(history_features).drop(*history_cols)
        feature_names += history_features
    feature_cols = (
        zero_if_null(col(name).cast("double")).alias(name) for name in feature_names
    )
    return materialize(features_df.select(*_NON_FEATURE_COLUMNS, *feature_cols))


def _fit_and_score(features_df: DataFrame, settings: ClassifierSettings) -> DataFrame:
    labelled_df = features_df.filter("split = 'train' AND is_laundering IN (0, 1)")
    class_counts = dict(labelled_df.groupBy("is_laundering").count().collect())
    if len(class_counts) < 2:
        return features_df.withColumn(
            "fraud_score", lit(float(max(class_counts, default=0)))
        )

    max_per_class = min(
        settings.max_class_payments, settings.max_imbalance * min(class_counts.values())
    )
    feature_vector = array_to_vector(
        array(*features_df.drop(*_NON_FEATURE_COLUMNS).columns)
    )
    sample_df = sample_balanced_classes(
        labelled_df,
        "is_laundering",
        "txn_id",
        class_counts,
        max_per_class,
        settings.seed,
    )
    classifier = RandomForestClassifier(
        labelCol="is_laundering",
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        cacheNodeIds=True,
        seed=settings.seed,
    )
    # copy() drops the training summary, which would pull the SparkSession into task closures.
    model = classifier.fit(sample_df.withColumn("features", feature_vector)).copy()
    predictions_df = model.transform(features_df.withColumn("features", feature_vector))
    return predictions_df.withColumn(
        "fraud_score", vector_to_array(col("probability"))[1]
    )


def classify_payments(
    payments_df: DataFrame,
    cutoff: datetime,
    settings: ClassifierSettings = DEFAULT_CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Return each payment's ``split`` and ``fraud_score``, flagging the top-scoring test payments.

    Payments with a null timestamp go to the test split. If the training set has only one class,
    the score is that class's label; if it has none, the score is 0. Ties break by arrival order.
    """
    columns = ["txn_id", "is_laundering", "split", "fraud_score"]
    scored_df = materialize(
        _fit_and_score(_build_features(payments_df, cutoff), settings).select(columns)
    )
    test_df = scored_df.filter("split = 'test'")
    test_count = test_df.count()
    sort_keys = [*descending_sort_keys("fraud_score"), "txn_id"]
    ranked_df = with_window_aggregates(
        test_df, [], sort_keys, rough_count=test_count, position=row_count()
    )
    flagged = coalesce(
        col("position") <= ceil(test_count * settings.flagged_share), lit(False)
    )
    combined_df = union_by_name([scored_df.filter("split = 'train'"), ranked_df])
    return combined_df.select(*columns, flagged.alias("flagged"))


def evaluate_classifier_flags(classified_df: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, recall and precision on the test split."""
    outcomes = {"tp": (True, 1), "fp": (True, 0), "tn": (False, 0), "fn": (False, 1)}
    counts = (
        expr(f"count_if(flagged = {flag} AND is_laundering = {label}) AS {name}")
        for name, (flag, label) in outcomes.items()
    )
    rates = "try_divide(tp, tp + fn) AS recall", "try_divide(tp, tp + fp) AS precision"
    return classified_df.filter("split = 'test'").agg(*counts).selectExpr("*", *rates)
