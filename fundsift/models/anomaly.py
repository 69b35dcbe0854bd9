"""Unsupervised anomaly detection for payments using an isolation forest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fundsift.models.codes import CodeBook
from fundsift.models.isolation_forest import (
    DEFAULT_ISOLATION_SETTINGS,
    NODE_SCHEMA,
    IsolationForest,
    IsolationSettings,
)
from fundsift.models.payment_features import (
    CATEGORICAL_COLUMNS,
    PAYMENT_FEATURES,
    with_features,
)
from fundsift.operators.ranking import compute_low_quantile
from fundsift.operators.skew import repartition_small_scan
from fundsift.session import run_concurrently
from fundsift.sources.scratch import materialize
from fundsift.sources.tables import create_single_row_df


def _add_normality_score(features: DataFrame, forest: IsolationForest) -> DataFrame:
    return features.withColumn("normality", -forest.isolation("features")).drop(
        "features"
    )


def _add_anomaly_flags(scored: DataFrame, threshold: float) -> DataFrame:
    is_suspicious = col("anomaly_score") < 0
    return (
        scored.withColumn("anomaly_score", col("normality") - threshold)
        .withColumn("ai_prediction", when(is_suspicious, -1).otherwise(1))
        .withColumn("ai_flag", when(is_suspicious, "SUSPICIOUS").otherwise("NORMAL"))
        .drop("normality")
    )


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted isolation forest with its categorical encodings and decision threshold."""

    forest: IsolationForest
    codes: CodeBook
    threshold: float

    def score(self, payments: DataFrame, row_id: str = "txn_id") -> DataFrame:
        """Add ``anomaly_score``, ``ai_prediction`` and ``ai_flag``.

        Lower scores are more anomalous. Negative scores are labelled -1 and ``SUSPICIOUS``; all
        others are labelled 1 and ``NORMAL``.
        """
        features = with_features(payments, self.codes, row_id)
        return _add_anomaly_flags(
            _add_normality_score(features, self.forest), self.threshold
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as three Parquet tables that an auditor can query."""
        spark = self.codes.table.sparkSession
        tables = {
            "nodes": self.forest.nodes,
            "codes": self.codes.table,
            "threshold": create_single_row_df(spark, threshold=lit(self.threshold)),
        }
        run_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        """Read a model written by :meth:`save`."""
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        return cls(
            IsolationForest(nodes, PAYMENT_FEATURES),
            CodeBook(spark.read.parquet(f"{path}/codes")),
            spark.read.parquet(f"{path}/threshold").first().threshold,
        )


def fit_anomaly_model(
    payments: DataFrame,
    settings: IsolationSettings = DEFAULT_ISOLATION_SETTINGS,
    keep: Sequence[str] | None = None,
) -> tuple[AnomalyModel, DataFrame]:
    """Fit the model on all payments and return it with the scored payments.

    The threshold is a quantile of all scores, so fitting has to score every payment anyway. Scores
    are computed once and materialized with ``txn_id`` and the ``keep`` columns (all by default).
    """
    codes = CodeBook.learn(payments, CATEGORICAL_COLUMNS)
    forest = IsolationForest.grow(with_features(payments, codes), "txn_id", settings)
    scored = _add_normality_score(
        with_features(repartition_small_scan(payments), codes), forest
    )
    scored = materialize(
        scored if keep is None else scored.select("txn_id", *keep, "normality")
    )
    quantile = compute_low_quantile(
        scored, "normality", "txn_id", settings.contamination
    )
    # With no training data, use a threshold that no score can fall below.
    threshold = -1.0 if quantile is None else quantile
    return AnomalyModel(forest, codes, threshold), _add_anomaly_flags(scored, threshold)
