"""Data drift detection between new payments and the saved models' training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    length,
    lit,
    log,
    struct,
    try_divide,
)

from fundsift.functions.columns import first_matching_name
from fundsift.functions.payments import mismatch_flag
from fundsift.models.payment_features import CATEGORICAL_COLUMNS

# Conventional population stability index (PSI) thresholds: the lower bound for each verdict.
DRIFT_THRESHOLDS = {"retrain": 0.25, "watch": 0.1, "stable": 0.0}

# Floor on proportions, so that a value missing from one dataset does not make the PSI infinite.
_MIN_PROPORTION = 1e-4


def _build_drift_features() -> dict[str, Column]:
    amount_digits = length(F.abs("amount_paid").cast("bigint").cast("string"))
    categorical = {column: col(column) for column in CATEGORICAL_COLUMNS}
    return categorical | {
        "currency_mismatch": mismatch_flag(),
        "amount_digits": amount_digits,
    }


def _select_drift_features(payments_df: DataFrame, is_new: bool) -> DataFrame:
    features = (
        expr.cast("string").alias(name)
        for name, expr in _build_drift_features().items()
    )
    return payments_df.select(lit(is_new).alias("is_new"), *features)


def compute_payment_drift(baseline_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the population stability index of ``new_df`` against ``baseline_df`` per feature.

    ``top_value`` is the value that contributes most to the index. Returns no rows if either input
    is empty.
    """
    baseline_count = baseline_df.count()
    new_count = new_df.count()

    def proportion(condition: Column, total: int) -> Column:
        return greatest(
            try_divide(count_if(condition), lit(total)), lit(_MIN_PROPORTION)
        )

    expected = proportion(~col("is_new"), baseline_count)
    actual = proportion(col("is_new"), new_count)
    verdict_conditions = {
        name: col("stability_index") >= threshold
        for name, threshold in DRIFT_THRESHOLDS.items()
    }
    return (
        _select_drift_features(baseline_df, is_new=False)
        .unionByName(_select_drift_features(new_df, is_new=True))
        .filter(lit(baseline_count > 0 and new_count > 0))
        .unpivot("is_new", None, "trait", "value")
        .groupBy("trait", "value")
        .agg(((actual - expected) * log(actual / expected)).alias("shift"))
        .groupBy("trait")
        .agg(
            F.sum("shift").alias("stability_index"),
            F.max(struct("shift", "value"))["value"].alias("top_value"),
        )
        .withColumn("verdict", first_matching_name(verdict_conditions))
    )
