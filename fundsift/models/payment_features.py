"""The ten numeric payment features used by the anomaly model. The label is excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, struct

from fundsift.functions.columns import zero_if_null
from fundsift.functions.payments import mismatch_flag
from fundsift.models.codes import CodeBook

CATEGORICAL_COLUMNS = ("payment_currency", "receiving_currency", "payment_format")

PAYMENT_FEATURES = (
    "log_amount",
    "amount_paid",
    "amount_received",
    "amount_difference",
    "currency_mismatch",
    "payment_currency_code",
    "receiving_currency_code",
    "payment_format_code",
    "from_bank",
    "to_bank",
)


def with_features(
    payments_df: DataFrame, codes: CodeBook, id_col: str = "txn_id"
) -> DataFrame:
    """Add ``features``, a struct of ten doubles. Null features are filled with 0."""
    encoded_df = payments_df
    for column in CATEGORICAL_COLUMNS:
        encoded_df = codes.encode(
            encoded_df, column, f"{column}_code", id_col, unseen_like_null=True
        )
    derived_features = {
        "log_amount": log1p("amount_paid"),
        "amount_difference": F.abs(col("amount_paid") - col("amount_received")),
        "currency_mismatch": mismatch_flag(),
    }
    feature_cols = (
        zero_if_null(derived_features.get(name, col(name)).cast("double")).alias(name)
        for name in PAYMENT_FEATURES
    )
    return encoded_df.select(
        *payments_df.columns, struct(*feature_cols).alias("features")
    )


def build_transaction_features(payments_df: DataFrame) -> DataFrame:
    """Return ``txn_id`` and the ten features, fitting the category codes on the same payments."""
    codes = CodeBook.learn(payments_df, CATEGORICAL_COLUMNS)
    return with_features(payments_df, codes).select("txn_id", "features.*")
