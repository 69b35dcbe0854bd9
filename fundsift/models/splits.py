"""Exact, deterministic stratified splits of accounts.

Accounts are ordered within each class by a seeded hash of the account number, so a split depends
only on the accounts and their labels. The input must have ``from_account`` and ``is_fraud``
columns and is scanned more than once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, xxhash64

from fundsift.functions.money import ratio
from fundsift.operators.folds import row_count
from fundsift.operators.ordered import with_window_aggregates

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5


def _shuffle_within_class(accounts: DataFrame, seed: int) -> DataFrame:
    order = [xxhash64(lit(seed), "from_account"), "from_account"]
    return with_window_aggregates(
        accounts,
        ["is_fraud"],
        order,
        draw=row_count(),
        class_size=row_count().of_group(),
    )


def _compute_test_size(class_size_col: str, test_fraction: float) -> Column:
    return F.round(col(class_size_col) * test_fraction).cast("bigint")


def stratified_split(
    accounts: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column marking ``test_fraction`` of each class (rounded) as ``test``."""
    is_test = col("draw") <= _compute_test_size("class_size", test_fraction)
    split = when(is_test, "test").otherwise("train")
    return _shuffle_within_class(accounts, seed).select(
        *accounts.columns, split.alias("split")
    )


def assign_stratified_folds(
    accounts: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within a class, fold sizes differ by at most one."""
    fold = ((col("draw") - 1) % num_folds + 1).cast("int")
    return _shuffle_within_class(accounts, seed).select(
        *accounts.columns, fold.alias("fold")
    )


def balanced_class_weight(class_size_col: str) -> Column:
    """Return the mean class size divided by this class's size. Expects one row per class."""
    all_classes = Window.partitionBy()
    return ratio(avg(class_size_col).over(all_classes), class_size_col)


def compute_class_weights(
    accounts: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return the account count, train and test sizes, and training weight of each class."""
    return (
        accounts.groupBy("is_fraud")
        .agg(count("*").alias("account_count"))
        .withColumn("test_accounts", _compute_test_size("account_count", test_fraction))
        .withColumn("train_accounts", col("account_count") - col("test_accounts"))
        .withColumn("weight", balanced_class_weight("train_accounts"))
        .select(
            "is_fraud", "account_count", "train_accounts", "test_accounts", "weight"
        )
    )
