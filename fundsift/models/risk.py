"""Account risk model: a random forest that predicts laundering from behavior profiles."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bround,
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fundsift.functions.columns import first_matching_name
from fundsift.models.codes import CodeBook
from fundsift.models.profiles import ACCOUNT_FEATURES, build_encoded_profiles
from fundsift.models.splits import (
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    assign_stratified_folds,
    stratified_split,
)
from fundsift.operators.stacking import union_by_name
from fundsift.session import run_concurrently
from fundsift.sources.scratch import materialize
from fundsift.sources.tables import create_single_row_df

# Minimum risk score for each tier, in descending order of severity.
RISK_TIERS = {"CRITICAL": 70, "HIGH": 40, "MEDIUM": 20, "LOW": 0}

# Weights are rounded to multiples of this step, so their sums are exact regardless of task order.
_WEIGHT_STEP = 2.0**-12

# Each training task builds and shuffles a histogram per tree node, regardless of its row count.
# Beyond a small number of partitions, each needs enough rows to amortize that overhead.
_SMALL_PARTITION_COUNT = 12
_TARGET_ROWS_PER_PARTITION = 125_000


@dataclass(frozen=True)
class RiskSettings:
    """Training settings for the random forest.

    Classes larger than ``max_class_accounts`` are downsampled to about that size by a seeded hash.
    """

    trees: int = 100
    max_depth: int = 12
    max_bins: int = 64
    features_per_split: int = 3
    max_class_accounts: int = 5_000_000
    test_share: float = TEST_FRACTION
    seed: int = SEED


DEFAULT_RISK_SETTINGS = RiskSettings()


def risk_category(score_col: str = "risk_score") -> Column:
    """Map a risk score to its tier."""
    return first_matching_name(
        {tier: col(score_col) >= min_score for tier, min_score in RISK_TIERS.items()}
    )


def build_feature_vector() -> Column:
    """Assemble the profile features into an MLlib vector."""
    # Cast to float to drop the standard deviation's low-order bits, which vary with task order.
    feature_cols = (col(name).cast("float") for name in ACCOUNT_FEATURES)
    return array_to_vector(array(*feature_cols)).alias("features")


def get_training_partition_count(num_rows: int) -> int:
    """Return the number of partitions to use for a training set of ``num_rows`` rows.

    MLlib bootstraps per partition, so the count must depend on the data, not the cluster size.
    """
    return max(1, math.isqrt(num_rows // 250))


def _get_locality_sort_keys() -> list[Column]:
    """Return sort keys that cluster rows reaching the same tree nodes, for CPU cache locality."""
    log_buckets = (
        floor(log2(name)) for name in ("total_wires", "max_amount", "min_amount")
    )
    return [
        col("format_code"),
        col("mismatch_rate") > 0,
        *log_buckets,
        col("total_amount"),
    ]


def sample_balanced_classes(
    df: DataFrame,
    label_col: str,
    id_col: str,
    class_counts: dict[int, int],
    max_per_class: int,
    seed: int,
    locality_keys: Sequence[Column] = (),
) -> DataFrame:
    """Cap classes 0 and 1 at about ``max_per_class`` rows each and add a balancing ``weight``.

    Rows are sampled and partitioned by the unique ``id_col``, so results are reproducible. Large
    samples are sorted by ``locality_keys`` within each partition.
    """
    sample_sizes = {
        label: min(count, max_per_class) for label, count in class_counts.items()
    }
    num_rows = sum(sample_sizes.values())
    balanced_size = num_rows / 2
    max_partitions = max(
        _SMALL_PARTITION_COUNT, math.ceil(num_rows / _TARGET_ROWS_PER_PARTITION)
    )
    num_partitions = get_training_partition_count(num_rows)
    sort_keys = [id_col]
    if num_partitions > max_partitions:
        num_partitions = max_partitions
        sort_keys = [*locality_keys, id_col]

    def map_label(value_fn: Callable[[int], float]) -> Column:
        return when(col(label_col) == 1, value_fn(1)).otherwise(value_fn(0))

    uniform_hash = shiftrightunsigned(xxhash64(id_col, lit(seed)), 11) / 2.0**53
    weight = map_label(
        lambda label: round(balanced_size / sample_sizes[label] / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )
    return (
        df.filter(
            uniform_hash
            < map_label(lambda label: sample_sizes[label] / class_counts[label])
        )
        .repartition(num_partitions, id_col)
        .sortWithinPartitions(*sort_keys)
        .withColumn("weight", weight)
    )


@dataclass(frozen=True)
class RiskModel:
    """A random forest and its format codes. If trained on one class, it predicts only that class."""

    codes: CodeBook
    forest: RandomForestClassificationModel | None = None
    only_class: int | None = None

    @classmethod
    def fit(
        cls,
        profiles_df: DataFrame,
        codes: CodeBook,
        settings: RiskSettings = DEFAULT_RISK_SETTINGS,
    ) -> "RiskModel":
        """Train on the given profiles with balanced class weights."""
        class_counts = dict(profiles_df.groupBy("is_fraud").count().collect())
        if len(class_counts) < 2:
            return cls(codes, only_class=max(class_counts, default=0))

        max_per_class = settings.max_class_accounts
        seed = settings.seed
        locality_keys = _get_locality_sort_keys()
        sample_df = sample_balanced_classes(
            profiles_df,
            "is_fraud",
            "from_account",
            class_counts,
            max_per_class,
            seed,
            locality_keys,
        )
        train_df = sample_df.select(
            build_feature_vector(), "is_fraud", "weight"
        ).persist()
        classifier = RandomForestClassifier(
            labelCol="is_fraud",
            weightCol="weight",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(settings.features_per_split),
            cacheNodeIds=True,
            seed=settings.seed,
        )
        try:
            # copy() drops the training summary, which would pull the SparkSession into task closures.
            return cls(codes, classifier.fit(train_df).copy())
        finally:
            train_df.unpersist()

    def score(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``fraud_probability``, ``risk_score`` (0-100, one decimal) and ``risk_category``."""
        if self.forest is None:
            probabilities_df = profiles_df.withColumn(
                "fraud_probability", lit(float(self.only_class))
            )
        else:
            probability = vector_to_array(col("probability"))[1].alias(
                "fraud_probability"
            )
            predictions_df = self.forest.transform(
                profiles_df.select("*", build_feature_vector())
            )
            probabilities_df = predictions_df.select(*profiles_df.columns, probability)
        scored_df = probabilities_df.withColumn(
            "risk_score", bround(col("fraud_probability") * 100, 1)
        )
        return scored_df.withColumn("risk_category", risk_category())

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized Gini importance, or all zeros if no tree has a split."""
        if self.forest is None:
            return dict.fromkeys(ACCOUNT_FEATURES, 0.0)
        return dict(
            zip(ACCOUNT_FEATURES, self.forest.featureImportances.toArray().tolist())
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.codes.table.write.parquet(f"{path}/codes")
        only_class = lit(self.only_class).cast("int")
        classes_df = create_single_row_df(
            self.codes.table.sparkSession, only_class=only_class
        )
        classes_df.write.parquet(f"{path}/classes")
        if self.forest is not None:
            self.forest.save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Read a model written by :meth:`save`."""
        codes = CodeBook(spark.read.parquet(f"{path}/codes"))
        only_class = spark.read.parquet(f"{path}/classes").first().only_class
        if only_class is not None:
            return cls(codes, only_class=only_class)
        return cls(codes, RandomForestClassificationModel.load(f"{path}/forest"))


def fit_risk_model(
    payments_df: DataFrame, settings: RiskSettings = DEFAULT_RISK_SETTINGS
) -> tuple[RiskModel, DataFrame]:
    """Fit on the training split and return the model and all profiles with their split and score.

    Scores on training accounts are optimistically biased. Evaluate on the ``test`` rows only.
    """
    profiles_df, codes = build_encoded_profiles(payments_df)
    accounts_df = materialize(
        stratified_split(profiles_df, settings.test_share, settings.seed)
    )
    model = RiskModel.fit(accounts_df.filter("split = 'train'"), codes, settings)
    return model, model.score(accounts_df)


def compute_out_of_fold_scores(
    payments_df: DataFrame,
    num_folds: int = NUM_FOLDS,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> DataFrame:
    """Assign each profile a ``fold`` and score it with a model trained on the other folds."""
    profiles_df, codes = build_encoded_profiles(payments_df)
    accounts_df = materialize(
        assign_stratified_folds(profiles_df, num_folds, settings.seed)
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = RiskModel.fit(accounts_df.filter(~is_held_out), codes, settings)
        return materialize(model.score(accounts_df.filter(is_held_out)))

    return union_by_name(
        run_concurrently(payments_df.sparkSession, score_fold, range(1, num_folds + 1))
    )
