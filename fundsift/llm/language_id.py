"""Language identification with character n-gram models.

Spark counts character n-grams per language, and a Kneser-Ney model is fitted for each language. A
text is assigned the language with the lowest cross-entropy per character. It is *rejected* if its
outlier score exceeds that of nearly all held-out labelled documents and is closer to the score
expected for an unknown language. Outlier scoring uses the best model for each passage, so a text
that mixes known languages is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    least,
    left,
    lit,
    median,
    octet_length,
    reverse,
    right,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from fundsift.llm.arrays import (
    decode_utf8,
    flatten_code_points,
    concat_ranges,
    row_slices,
    split_batches,
    window_hashes,
)
from fundsift.llm.corpus import text_bytes, text_or_empty
from fundsift.llm.kneser_ney import Order, surprisal
from fundsift.operators.skew import repartition_small_scan
from fundsift.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_TRAINING_BYTES = 16_000_000
MAX_LANGUAGES = 1_000
REJECTION_RATE = 0.01

_CALIBRATE_EVERY = 5
_GRAMS_PER_STEP = 1 << 20
_PASSAGE_CHARS = 64
# The cross-entropy of a text of this length varies about twice as much as that of a long one.
_NOISY_CHARS = 50
_PREDICTION_SCHEMA = """lang_pred string, score double, cross_entropy double, runner_up_entropy double,
    mixed_entropy double, chars bigint"""


def _to_normalized_code_points(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase, collapse whitespace and left-pad each text; return code points and offsets."""
    padding = " " * (order - 1)
    return flatten_code_points(
        [f"{padding}{' '.join(text.lower().split())} " for text in texts]
    )


def _distinct_grams(
    code_points: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams (one per row) and the n-gram index at each position."""
    for start in range(0, len(code_points) - order + 1, _GRAMS_PER_STEP):
        hashes = window_hashes(
            code_points[start : start + _GRAMS_PER_STEP + order - 1], order
        )
        positions = np.arange(start, start + len(hashes))
        lengths = np.diff(np.clip(offsets, start, start + len(hashes)))
        in_bounds = positions + order <= np.repeat(offsets[1:], lengths)
        encoded = pa.array(hashes[in_bounds]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = positions[in_bounds]
        yield code_points[ngram_starts[:, None] + np.arange(order)], ngram_ids


def _outlier_score(excess_entropy: Column, chars: Column) -> Column:
    return excess_entropy * sqrt(chars / (chars + _NOISY_CHARS))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models and median cross-entropies, with the rejection threshold."""

    orders: dict[str, list[Order]]
    order: int
    usual_entropy: dict[str, float] = field(default_factory=dict)
    max_oddness: float = float("inf")

    def _passage_bits(
        self, code_points: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return surprisal in bits per language and passage. ``starts`` holds n-gram offsets."""
        bits = np.zeros((max(len(self.orders), 1), len(starts)))
        processed = 0
        for ngrams, ngram_ids in _distinct_grams(code_points, offsets, self.order):
            first, end = np.searchsorted(
                starts, [processed + 1, processed + len(ngram_ids)]
            ) - [1, 0]
            boundaries = np.maximum(starts[first:end] - processed, 0)
            for total, orders in zip(bits, self.orders.values()):
                total[first:end] += np.add.reduceat(
                    surprisal(orders, ngrams)[ngram_ids], boundaries
                )
            processed += len(ngram_ids)
        return bits

    def _verdicts(self, texts: list[str]) -> pa.StructArray:
        code_points, offsets = _to_normalized_code_points(texts, self.order)
        chars = np.diff(offsets) - (self.order - 1)
        num_passages = np.maximum(chars // _PASSAGE_CHARS, 1)
        passage_offsets = (
            concat_ranges(np.zeros_like(num_passages), num_passages) * _PASSAGE_CHARS
        )
        starts = np.repeat(np.cumsum(chars) - chars, num_passages) + passage_offsets
        passage_bits = self._passage_bits(code_points, offsets, starts)
        first_passages = np.flatnonzero(passage_offsets == 0)
        bits = np.add.reduceat(passage_bits, first_passages, axis=1)
        mixed_bits = np.add.reduceat(passage_bits.min(axis=0), first_passages)
        is_unknown = np.array(
            [not (self.orders and any(map(str.isalpha, text))) for text in texts]
        )
        best_indices = np.where(is_unknown, len(self.orders), bits.argmin(axis=0))
        runner_up_bits = np.sort(bits, axis=0)[1:].min(axis=0, initial=np.inf)
        columns = {
            "lang_pred": pa.array([*self.orders, UNDETERMINED]).take(best_indices),
            "score": np.where(
                is_unknown, 0, 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            ),
            "cross_entropy": pa.array(bits.min(axis=0) / chars, mask=is_unknown),
            "runner_up_entropy": pa.array(runner_up_bits / chars, mask=is_unknown),
            "mixed_entropy": pa.array(mixed_bits / chars, mask=is_unknown),
            "chars": chars,
        }
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a prediction struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``chars``.

        It also contains ``runner_up_entropy``, from the second-best model, and ``mixed_entropy``,
        from the best model for each passage.
        """
        # Safe to broadcast: the n-grams of each order are bounded by the sample's size in bytes.
        broadcast_models = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            chunks = (
                broadcast_models.value._verdicts(decode_utf8(texts[rows]))
                for rows in row_slices(texts)
            )
            return pa.concat_arrays(chunks)

        # Mark as nondeterministic so a downstream filter does not evaluate the UDF twice.
        return predict.asNondeterministic()(text.cast("binary"))

    def oddness(self, prediction: Column) -> Column:
        """Return the cross-entropy in excess of the language median, discounted for short texts."""
        if not self.usual_entropy:
            return lit(0.0)
        medians = create_map(
            *(lit(x) for pair in self.usual_entropy.items() for x in pair)
        )
        fallback = lit(max(self.usual_entropy.values()))
        expected = coalesce(medians[prediction["lang_pred"]], fallback)
        return _outlier_score(
            prediction["mixed_entropy"] - expected, prediction["chars"]
        )


def _sample_training_texts(labelled_df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct texts in hash order until each language reaches its byte quota."""
    sample_key = (shiftrightunsigned(xxhash64("text"), 11) / 2.0**53).alias("draw")
    valid_df = labelled_df.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    keyed_df = valid_df.select("*", sample_key, octet_length("text").alias("bytes"))
    stats = (
        keyed_df.groupBy("lang")
        .agg(F.sum("bytes"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    quota = max_bytes / max(len(stats), 1)
    # Prefilter each language to about twice its quota to bound the window partition size.
    thresholds = [
        (lang, max(2 * quota / size, min_key)) for lang, size, min_key in stats
    ]
    threshold_map = create_map(*(lit(x) for pair in thresholds for x in pair))
    window = Window.partitionBy("lang").orderBy("draw", "text")
    return (
        keyed_df.filter(
            col("draw") <= threshold_map.cast("map<string, double>")[col("lang")]
        )
        .distinct()
        .withColumn("before", F.sum("bytes").over(window) - col("bytes"))
        .withColumn("calibrates", row_number().over(window) % _CALIBRATE_EVERY == 0)
        .filter(col("before") < quota)
        .select("lang", "text", "calibrates")
    )


def _count_ngrams(training_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams by ``lang`` and ``gram``, using continuation counts for lower orders."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                texts = decode_utf8(batch["text"].filter(pc.equal(batch["lang"], lang)))
                for ngrams, ngram_ids in _distinct_grams(
                    *_to_normalized_code_points(texts, order), order
                ):
                    offsets = np.arange(len(ngrams) + 1, dtype=np.int32) * order
                    ngram_array = pa.ListArray.from_arrays(
                        offsets, ngrams.astype(np.int32).ravel()
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngram_array,
                        np.bincount(ngram_ids),
                    ]
                    yield pa.record_batch(columns, names=["lang", "gram", "count"])

    texts_df = repartition_small_scan(training_df.select("lang", text_bytes()))
    partial_df = texts_df.mapInArrow(
        count_partition, "lang string, gram array<int>, count bigint"
    )
    counts_df = level_df = partial_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    for length in reversed(range(1, order)):
        level_df = level_df.groupBy("lang", F.slice("gram", 2, length).alias("gram"))
        level_df = level_df.agg(F.count("count").alias("count"))
        counts_df = counts_df.union(level_df)
    return counts_df


def _build_ngram_orders(counts: pa.Table, lang: str, order: int) -> Iterator[Order]:
    lang_counts = counts.filter(pc.field("lang") == lang)
    for length in range(1, order + 1):
        level = lang_counts.filter(pc.list_value_length(pc.field("gram")) == length)
        ngrams = (
            pc.list_flatten(level["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, length)
        )
        yield Order.from_counts(ngrams, level["count"].to_numpy())


def _fit_models(training_df: DataFrame, order: int) -> LanguageModels:
    counts = _count_ngrams(training_df, order).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    return LanguageModels(
        {lang: list(_build_ngram_orders(counts, lang, order)) for lang in languages},
        order,
    )


def _estimate_outlier_threshold(scores_df: DataFrame, count: int, rate: float) -> float:
    """Estimate the outlier score exceeded by a fraction ``rate`` of texts, from ``count`` samples.

    Uses the conformal threshold, or a normal approximation if there are too few samples.
    """
    if top_k := int(rate * (count + 1)):
        return (
            scores_df.orderBy(desc("oddness"))
            .limit(top_k)
            .agg(F.min("oddness"))
            .first()[0]
        )
    (deviation,) = scores_df.agg(median(F.abs("oddness"))).first()
    return deviation * NormalDist().inv_cdf(rate) / NormalDist().inv_cdf(0.25)


def _calibrate_threshold(
    models: LanguageModels, holdout_df: DataFrame, rate: float
) -> LanguageModels:
    """Calibrate the rejection threshold on held-out texts.

    Uses the higher of the threshold for ``rate`` and the midpoint between known and unknown
    languages, since ``rate`` alone would reject that fraction of even a clean corpus. Unknown
    languages are simulated by the lower of a text's runner-up and reversed-text cross-entropies.
    """
    spark = holdout_df.sparkSession
    prediction = col("verdict")
    predictions_df = holdout_df.select(
        models.verdict(spark, text_or_empty()).alias("verdict"),
        models.verdict(spark, reverse(text_or_empty())).alias("backwards"),
    )
    scored_df = materialize(predictions_df).filter(
        prediction["cross_entropy"].isNotNull()
    )
    medians_df = scored_df.groupBy("verdict.lang_pred").agg(
        median("verdict.mixed_entropy"), F.count("*")
    )
    medians = medians_df.collect()
    models = replace(
        models, usual_entropy={lang: entropy for lang, entropy, _ in medians}
    )
    if not (medians and rate):
        return models
    outlier_scores_df = scored_df.select(models.oddness(prediction).alias("oddness"))
    rate_threshold = _estimate_outlier_threshold(
        outlier_scores_df, sum(count for *_, count in medians), rate
    )
    unknown_entropy = least("verdict.runner_up_entropy", "backwards.cross_entropy")
    margin = _outlier_score(
        unknown_entropy - prediction["cross_entropy"], prediction["chars"]
    )
    (median_margin,) = scored_df.agg(median(margin)).first()
    return replace(models, max_oddness=max(rate_threshold, median_margin / 2))


def fit_language_models(
    labelled_df: DataFrame,
    order: int = ORDER,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModels:
    """Fit language models on rows with a non-null ``lang`` and at least one letter in ``text``.

    ``max_training_bytes`` is split equally across languages, and whole, distinct texts are sampled
    until each quota is reached. Every fifth text is held out to calibrate the threshold, so at most
    a fraction ``rejection_rate`` of in-distribution documents is rejected, and far fewer when the
    languages are well separated. With a small holdout set, that rate is only an estimate.
    If no language has five texts, calibration uses a preliminary fit that holds out the last fifth
    of each text instead. Only a rate of 0 disables rejection. Labels are not validated: any junk
    that is labelled and sampled is learned as part of its language.
    """
    sample_df = materialize(_sample_training_texts(labelled_df, max_training_bytes))
    models = _fit_models(sample_df.filter("NOT calibrates"), order)
    holdout_df = sample_df.filter("calibrates")
    if not (models.orders and holdout_df.isEmpty()):
        return _calibrate_threshold(models, holdout_df, rejection_rate)
    suffix_length = expr(f"int(length(text) DIV {_CALIBRATE_EVERY})")
    prefix_models = _fit_models(
        sample_df.withColumn("text", left("text", F.length("text") - suffix_length)),
        order,
    )
    suffixes_df = sample_df.withColumn("text", right("text", suffix_length))
    return replace(
        _calibrate_threshold(prefix_models, suffixes_df, rejection_rate),
        orders=models.orders,
    )


def _with_predictions(docs: DataFrame, models: LanguageModels) -> DataFrame:
    prediction = col("verdict")
    scored_df = repartition_small_scan(docs).select(
        struct("*").alias("row"),
        models.verdict(docs.sparkSession, text_or_empty()).alias("verdict"),
    )
    has_letter = coalesce(col("row.text").rlike(r"\p{L}"), lit(False))
    is_outlier = coalesce(models.oddness(prediction) > models.max_oddness, lit(False))
    return scored_df.withColumn("rejected", ~has_letter | is_outlier)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on ``text``.

    Existing columns with these names are replaced. ``score`` is the predicted language's posterior
    probability under a uniform prior, and ties are broken alphabetically. A text that is null or
    has no letters is labelled ``und`` with score 0 and rejected. Models fitted without labelled
    text predict ``und`` for every text, but reject no additional rows.
    """
    row = col("row")
    for name in ("lang_pred", "score", "cross_entropy"):
        row = row.withField(name, col("verdict")[name])
    row = row.withField("rejected", col("rejected"))
    return _with_predictions(docs, models).select(row.alias("row")).select("row.*")


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, leaving all columns unchanged."""
    return _with_predictions(docs, models).filter("NOT rejected").select("row.*")
