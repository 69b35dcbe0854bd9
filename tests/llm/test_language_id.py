import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fundsift.llm import language_id
from fundsift.llm.kneser_ney import ALPHABET_SIZE, estimate_discount, surprisal
from fundsift.llm.language_id import (
    drop_rejected,
    fit_language_models,
    identify_languages,
)
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.tables import make_df

# Synthetic languages: two share an alphabet with different letter frequencies; one is disjoint.
LETTERS_BY_LANGUAGE = {
    "aa": "aaaaeiiokkllmnst",
    "oo": "aeiooooklmnnsstt",
    "zz": "абвгдеж",
}
SCHEMA = "lang string, text string"


def make_labelled_texts(count: int, seed: str = "train") -> list[tuple[str, str]]:
    pairs = LETTERS_BY_LANGUAGE.items()
    return [
        (lang, make_random_text((seed, n), 40, letters))
        for n in range(count)
        for lang, letters in pairs
    ]


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        *make_labelled_texts(300),
        (None, "no label"),
        ("aa", None),
        ("xx", "123"),
        *make_labelled_texts(1) * 200,
    ]
    return fit_language_models(make_df(spark, rows, SCHEMA), rejection_rate=0.05)


def reference_cross_entropy(training: list[str], text: str, order: int) -> float:
    def extract_ngrams(doc: str) -> list[str]:
        padded = " " * (order - 1) + " ".join(doc.lower().split()) + " "
        return [padded[pos : pos + order] for pos in range(len(padded) - order + 1)]

    counts = {
        order: Counter(ngram for doc in training for ngram in extract_ngrams(doc))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        discount = estimate_discount(np.array(list(ngram_counts.values())))
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_reference_implementation(spark):
    training = [make_random_text(n, 30) for n in range(4)]
    fitted = fit_language_models(
        make_df(spark, [("aa", text) for text in training], SCHEMA), order=3
    )
    texts = [training[0], make_random_text("new", 20), "Quite  unseen\nletters ✓"]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), fitted
    ).orderBy("doc_id")
    expected = [reference_cross_entropy(training, text, 3) for text in texts]
    assert [row.cross_entropy for row in predictions.collect()] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("context", ["   ", "kal", "q a", "???"])
def test_next_character_probabilities_sum_to_one(models, context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(ALPHABET_SIZE)],
        np.uint32,
    )
    assert np.exp2(-surprisal(models.orders["aa"], ngrams)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_held_out_accuracy_and_rejection_rate(spark, models):
    predictions = identify_languages(
        make_df(spark, make_labelled_texts(300, "test"), SCHEMA), models
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.99 * len(
        predictions
    )
    assert 0.01 < sum(row.rejected for row in predictions) / len(predictions) < 0.1


def make_synthetic_language_text(lang: str, seed: object, num_words: int = 80) -> str:
    """Sample text from a synthetic 200-word vocabulary. All such languages share one alphabet."""
    return " ".join(
        Random(f"{lang} {seed}").choices(
            make_random_text(lang, 200).split(), k=num_words
        )
    )


@pytest.mark.parametrize("known", [["one"], ["one", "two", "three"]])
def test_keeps_clean_and_mixed_texts_and_rejects_unknown_languages(spark, known):
    training = [
        (lang, make_synthetic_language_text(lang, n))
        for lang in known
        for n in range(600)
    ]
    fitted = fit_language_models(make_df(spark, training, SCHEMA))
    rows = [
        ("clean", make_synthetic_language_text(lang, -n, 10 + n))
        for lang in known
        for n in range(1, 500)
    ]
    rows += [
        ("mixed", "\n".join(make_synthetic_language_text(lang, -n) for lang in known))
        for n in range(1, 100)
    ]
    rows += [("foreign", make_synthetic_language_text("four", n)) for n in range(100)]
    rejected = identify_languages(make_df(spark, rows, SCHEMA), fitted).filter(
        "rejected"
    )
    assert Counter(row.lang for row in rejected.collect()) == {"foreign": 100}


@pytest.mark.parametrize(
    ("texts", "words", "options"),
    [
        pytest.param(100, 80, {}, id="200 documents"),
        pytest.param(
            20, 10_000, {"max_training_bytes": 1_500_000}, id="long documents"
        ),
        pytest.param(
            6, 10_000, {"max_training_bytes": 200_000}, id="too long to hold one back"
        ),
    ],
)
def test_rejects_unknown_languages_with_few_training_texts(
    spark, texts, words, options
):
    known = ["one", "two"]
    training = [
        (lang, make_synthetic_language_text(lang, n, words))
        for lang in known
        for n in range(texts)
    ]
    fitted = fit_language_models(make_df(spark, training, SCHEMA), **options)
    rows = [
        (lang, make_synthetic_language_text(lang, -n))
        for lang in [*known, "four"]
        for n in range(1, 101)
    ]
    rejected = identify_languages(make_df(spark, rows, SCHEMA), fitted).filter(
        "rejected"
    )
    assert Counter(row.lang for row in rejected.collect()) == {"four": 100}


def test_keeps_clean_texts_with_small_corpus_of_similar_languages(spark):
    fitted = fit_language_models(make_df(spark, make_labelled_texts(66), SCHEMA))
    predictions = identify_languages(
        make_df(spark, make_labelled_texts(300, "test"), SCHEMA), fitted
    ).collect()
    assert math.isfinite(fitted.max_oddness)
    assert sum(row.rejected for row in predictions) / len(predictions) < 0.1


def test_predictions_are_independent_of_other_rows_and_chunk_size(models, monkeypatch):
    texts = [
        "",
        "a",
        *(
            f"{make_random_text(n, n)} {make_random_text(n, n, LETTERS_BY_LANGUAGE['zz'])}"
            for n in range(40)
        ),
    ]
    unbatched = [models._verdicts([text])[0].as_py() for text in texts]
    monkeypatch.setattr(language_id, "_GRAMS_PER_STEP", 50)
    assert models._verdicts(texts).to_pylist() == [
        pytest.approx(prediction) for prediction in unbatched
    ]


def test_edge_case_rows_have_well_defined_predictions(spark, models):
    long_text = make_random_text("long", 250_000, LETTERS_BY_LANGUAGE["zz"])
    rows = [
        *make_edge_case_documents(),
        (1, "12 + 34 !"),
        (2, make_random_text("foreign", 60, "xyzwq")),
        (3, long_text),
    ]
    docs = make_documents_df(spark, rows).withColumn("score", lit("replaced"))
    predictions = identify_languages(docs, models).collect()
    assert len(predictions) == len(rows) and all(
        row[2 : 2 + len(COLLIDING_COLUMNS)] == COLLIDING_COLUMNS for row in predictions
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LETTERS_BY_LANGUAGE and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    by_id = {row.doc_id: row for row in predictions}
    assert by_id[2].rejected and not by_id[3].rejected and by_id[3].lang_pred == "zz"
    accepted = drop_rejected(docs, models)
    assert accepted.columns == docs.columns and accepted.count() == sum(
        not row.rejected for row in predictions
    )


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [
        *make_labelled_texts(200),
        ("big", make_random_text(1, 5_000)),
        ("big", make_random_text(2, 5_000)),
    ]
    fitted = fit_language_models(make_df(spark, rows, SCHEMA), max_training_bytes=4_000)
    assert sorted(fitted.orders) == ["aa", "big", "oo", "zz"]
    assert len(fitted.orders["aa"][-1].grams) < 1_300


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark, models
):
    fitted = fit_language_models(make_df(spark, [], SCHEMA))
    predictions = identify_languages(
        make_documents_df(spark, [(1, "words"), (2, None)]), fitted
    )
    assert sorted(predictions.select("doc_id", "lang_pred", "rejected").collect()) == [
        (1, "und", False),
        (2, "und", True),
    ]
    assert identify_languages(make_documents_df(spark, []), models).collect() == []
