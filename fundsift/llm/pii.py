"""Mask PII and the terms that could re-identify it (Sánchez and Batet, 2016).

Each direct identifier is a protected *entity*. Masking it is not enough if another word in the
text, such as a surname, rarely occurs in the corpus without it. The word then discloses

    PMI(entity; word) = log p(entity | word) - log p(entity)

of the entity's information content, ``-log p(entity)``. Probabilities are estimated from the
fractions of distinct texts that contain the entity, the word, or both. Only built-in functions are
used, and a text without an identifier is shuffled only if it is a likely duplicate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from fundsift.functions.columns import with_computed
from fundsift.llm.corpus import wrap_rows
from fundsift.llm.identifiers import (
    gaps_between,
    identifier_spans,
    located,
    replaced,
    span,
)
from fundsift.llm.lambdas import let, sorted_contains
from fundsift.operators.pruning import bloom_prefilter
from fundsift.operators.skew import repartition_small_scan
from fundsift.sources.scratch import materialize

TERM = "term"
TERM_PLACEHOLDER = f"[{TERM}]"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def first_letters(term: Column) -> Column:
    """Generalise a term to its prefix, without a taxonomy: ``okafor`` becomes ``oka*``."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Limits on how much information a word may disclose about an entity.

    A word anywhere in a text with the entity is risky if it discloses more than the fraction
    ``max_disclosure`` of the entity's information and the two co-occur in at least ``min_support``
    distinct texts. A single other text is enough to re-identify the entity.
    ``generalise`` maps a lowercase word to a broader term or null, e.g. with a taxonomy lookup.
    The broader term is not used if it is also risky.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    generalise: Callable[[Column], Column] = first_letters


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _extract_terms(words: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct lowercased words and their generalisations."""

    def add_generalisations(terms: Column) -> Column:
        generalised = transform(terms, lambda term: policy.generalise(term))
        return array_union(terms, array_compact(generalised))

    return let(
        transform(array_distinct(words), lambda word: lower(word)), add_generalisations
    )


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("row.text", lit("")))


def _text_key() -> Column:
    """Return a content hash, so duplicate texts share a key."""
    return unhex(sha2(_valid_text(), 256)).alias("text_key")


def _extract_entities_and_terms(
    pii_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Extract each distinct text's ``entities`` and the ``terms`` outside their spans."""
    entities = transform("spans", lambda s: concat_ws(":", s["kind"], s["value"]))
    words = transform(
        gaps_between(_valid_text(), col("spans")), lambda gap: _words(gap["text"])
    )
    return pii_df.select(
        "text_key",
        array_distinct(entities).alias("entities"),
        _extract_terms(flatten(words), policy).alias("terms"),
    ).dropDuplicates(["text_key"])


def _compute_document_frequencies(
    rows_df: DataFrame, policy: DisclosurePolicy
) -> tuple[DataFrame, int]:
    """Return the number of distinct texts per ``term`` and the total number of distinct texts.

    Counts all rows and then subtracts the duplicates, to avoid shuffling unique texts.
    """
    texts_df = rows_df.select(
        _valid_text().alias("text"), xxhash64(_valid_text()).alias("hash")
    )
    duplicate_hashes_df = materialize(
        texts_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    duplicates_df = (
        bloom_prefilter(texts_df, duplicate_hashes_df)
        .groupBy("text")
        .count()
        .filter("count > 1")
    )
    corrections_df = materialize(
        duplicates_df.selectExpr("text", "1 - count AS weight")
    )
    weighted_df = texts_df.selectExpr("text", "1L AS weight").union(
        repartition_small_scan(corrections_df)
    )
    terms_df = weighted_df.select(
        explode(_extract_terms(_words(col("text")), policy)).alias("term"), "weight"
    )
    (text_count,) = weighted_df.agg(F.sum("weight")).first()
    return (
        terms_df.groupBy("term").agg(F.sum("weight").alias("term_texts")),
        text_count or 0,
    )


def _find_risky_terms(
    rows_df: DataFrame, pii_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (``text_key``, ``term``) pairs that exceed the disclosure limit for an entity."""

    def filter_by_support(counts_df: DataFrame) -> DataFrame:
        # Materialize so Spark can apply skew join optimization to hot entities or terms.
        return materialize(
            counts_df.filter(col(counts_df.columns[-1]) >= policy.min_support)
        )

    extracted_df = materialize(_extract_entities_and_terms(pii_df, policy))
    term_counts_df, text_count = _compute_document_frequencies(rows_df, policy)
    entities_df = extracted_df.select("text_key", explode("entities").alias("entity"))
    entity_counts_df = entities_df.groupBy("entity").agg(
        count("*").alias("entity_texts")
    )
    mentions_df = materialize(
        entities_df.join(filter_by_support(entity_counts_df), "entity")
    )
    candidates_df = bloom_prefilter(
        repartition_small_scan(extracted_df), mentions_df.select("text_key")
    )
    terms_df = candidates_df.select("text_key", explode("terms").alias("term"))
    information_content = log2(lit(text_count) / col("entity_texts"))

    def exceeds_disclosure(pair_count: Column) -> Column:
        # A term adjacent to an identifier may not be a whole word, so term_texts can undercount it.
        pmi = information_content + log2(
            pair_count / greatest("term_texts", pair_count)
        )
        return pmi > policy.max_disclosure * information_content

    # Before counting, prune terms that would be safe even if they were in all of an entity's texts.
    pairs_df = terms_df.join(filter_by_support(term_counts_df), "term", "left").join(
        mentions_df, "text_key"
    )
    pairs_df = materialize(pairs_df.filter(exceeds_disclosure(col("entity_texts"))))
    pair_counts_df = pairs_df.groupBy(
        "entity", "term", "entity_texts", "term_texts"
    ).count()
    risky_df = filter_by_support(
        pair_counts_df.filter(exceeds_disclosure(col("count")))
    ).select("entity", "term")
    return pairs_df.join(risky_df, ["entity", "term"]).select("text_key", "term")


def _term_spans(risky_terms: Column, policy: DisclosurePolicy) -> Column:
    """Return the spans of all occurrences of a row's risky terms outside its identifiers."""

    def find_spans_in_gap(gap: Column) -> Column:
        def word_to_span(word: Column, end: Column) -> Column:
            def build_span(term: Column) -> Column:
                generalised = policy.generalise(term)
                replacement = when(
                    ~sorted_contains(risky_terms, generalised), generalised
                ).otherwise(TERM_PLACEHOLDER)
                term_span = span(TERM, word, gap["start"] + end, term, replacement)
                return when(sorted_contains(risky_terms, term), term_span)

            return let(lower(word), build_span)

        return located(gap["text"], _WORD_PATTERN, word_to_span)

    return flatten(
        transform(gaps_between(_valid_text(), col("spans")), find_spans_in_gap)
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return every row with its sanitised ``text`` and the ``spans`` replaced in the original.

    Identifiers become ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``. When a risky word co-occurs
    with its entity, every occurrence in that text is generalised, falling back to ``[term]``.
    Spans have ``kind``, ``start`` and ``end``, with offsets in code points, and are sorted by start.

    Rows without an identifier, including null and empty texts, are unchanged. Duplicate texts count
    once in the statistics, and ``doc_id`` may be null or duplicated. An existing ``spans`` column
    is replaced and all other columns are kept. Empty input produces empty output.
    """
    rows_df = wrap_rows(repartition_small_scan(docs))
    scanned_df = with_computed(rows_df, "spans", let(_valid_text(), identifier_spans))
    pii_df = materialize(
        scanned_df.filter("size(spans) > 0").select(_text_key(), "row", "spans")
    )
    sorted_terms = sort_array(collect_set("term")).alias("risky")
    risky_terms_df = materialize(
        _find_risky_terms(rows_df, pii_df, policy).groupBy("text_key").agg(sorted_terms)
    )

    combined_spans = sort_array(concat("spans", _term_spans(col("risky"), policy)))
    all_spans = when(isnull("risky"), col("spans")).otherwise(combined_spans)
    masked_df = with_computed(
        pii_df.join(risky_terms_df, "text_key", "left"), "spans", all_spans
    ).select(
        col("row")
        .withField("text", replaced(_valid_text(), col("spans")))
        .alias("row"),
        "spans",
    )
    clean_df = scanned_df.filter("size(spans) = 0").select("row", "spans")
    output_spans = transform(
        "spans",
        lambda s: struct(*(s[name].alias(name) for name in ("kind", "start", "end"))),
    )
    output_row = col("row").withField("spans", output_spans).alias("row")
    return masked_df.union(clean_df).select(output_row).select("row.*")
