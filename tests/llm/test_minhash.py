import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, xxhash64

from fundsift.llm.minhash import MinHash, as_hex, with_fingerprints
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    get_executed_plan,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.tables import make_df


def jaccard(left: str, right: str) -> float:
    tokenized = left.split(), right.split()
    a, b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in tokenized
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("bits", "words"), [(4, 400), (4, 12), (1, 100), (8, 40)])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits, words):
    minhash = MinHash(bits=bits)
    pairs = [
        (
            f"{make_random_text(n, words)} {make_random_text((n, 1), words // 2)}",
            f"{make_random_text(n, words)} {make_random_text((n, 2), 3)}",
        )
        for n in range(150)
    ]
    fingerprints = (minhash.fingerprint(col(name)) for name in "ab")
    similarity_df = make_df(spark, pairs, "a string, b string").select(
        "*", minhash.likeness(*fingerprints)
    )
    errors = [
        similarity - jaccard(a, b) for a, b, similarity in similarity_df.collect()
    ]
    assert abs(statistics.mean(errors)) < 0.015 and statistics.stdev(errors) < 0.065


def test_filled_bins_keep_min_hash_and_empty_bins_are_densified(spark):
    minhash = MinHash(shingle_words=1, bins=16, bits=32)
    words = make_random_text("bins", 12).split()
    hashes_df = make_df(spark, [(w,) for w in words], "word string").select(
        xxhash64(array("word"))
    )
    min_hash_by_bin = {
        (h >> 60) + 8: h for (h,) in sorted(hashes_df.collect(), reverse=True)
    }
    candidates_df = make_df(
        spark,
        [(n, m) for n in range(16) for m in min_hash_by_bin.values()],
        "bin int, m bigint",
    )
    rehashed_rows = candidates_df.select(
        "*", xxhash64("bin", "m").bitwiseAND(2**32 - 1)
    ).collect()
    source_hashes = {
        (bin_id, low_bits): min_hash for bin_id, min_hash, low_bits in rehashed_rows
    }

    (hex_digits,) = (
        spark.range(1).select(as_hex(minhash.fingerprint(lit(" ".join(words))))).first()
    )
    selected_hashes = [
        source_hashes[bin_id, int(hex_digits[8 * bin_id : 8 * bin_id + 8], 16)]
        for bin_id in range(16)
    ]
    assert len(min_hash_by_bin) < 16 and all(
        selected_hashes[bin_id] == min_hash
        for bin_id, min_hash in min_hash_by_bin.items()
    )


def test_unrelated_short_texts_have_low_similarity(spark):
    minhash = MinHash()
    fingerprints = (
        minhash.fingerprint(concat(lit(word), "id")) for word in ("one ", "other ")
    )
    similarity = minhash.likeness(*fingerprints)
    min_similarity, max_similarity = (
        spark.range(300).agg(F.min(similarity), F.max(similarity)).first()
    )
    assert min_similarity == 0 and max_similarity < 0.1


def test_fingerprints_handle_edge_cases_and_normalise_text(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "Some  Words\nhere"),
        (2, " some words here "),
    ]
    result_df = with_fingerprints(
        make_documents_df(spark, rows).withColumn("fingerprint", lit(0))
    )
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS, "fingerprint"]
    by_text = {row.text: tuple(row.fingerprint) for row in result_df.collect()}
    assert by_text[None] == by_text[""] == by_text[" \t\n"] and len(by_text[None]) == 16
    assert by_text[rows[-1][1]] == by_text[rows[-2][1]]
    assert len(set(by_text.values())) == len(by_text) - 3
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Exchange")
    )
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
