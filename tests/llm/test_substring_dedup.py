import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsift.llm.anchors import Anchoring
from fundsift.llm.bwt import repeated_ranges, suffix_array
from fundsift.llm.corpus import text_bytes
from fundsift.llm.substring_dedup import remove_repeated_strings
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.compare import assert_rows

STRINGS = st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6)


def reference_duplicate_masks(texts: list[bytes], length: int) -> list[list[bool]]:
    def get_windows(text: bytes) -> list[bytes]:
        return [text[i : i + length] for i in range(len(text) - length + 1)]

    counts = Counter(window for text in texts for window in get_windows(text))
    masks = [[False] * len(text) for text in texts]
    for mask, text in zip(masks, texts):
        for i, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                mask[i : i + length] = [True] * length
    return masks


def reference_substring_dedup(rows, length: int):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, reference_duplicate_masks(texts, length)
    ):
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), mask.__getitem__)
            if is_duplicate
        ]
        deduped_text = bytes(
            compress(text, (not is_duplicate for is_duplicate in mask))
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], deduped_text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 2**30]), max_size=70))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, max_examples=400, database=None)
@given(STRINGS, st.integers(1, 9))
def test_repeated_ranges_match_brute_force(strings, length):
    masks = [[False] * len(string) for string in strings]
    for string_index, start, end in repeated_ranges(strings, length):
        masks[string_index][start:end] = [True] * (end - start)
    assert masks == reference_duplicate_masks(strings, length)


def test_handles_shared_passages_duplicates_periodic_text_and_edge_cases(spark):
    at_threshold = make_random_text("exact", 90)[:200]
    below_threshold = make_random_text("short", 90)[:199]
    rows = [
        (
            n,
            f"{make_random_text(n, 40)} {make_random_text('notice', 80)} {make_random_text(-n, n)}",
        )
        for n in range(60)
    ]
    rows += [
        (100, f"<{at_threshold}>"),
        (101, f"({at_threshold})"),
        (102, f"<{below_threshold}>"),
        (103, f"({below_threshold})"),
    ]
    rows += [
        (104, below_threshold),
        (105, below_threshold),
        (106, "a" * 200),
        (107, "b" * 201),
        (108, "é—" * 40_000),
    ]
    rows += [
        (109, f"{make_random_text('self', 50)}|" * 2),
        (110, at_threshold[:100]),
        (111, at_threshold[100:]),
    ]
    rows += [
        (112, make_random_text("long", 30_000)[65_400:65_900]),
        *make_edge_case_documents(),
    ]
    result_df = remove_repeated_strings(
        make_documents_df(spark, rows), sample_share=0.3
    )
    assert_rows(result_df, reference_substring_dedup(rows, 200))
    assert get_executed_plan(result_df).count("ReusedExchange") >= 2


@pytest.mark.parametrize(("length", "sample_share"), [(12, 0.0), (16, 1.0), (40, 0.5)])
def test_binary_alphabet_texts_match_brute_force(spark, length, sample_share):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=length // 4 + n % 3)) for n in range(9)]
    rows = [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(120)]
    result_df = remove_repeated_strings(
        make_documents_df(spark, rows), length, sample_share
    )
    assert_rows(result_df, reference_substring_dedup(rows, length))


def test_sampling_prevents_anchor_skew_from_boilerplate(spark):
    boilerplate = make_random_text("notice", 40)[:195]
    texts = [
        f"{make_random_text(n, 60)}{boilerplate}{make_random_text(-n - 1, 60)}"
        for n in range(400)
    ]
    texts_df = make_documents_df(spark, enumerate(texts)).select(text_bytes())

    def get_max_group_size(sample_fraction: float) -> int:
        anchors = Anchoring.for_texts(texts_df, 200, sample_fraction).segments(
            pa.array(texts)
        )[3]
        return max(Counter(anchors.tolist()).values())

    assert get_max_group_size(0.0) > 300 and get_max_group_size(0.3) < 40


def test_handles_empty_input(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []
