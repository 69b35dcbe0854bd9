import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsift.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
    normalize_texts,
)
from fundsift.llm.qgram_filter import QGramIndex
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.compare import assert_rows
from tests.support.tables import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def min_substring_edit_distance(probe: str, text: str) -> int:
    """Return the minimum edit distance between the probe and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for i, probe_char in enumerate(probe, start=1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (probe_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"x{text[pos]}"]) + text[pos + 1 :]
    return text


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZé9 _\n,İ😀\0")))
def test_normalization_keeps_words_and_single_spaces(texts):
    assert normalize_texts(texts) == [
        " ".join(re.findall(r"[^\W_]+", text.lower())) for text in texts
    ]


@pytest.mark.parametrize(("q", "error_rate"), [(7, 0.1), (3, 0.2), (5, 0.0)])
def test_qgram_filter_matches_full_alignment(q, error_rate):
    rng = random.Random(q)
    probes = [make_random_text(n, 30, "abc")[: 30 + 10 * n] for n in range(5)]
    excerpts = [corrupt_text(probes[n % 5], n % 11, rng) for n in range(77)]
    texts = [
        make_random_text(n, n % 3, "abc") + e + make_random_text(-n, n % 4, "abc")
        for n, e in enumerate(excerpts)
    ]
    texts += ["", probes[4][:35], probes[4][35:], probes[3][4:], probes[3][:-4]]
    actual = {}
    for hits in QGramIndex(probes, q, error_rate).search(texts):
        for text, probe, edits in zip(*hits):
            actual[text, probe] = min(edits, actual.get((text, probe), edits))
    expected = {
        (text_idx, probe_idx): edits
        for text_idx, text in enumerate(texts)
        for probe_idx, probe in enumerate(probes)
        if (edits := min_substring_edit_distance(probe, text))
        <= error_rate * len(probe) + 1e-9
    }
    assert actual == expected and len(expected) >= 7


def test_search_processes_large_hit_counts_in_chunks():
    hits = QGramIndex(["a" * 80, "a" * 40 + "b" * 40], 7, 0.1).search(
        ["b", "a" * 70_000]
    )
    assert {(text, probe) for chunk in hits for text, probe, _ in zip(*chunk)} == {
        (1, 0)
    }


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(probes_per_block=9)]
)
def test_flags_contaminated_documents_and_keeps_clean_ones(spark, overlap):
    item = make_random_text("item", 50)
    short_item = make_random_text("short", 8)
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, "too short"),
        (4, None),
        (5, ""),
        (6, short_item),
    ]
    benchmark = make_df(
        spark, [*items, (None, make_random_text("unnamed", 30))], ITEMS_SCHEMA
    )
    contaminated = [
        (
            10,
            f"{make_random_text(1, 20_000)} {item} {make_random_text(2, 30)}",
            1,
            [1],
            0,
        ),
        (11, item.upper().replace(" ", ",\n  "), 1, [1], 0),
        (12, f"{make_random_text(3, 9)} {item[77:167]}", 1, [1], 0),
        (
            13,
            "".join("x" if pos % 20 == 5 else char for pos, char in enumerate(item)),
            1,
            [1],
            3,
        ),
        (14, f"{short_item}. {item}", 3, [1, 2, 6], 0),
        (None, make_random_text("unnamed", 30), 1, [], 0),
    ]
    clean = [
        (10, "too short"),
        (21, item[:50]),
        (22, item[::-1]),
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(spark, [row[:2] for row in contaminated] + clean)
    expected = [
        (doc_id, True, *match_details) for doc_id, _, *match_details in contaminated
    ]
    expected += [(doc_id, False, 0, [], None) for doc_id, _ in clean]
    assert_rows(flag_contamination(docs, benchmark, overlap), expected)
    assert_rows(
        drop_contaminated(docs, benchmark, overlap),
        [(*row, *COLLIDING_COLUMNS) for row in clean],
    )


def test_detects_probe_length_excerpt_at_every_offset(spark):
    item = make_random_text("item", 250).replace(" ", "")
    excerpts = [(start, item[start : start + 60]) for start in range(len(item) - 59)]
    actual = flag_contamination(
        make_documents_df(spark, excerpts), make_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert_rows(actual, [(start, True, 1, [1], 0) for start, _ in excerpts])


@pytest.mark.parametrize(
    ("q", "error_rate", "window"), [(7, 0.1, 60), (3, 0.2, 25), (5, 0.0, 20)]
)
def test_sliding_window_search_matches_full_alignment(q, error_rate, window):
    rng = random.Random(q)
    probes = [
        make_random_text(n, 40, "abc")[: window + extra]
        for n, extra in enumerate((-5, 3, 21))
    ]
    excerpts = [
        probes[n % 3][rng.randrange(1 + n % 3 * 9) :][: window + 4] for n in range(48)
    ]
    texts = [
        make_random_text(n, n % 2, "abc") + corrupt_text(e, n % 8, rng)
        for n, e in enumerate(excerpts)
    ]
    actual, expected = {}, {}
    for hits in QGramIndex(probes, q, error_rate, window).search(texts):
        for text, probe, edits in zip(*hits):
            actual[text, probe] = min(edits, actual.get((text, probe), edits))
    for probe_idx, probe in enumerate(probes):
        size = min(len(probe), window)
        windows = [
            probe[start : start + size] for start in range(len(probe) - size + 1)
        ]
        for text_idx, text in enumerate(texts):
            edits = min(
                min_substring_edit_distance(probe_window, text)
                for probe_window in windows
            )
            if edits <= error_rate * size + 1e-9:
                expected[text_idx, probe_idx] = edits
    assert actual == expected and expected


def test_empty_tables(spark):
    rows = [(1, make_random_text(1, 40))]
    docs = make_documents_df(spark, rows)
    benchmark = make_df(spark, rows, ITEMS_SCHEMA)
    assert_rows(flag_contamination(docs, benchmark.limit(0)), [(1, False, 0, [], None)])
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
