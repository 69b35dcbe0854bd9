import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from fundsift.llm.cuckoo import CuckooFilter
from fundsift.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.compare import assert_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(doc_ids_by_line[normalize(x)]) < 2
            or min(doc_ids_by_line[normalize(x)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_corpus(doc_ids):
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        yield doc_id, "\n".join(
            make_random_text(rng.randrange(600), 4) for _ in range(8)
        )


def test_cuckoo_filter_supports_lookup_and_deletion():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 120_000)
    retained_keys = keys[:10_000]
    removed_keys = keys[10_000:20_000]
    absent_keys = keys[20_000:]
    cuckoo_filter = CuckooFilter.holding(keys[:20_000])
    assert (
        cuckoo_filter.may_hold(keys[:20_000]).all()
        and cuckoo_filter.may_hold(absent_keys).mean() < 0.001
    )
    cuckoo_filter.remove(removed_keys)
    assert (
        cuckoo_filter.may_hold(retained_keys).all()
        and cuckoo_filter.may_hold(removed_keys).mean() < 0.001
    )
    assert cuckoo_filter.add(removed_keys) and not cuckoo_filter.add(absent_keys)


def test_line_length_and_normalization_boundary_cases(spark):
    rows = [
        (
            5,
            "ten chars!\nnine char\nÉcole normale\nten chars!\nonly in this one\nonly in this one",
        ),
        (7, " \tTEN CHARS!\r\nnine char\nécole normale\n\nééééééééé"),
        (9, "ééééééééé\nten chars!\nten chars!"),
    ]
    expected = [
        (*rows[0], 6, 0),
        (7, "nine char\nécole normale\n\nééééééééé", 5, 1),
        (9, "ééééééééé", 3, 2),
    ]
    assert_rows(
        drop_repeated_lines(make_documents_df(spark, rows)).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_edge_case_rows_and_line_shared_by_all_documents(
    spark, small_shares, broadcast_bytes
):
    rows = [*make_corpus(range(100)), *make_edge_case_documents()]
    rows = [(doc_id, text and f"{text}\nAll rights reserved") for doc_id, text in rows]
    docs = make_documents_df(spark, rows)
    index = LineIndex.empty(spark).insert(docs)
    index = replace(
        index, repeated=replace(index.repeated, max_broadcast_bytes=broadcast_bytes)
    )
    result = index.apply(docs)
    assert result.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert_rows(result.select(*RESULT_COLUMNS), reference_line_dedup(rows))


def test_insertions_and_deletions_match_a_fresh_index(spark, warehouse):
    first_batch = list(make_corpus(range(50, 70)))
    second_batch = list(make_corpus([*range(50), *range(65, 120)]))
    index = LineIndex.empty(spark, shards=2).insert(
        make_documents_df(spark, first_batch)
    )
    index.insert(make_documents_df(spark, second_batch)).save(warehouse.folder("lines"))
    updated_index = LineIndex.load(warehouse.folder("lines"))
    all_rows = list(make_corpus(range(120)))
    assert_rows(
        updated_index.apply(make_documents_df(spark, all_rows)).select(*RESULT_COLUMNS),
        reference_line_dedup(all_rows),
    )

    added_rows = [row for row in second_batch if row not in first_batch]
    restored_index = updated_index.delete(
        make_documents_df(spark, [*added_rows, (999, None), (None, None)])
    )
    assert_rows(restored_index.counts, index.counts.collect())
    assert_rows(
        restored_index.apply(make_documents_df(spark, first_batch)).select(
            *RESULT_COLUMNS
        ),
        reference_line_dedup(first_batch),
    )
    filters = restored_index.repeated.filters.collect()
    num_fingerprints = sum(
        np.count_nonzero(CuckooFilter(slots).buckets) for _, slots in filters
    )
    assert num_fingerprints == index.counts.filter("holders > 1").count()


def test_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []
