"""End-to-end tests for the predefined queries and the corpus pipeline on full data directories."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundsift.llm import queries
from fundsift.llm.corpus import CORPUS_SCHEMAS, read_corpus
from fundsift.sources.scratch import materialize
from tests.llm import test_pii, test_substring_dedup
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    get_token_ids,
)
from tests.support.compare import assert_rows
from tests.support.tables import make_arrow_table, read_table_rows


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def write_corpus(data_dir, **rows_by_table) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def stored(stored_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(stored_dir, "documents")
    )


def test_line_dedup_matches_reference_sql(spark, stored_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{stored_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            queries.get_reference_sql("repeated_line_removal")
        ).fetchall()
    assert_rows(queries.repeated_line_removal(spark, stored_dir), expected)


def test_token_records_match_the_tokenizer(spark, stored_dir, stored):
    encoded = [np.array(get_token_ids(text), "<u4") for _, text in stored]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(dict(stored), offsets, map(len, encoded), map(zlib.crc32, encoded))
    assert_rows(queries.token_records(spark, stored_dir), expected)


def test_substring_dedup_matches_brute_force(spark, stored_dir, stored):
    expected = []
    for doc_id, spans, deduped_text in test_substring_dedup.reference_substring_dedup(
        stored, 200
    ):
        bytes_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped_text) + bytes_removed,
                bytes_removed,
                len(spans),
                sha256(deduped_text),
            )
        )
    assert_rows(queries.repeated_string_removal(spark, stored_dir), expected)


def test_pii_spans_cover_all_identifiers_and_skip_clean_documents(
    spark, stored_dir, stored
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, stored_dir).collect()
    }
    assert len(rows_by_id) == len(stored)
    for doc_id, text in stored:
        row = rows_by_id[doc_id]
        base_spans = [
            ":".join(map(str, span))
            for span in test_pii.reference_pii_spans(text or "")
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and bool(
            base_spans
        ) == bool(row.spans)


def test_language_predictions_are_accurate_on_held_out_documents(spark, stored_dir):
    predictions_df = queries.language_predictions(spark, stored_dir)
    rows = predictions_df.join(read_corpus(spark, stored_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95
    assert np.mean([row.rejected for row in rows]) < 0.04


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    clean_docs = [(n, make_random_text(n, 150)) for n in range(700)]
    footer = make_random_text("footer", 8)
    benchmark_text = make_random_text("item", 30)
    footer_docs = [
        (800, f"{make_random_text(800, 150)}\n{footer}"),
        (801, f"{make_random_text(801, 150)}\n{footer}"),
    ]
    expected_drops = {
        "language_id": (900, make_random_text("junk", 150, "#$%xq")),
        "near_dedup": (901, make_random_text("long", 30_000)[:-3]),
        "decontamination": (902, f"{make_random_text(902, 150)} {benchmark_text}"),
    }
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)])
    docs_df = make_documents_df(
        spark,
        [
            *clean_docs,
            *footer_docs,
            *expected_drops.values(),
            *make_edge_case_documents(first_id=750),
        ],
    )
    lang_expr = "if(doc_id IN (3, 900), NULL, 'aa') AS lang"
    docs_df = docs_df.selectExpr("*", lang_expr, "bigint(NULL) AS n_chars")
    columns = docs_df.columns
    previous_ids = {row.doc_id for row in docs_df.collect()}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert docs_df.columns == columns and all(
            row[2:-2] == COLLIDING_COLUMNS for row in rows
        )
        dropped_ids = previous_ids - {row.doc_id for row in rows}
        previous_ids = {row.doc_id for row in rows}
        assert dropped_ids & {900, 901, 902} == (
            {expected_drops[name][0]} if name in expected_drops else set()
        )
        assert len(dropped_ids & set(range(700))) <= (
            25 if name == "language_id" else 0
        )

    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[800].text.endswith(footer) and rows_by_id[
        801
    ].text == make_random_text(801, 150)
    assert rows_by_id[801].n_chars == len(rows_by_id[801].text)
    first_chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
        "start = 0"
    )
    expected = [(row.doc_id, len(get_token_ids(row.text))) for row in rows]
    assert_rows(first_chunks_df.select("doc_id", "doc_tokens"), expected)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_cli_writes_padded_sequences(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "A short text.", "en"), (2, "A short text.")]
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    # Line deduplication empties the second document, leaving only its end-of-text token.
    ids = get_token_ids("A short text.")
    expected = [(0, ids + [0] * (1024 - len(ids)), [1, 2], [len(ids), 1])]
    assert_rows(spark.read.parquet(str(tmp_path / "sequences")), expected)
