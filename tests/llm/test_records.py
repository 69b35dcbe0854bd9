import struct
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from fundsift.llm import records
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    get_token_ids,
)
from tests.support.compare import assert_rows

ROWS = [
    (n * 37 % 101, make_random_text(n, n)) for n in range(101)
] + make_edge_case_documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("record set")
    records.write_records(make_documents_df(spark, ROWS), str(path), shard_bytes=2_000)
    return path


def test_frame_matches_documented_byte_layout():
    frame = records.encode_frame(b"123456789")
    # The CRC-32 of "123456789" is the standard check value 0xCBF43926.
    assert frame[:8] == struct.pack("<Q", 9) and frame[12:21] == b"123456789"
    assert frame[21:] == struct.pack("<I", (0x724D97E8 + 0xA282EAD8) % 2**32)


def test_decode_detects_every_bit_flip_and_truncation():
    frame = records.encode_frame(b"some ids")
    assert records.decode_frame(frame) == b"some ids"
    frame_int = int.from_bytes(frame)
    flipped_frames = [
        (frame_int ^ 1 << bit).to_bytes(len(frame)) for bit in range(8 * len(frame))
    ]
    for corrupt_frame in flipped_frames + [frame[:end] for end in range(len(frame))]:
        with pytest.raises(ValueError):
            records.decode_frame(corrupt_frame)


def test_shards_round_trip_all_rows(spark, folder):
    expected = [
        (doc_id, np.array(get_token_ids(text), "<u4").tobytes())
        for doc_id, text in ROWS
    ]
    assert_rows(
        records.read_records(spark, str(folder)).select("doc_id", "ids"), expected
    )


def test_index_is_sorted_by_doc_id_and_has_valid_frame_offsets(spark, folder):
    index = records.read_index(spark, str(folder)).orderBy("record_no").collect()
    doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [entry.doc_id for entry in index] == [None, None, *doc_ids]
    token_counts = [entry.n_tokens for entry in index]
    assert [entry.start for entry in index] == [0, *accumulate(token_counts[:-1])]
    assert len({entry.shard for entry in index}) > 10
    for entry in index:
        shard = (folder / "shards" / entry.shard).read_bytes()
        payload = records.decode_frame(shard[entry.offset : entry.offset + entry.size])
        assert len(payload) == 10 + 2 * entry.n_tokens


def test_shuffled_read_is_deterministic_permutation(spark, folder):
    epochs = (records.read_shuffled(spark, str(folder), seed) for seed in (1, 1, 2))
    baseline_rows, same_seed_rows, other_seed_rows = (
        epoch.collect() for epoch in epochs
    )
    assert baseline_rows == same_seed_rows != other_seed_rows
    assert_rows(
        records.read_records(spark, str(folder)).drop("n_tokens"), other_seed_rows
    )


def test_write_fails_if_output_exists(spark, folder):
    with pytest.raises(AnalysisException):
        records.write_records(make_documents_df(spark, ROWS[:1]), str(folder))


def test_read_fails_on_corrupt_shard(spark, folder, tmp_path):
    # Deliberately corrupt a copy of a shard by flipping one bit.
    shard = bytearray(next((folder / "shards").glob("part-*")).read_bytes())
    shard[15] ^= 1
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "part-0").write_bytes(shard)
    with pytest.raises(
        PythonException, match="part-0: the record at byte 0 is damaged"
    ):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    records.write_records(make_documents_df(spark, []), str(tmp_path))
    assert records.read_records(spark, str(tmp_path)).isEmpty()
    assert records.read_shuffled(spark, str(tmp_path), 1).isEmpty()
