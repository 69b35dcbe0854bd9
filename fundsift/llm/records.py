"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record set is a directory with ``shards`` and a Parquet ``index``. A shard is a sequence of frames
followed by ``SHARD_END``. All integers are little-endian::

    frame   = uint64 length | uint32 checksum(length) | payload | uint32 checksum(payload)
    payload = uint8 has_doc_id | uint8 bytes_per_id | int64 doc_id | ids

``checksum`` is a masked (rotated and offset) CRC-32, since a plain CRC is weak on data that itself
contains CRCs. Shards are written with Spark's text writer, which accepts arbitrary bytes and names
the files ``.txt``. They therefore use the standard commit protocol on any file system and are safe
against failed or duplicate task attempts.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from fundsift.functions.columns import zero_if_null
from fundsift.llm.arrays import split_batches
from fundsift.llm.corpus import DOCUMENT_WEIGHT, doc_id, text_bytes
from fundsift.llm.tokens import END_ID, broadcast_encoder
from fundsift.operators.folds import row_count, sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.sources.files import resolve_hadoop_path
from fundsift.sources.scratch import materialize

SHARD_BYTES = 16 << 20
SHARD_END = b"\nEND\n"

_MASK_OFFSET = 0xA282EAD8
_LENGTH, _CHECK, _HEADER = "<Q", "<I", "<?Bq"
_LENGTH_SIZE, _CHECK_SIZE, _HEADER_SIZE = map(
    struct.calcsize, (_LENGTH, _CHECK, _HEADER)
)
_PAYLOAD_OFFSET = _LENGTH_SIZE + _CHECK_SIZE
_ARROW_BATCH_SIZE = 500

_RECORD_SCHEMA = "shard string, offset bigint, size bigint, doc_id bigint, ids binary"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "doc_id": pa.int64(),
        "ids": pa.binary(),
    }
)


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 that follows ``data`` in a frame."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECK, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_frame(payload: bytes) -> bytes:
    """Frame the payload with a length prefix and checksums."""
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def decode_frame(data: bytes | memoryview, offset: int = 0) -> bytes | memoryview:
    """Return the frame payload at ``offset``; raise ``ValueError`` if corrupt or truncated."""

    def read_and_verify(start: int, size: int) -> bytes | memoryview:
        field = data[start : start + size]
        end = start + size
        if masked_checksum(field) != data[end : end + _CHECK_SIZE]:
            raise ValueError(f"the record at byte {offset} is damaged")
        return field

    (length,) = struct.unpack(_LENGTH, read_and_verify(offset, _LENGTH_SIZE))
    return read_and_verify(offset + _PAYLOAD_OFFSET, length)


def _parse_record(shard: str, offset: int, payload: bytes | memoryview) -> dict:
    has_doc_id, id_bytes, document_id = struct.unpack_from(_HEADER, payload)
    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=_HEADER_SIZE)
    return {
        "shard": shard,
        "offset": offset,
        "size": _PAYLOAD_OFFSET + len(payload) + _CHECK_SIZE,
        "doc_id": document_id if has_doc_id else None,
        "ids": ids.astype("<u4").tobytes(),
    }


def _iter_shard_records(shard: str, content: memoryview) -> Iterator[dict]:
    offset, end = 0, len(content) - len(SHARD_END)
    if content[end:] != SHARD_END:
        raise ValueError(f"{shard} is cut short")
    while offset < end:
        try:
            record = _parse_record(shard, offset, decode_frame(content, offset))
        except ValueError as exc:
            raise ValueError(f"{shard}: {exc}") from exc
        offset += record["size"]
        yield record


def _to_arrow_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    while chunk := list(islice(records, _ARROW_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_ARROW_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``shard``, ``offset``, ``size``, ``doc_id``, ``ids`` and ``n_tokens``.

    ``ids`` holds little-endian 32-bit integers. Shards are scanned sequentially without the index.
    A checksum mismatch or a missing end marker fails the job.
    """

    def parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                data = memoryview(content.as_buffer()).cast("B")
                yield from _to_arrow_batches(_iter_shard_records(shard, data))

    files = spark.read.format("binaryFile").load(f"{path}/shards")
    shards = files.select(substring_index("path", "/", -1).alias("shard"), "content")
    records = shards.mapInArrow(parse_shards, _RECORD_SCHEMA)
    return records.withColumn("n_tokens", expr("length(ids) DIV 4"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's location, 1-based ``record_no`` and global token offset ``start``."""
    return spark.read.parquet(f"{path}/index")


def _write_index(spark: SparkSession, path: str) -> None:
    """Build the index from the committed shards, which also verifies that they are readable."""
    locations = materialize(read_records(spark, path).drop("ids"))
    partition_id, file_number = (
        regexp_extract("shard", r"^part-(\d+)-.*c(\d+)\.txt$", group).cast("int")
        for group in (1, 2)
    )
    index = with_window_aggregates(
        locations,
        [],
        [partition_id, file_number, "offset"],
        row_weight=DOCUMENT_WEIGHT,
        record_no=row_count(),
        start=sum_of("n_tokens").before(),
    )
    index.withColumn("start", zero_if_null("start")).write.parquet(f"{path}/index")


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write one record per row, by ascending ``doc_id``, to a path with no existing record set.

    A shard rolls over once it reaches ``shard_bytes``; documents are never split. The record set
    is complete once its index exists. Null doc ids sort first and stay null, ties are ordered by
    text hash, and a null or empty text is encoded as the single token ``end_id``. Other columns
    are ignored. Empty input produces an empty record set.
    """
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        encoder = encoder_broadcast.value
        for batch in split_batches(batches):
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                has_doc_id = document_id is not None
                id_bytes = encoder.id_type.itemsize
                header = struct.pack(_HEADER, has_doc_id, id_bytes, document_id or 0)
                yield encode_frame(header + ids)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = encode_documents(batches)
        for first_frame in frames:
            shard = bytearray(first_frame)
            while len(shard) < shard_bytes and (next_frame := next(frames, None)):
                shard += next_frame
            yield pa.record_batch({"shard": pa.array([shard], pa.binary())})

    sort_keys = ["doc_id", xxhash64("text")]
    (
        docs.select(doc_id(), text_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, "shard binary")
        .select(col("shard").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(f"{path}/shards", compression="none", lineSep=SHARD_END.decode())
    )
    _write_index(docs.sparkSession, path)


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by ``seed`` alone. Only the index is shuffled.

    Tasks seek to each record through PyArrow, like a training data loader, so the path must be
    on a file system that PyArrow supports: a mounted one, HDFS, S3 or GCS.
    """
    hadoop_fs, shards_path = resolve_hadoop_path(spark, f"{path}/shards")
    shards_uri = (
        hadoop_fs.makeQualified(shards_path)
        .toUri()
        .toString()
        .replace("s3a://", "s3://")
    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(shards_uri)
        for batch in batches:
            locations = list(zip(*(column.to_pylist() for column in batch.columns)))
            records = {}
            for shard, shard_locations in groupby(sorted(locations), itemgetter(0)):
                with arrow_fs.open_input_file(f"{root}/{shard}") as file:
                    for _, offset, size in shard_locations:
                        payload = decode_frame(file.read_at(size, offset))
                        records[shard, offset, size] = _parse_record(
                            shard, offset, payload
                        )
            yield from _to_arrow_batches(map(records.get, locations))

    shuffled = read_index(spark, path).orderBy(xxhash64(lit(seed), "record_no"))
    return shuffled.select("shard", "offset", "size").mapInArrow(
        fetch_records, _RECORD_SCHEMA
    )
