"""Exact substring deduplication: remove every long substring that repeats anywhere in a corpus.

A Burrows-Wheeler transform of the whole corpus would not fit in one task, so texts are split into
segments by :mod:`~fundsift.llm.anchors`. A segment with a unique anchor cannot contain a repeat.
The remaining segments are shuffled by anchor, and each task searches its partition block by block
with :mod:`~fundsift.llm.bwt`. Anchors are only partition keys; matching compares the actual bytes.

Duplicates are resolved as early as possible: whole texts first, then anchors and segments within
each batch. This prevents frequent passages from causing partition skew.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    length,
    sort_array,
    struct,
    xxhash64,
)

from fundsift.llm.anchors import SAMPLE_FRACTION, Anchoring
from fundsift.llm.arrays import split_batches
from fundsift.llm.bwt import repeated_ranges
from fundsift.llm.corpus import doc_id, text_bytes
from fundsift.session import get_shuffle_partitions
from fundsift.sources.scratch import materialize

MIN_LENGTH = 200

_BLOCK_BYTES = 1 << 17
_RANGES_PER_BATCH = 50_000

# Each text is keyed by a 96-bit hash.
_TEXT_KEY_COLUMNS = ["high", "low"]
_LOCATION_ARROW_TYPES = {
    "high": pa.int64(),
    "low": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_LOCATION_SCHEMA = "high bigint, low int, start int, end int"
_ROUTING_ARROW_TYPES = {
    "anchor": pa.int64(),
    "lane": pa.int32(),
    "recurs": pa.bool_(),
} | _LOCATION_ARROW_TYPES
_ROUTING_SCHEMA = f"anchor bigint, lane int, recurs boolean, {_LOCATION_SCHEMA}"
_SPANS_TYPE = "array<struct<start: int, end: int>>"

_Location = tuple[int, int, int, int]


def _to_arrow_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=pa.schema(types))


def _find_shared_segments(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return each text's ``segments`` whose anchor occurs more than once."""
    anchoring_broadcast = texts.sparkSession.sparkContext.broadcast(anchoring)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, anchors, known_repeats = (
                anchoring_broadcast.value.segments(batch["text"])
            )
            _, first_idx, inverse, counts = np.unique(anchors, True, True, True)
            high, low = (batch[name].to_numpy()[rows] for name in _TEXT_KEY_COLUMNS)
            # Each anchor's first row represents the batch with salt (``lane``) 0. The rest are
            # already known to repeat, so they can be salted rather than co-located.
            salts = low | 1
            salts[first_idx] = 0
            is_repeated = known_repeats | (counts[inverse] > 1)
            columns = [anchors, salts, is_repeated, high, low, starts, starts + lengths]
            yield pa.record_batch(columns, schema=pa.schema(_ROUTING_ARROW_TYPES))

    has_duplicate_anchor = count("*").over(Window.partitionBy("anchor", "lane")) > 1
    return (
        texts.mapInArrow(extract_anchors, _ROUTING_SCHEMA)
        .withColumn("recurs", F.col("recurs") | has_duplicate_anchor)
        .filter("recurs")
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("start", "end", "anchor"))).alias("segments")
        )
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, including its bytes only on the first occurrence in each batch."""
    for batch in split_batches(batches):
        locations: dict[tuple[int, bytes], list[_Location]] = {}
        for row in batch.select([*_TEXT_KEY_COLUMNS, "text", "segments"]).to_pylist():
            for start, end, anchor in map(dict.values, row["segments"] or ()):
                location = (row["high"], row["low"], start, end)
                locations.setdefault((anchor, row["text"][start:end]), []).append(
                    location
                )
        rows = []
        for (anchor, segment), (first, *duplicates) in locations.items():
            rows.append((anchor, 0, bool(duplicates), *first, segment))
            rows += (
                (anchor, location[1] | 1, True, *location, None)
                for location in duplicates
            )
        if rows:
            yield _to_arrow_batch(rows, _ROUTING_ARROW_TYPES | {"segment": pa.binary()})


def _find_block_repeats(
    block: dict[bytes, _Location | None], min_length: int
) -> Iterator[_Location]:
    """Yield a block's repeated ranges. Segments without a location are only matched against."""
    if block:
        locations = list(block.values())
        for segment_idx, start, end in repeated_ranges(
            list(block), min_length
        ).tolist():
            if locations[segment_idx]:
                high, low, offset, _ = locations[segment_idx]
                yield high, low, offset + start, offset + end


def _iter_repeats(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[_Location]:
    """Yield the repeated ranges of the input segments, which must be sorted by anchor."""
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_pylist() for col in batch.columns))
    )
    block: dict[bytes, _Location | None] = {}
    block_bytes = 0
    for _, anchor_rows in groupby(rows, itemgetter(0)):
        distinct: dict[bytes, _Location | None] = {}
        for _, _, is_repeated, *location, segment in anchor_rows:
            if is_repeated or segment in distinct:
                yield from filter(None, (location, distinct.get(segment)))
                location = None
            if segment:
                distinct[segment] = location
        if any(distinct.values()):
            block |= distinct
            block_bytes += sum(map(len, distinct))
        if block_bytes >= _BLOCK_BYTES:
            yield from _find_block_repeats(block, min_length)
            block, block_bytes = {}, 0
    yield from _find_block_repeats(block, min_length)


def _find_repeated_ranges(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return each text's repeated ``ranges``, sorted by start. Ranges may overlap."""
    min_length = anchoring.window

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = _iter_repeats(batches, min_length)
        while chunk := list(islice(repeats, _RANGES_PER_BATCH)):
            yield _to_arrow_batch(chunk, _LOCATION_ARROW_TYPES)

    return (
        texts.join(
            _find_shared_segments(texts, anchoring).hint("merge"),
            _TEXT_KEY_COLUMNS,
            "left",
        )
        .mapInArrow(_extract_segments, f"{_ROUTING_SCHEMA}, segment binary")
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor", "lane")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_repeats, _LOCATION_SCHEMA)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("ranges"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with no exact duplicate, merge its ranges into spans and remove them."""
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    types = {"doc_id": pa.int64(), "spans": pa.list_(span_type), "kept": pa.binary()}

    def build_output_row(row: dict) -> tuple:
        bounds: list[int] = []
        for start, end in map(dict.values, row["ranges"] or ()):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += (start, end)
        gaps = map(slice, [0, *bounds[1::2]], [*bounds[::2], None])
        spans = list(zip(bounds[::2], bounds[1::2]))
        return row["doc_id"], spans, b"".join(row["text"][gap] for gap in gaps)

    for batch in split_batches(batches):
        if rows := [
            build_output_row(row) for row in batch.to_pylist() if row["copies"] == 1
        ]:
            yield _to_arrow_batch(rows, types)


def remove_repeated_strings(
    docs: DataFrame, min_length: int = MIN_LENGTH, sample_share: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return each row's ``doc_id``, removed UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs at another
    position in any text. All occurrences are removed, including the first. Spans are maximal and
    end-exclusive, and may split a multi-byte character. Null text is treated as empty. Duplicate
    rows count as repeats, so they are emptied unless shorter than ``min_length``. ``doc_id`` is
    passed through, other columns are ignored, and empty input produces empty output.

    ``sample_share`` is the fraction of texts sampled to detect passages frequent enough to cause
    skew. It does not affect the result.
    """
    rows = docs.select(doc_id(), text_bytes())
    is_long = length("text") >= min_length
    keyed = rows.filter(is_long).withColumns(
        {"high": xxhash64("text"), "low": F.hash("text")}
    )
    # All three consumers of this DataFrame read every column so that they reuse one shuffle.
    texts = keyed.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.first("text").alias("text"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    ranges = _find_repeated_ranges(
        texts, Anchoring.for_texts(keyed, min_length, sample_share)
    )
    unique_docs = texts.join(
        ranges.hint("merge"), _TEXT_KEY_COLUMNS, "left"
    ).mapInArrow(_remove_spans, f"doc_id bigint, spans {_SPANS_TYPE}, kept binary")

    lengths = materialize(
        keyed.select("doc_id", *_TEXT_KEY_COLUMNS, length("text").alias("end"))
    )
    duplicate_keys = materialize(
        lengths.groupBy(*_TEXT_KEY_COLUMNS).count().filter("count > 1")
    )
    duplicate_docs = lengths.join(
        duplicate_keys, _TEXT_KEY_COLUMNS, "left_semi"
    ).selectExpr("doc_id", "array(struct(0 AS start, end))", "X''")
    short_docs = rows.filter(~is_long).select(
        "doc_id", array().cast(_SPANS_TYPE), "text"
    )
    return unique_docs.union(duplicate_docs).union(short_docs)
