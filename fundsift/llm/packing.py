"""Pack documents into fixed-length training sequences with little padding.

Spark builds a histogram of document piece lengths, a linear program over that histogram decides
which lengths share a sequence, and each piece is assigned a slot in the plan by its rank among
pieces of the same length. A document is split only if it exceeds the sequence length or if the
available lengths cannot fill the sequences.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fundsift.llm.arrays import split_batches
from fundsift.llm.corpus import DOCUMENT_WEIGHT, doc_id, text_bytes
from fundsift.llm.cutting_stock import (
    Pattern,
    find_split_points,
    cutting_plan,
    demand_after_splits,
)
from fundsift.llm.tokens import END_ID, broadcast_encoder
from fundsift.operators.folds import row_count
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import repartition_small_scan
from fundsift.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

# The linear program has one constraint per size, so lengths are bucketed for longer sequences.
_MAX_SIZES = 1024

_PIECE_NUMBERS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _PIECE_NUMBERS), "ids binary"]
)
_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "ranks",
    "first_sequence",
    "copies",
    "first_offset",
)

# (document ID, document token count, piece start offset, piece token IDs)
_Piece = tuple[int | None, int, int, np.ndarray]


@dataclass(frozen=True)
class _Scale:
    """Quantization of piece lengths into the size units used by the linear program."""

    grain: int
    capacity: int

    @classmethod
    def of(cls, sequence_length: int) -> "_Scale":
        bucket_width = -(-sequence_length // _MAX_SIZES)
        return cls(bucket_width, sequence_length // bucket_width)

    def size(self) -> Column:
        return least(ceil(col("length") / self.grain), lit(self.capacity))


def _to_piece_batch(pieces: Iterable[_Piece]) -> pa.RecordBatch:
    rows = (
        (
            document_id,
            start,
            len(ids),
            zlib.crc32(ids.astype("<u4")),
            doc_tokens,
            ids.tobytes(),
        )
        for document_id, doc_tokens, start, ids in pieces
    )
    *numeric_columns, ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in numeric_columns),
        pa.array(ids),
    ]
    return pa.record_batch(columns, names=[*_PIECE_NUMBERS, "ids"])


def _tokenize_and_split(
    docs: DataFrame, sequence_length: int, tokenizer_file: str | None, end_id: int
) -> DataFrame:
    """Tokenize the documents and split each into full-length pieces and at most one shorter one."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[_Piece]:
        for document_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
        ):
            ids = np.frombuffer(encoded, encoder.value.id_type)
            for start in range(0, len(ids), sequence_length):
                yield document_id, len(ids), start, ids[start : start + sequence_length]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_piece_batch(iter_pieces(batch)) for batch in split_batches(batches))

    return repartition_small_scan(docs.select(doc_id(), text_bytes())).mapInArrow(
        process_partition, _PIECE_SCHEMA
    )


def _split_pieces(
    pieces_df: DataFrame, split_points: np.ndarray, bucket_width: int
) -> DataFrame:
    """Recursively split pieces of hard-to-pack sizes at their ``split_points``."""

    def split_piece(piece: _Piece, size: int) -> Iterator[_Piece]:
        document_id, doc_tokens, start, ids = piece
        if split_at := split_points[size] * bucket_width:
            yield from split_piece(
                (document_id, doc_tokens, start, ids[:split_at]), split_points[size]
            )
            yield from split_piece(
                (document_id, doc_tokens, start + split_at, ids[split_at:]),
                size - split_points[size],
            )
        else:
            yield piece

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[_Piece]:
        for row in batch.to_pylist():
            ids = _unpack_token_ids(row["ids"], row["length"])
            yield from split_piece(
                (row["doc_id"], row["doc_tokens"], row["start"], ids), row["size"]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_piece_batch(iter_pieces(batch)) for batch in batches)

    return pieces_df.mapInArrow(process_partition, _PIECE_SCHEMA)


def _unpack_token_ids(ids: bytes, count: int) -> np.ndarray:
    return np.frombuffer(ids, f"<u{len(ids) // count}")


def _materialize_pieces(pieces_df: DataFrame, scale: _Scale) -> DataFrame:
    extra_columns = {"size": scale.size(), "tie": monotonically_increasing_id()}
    return materialize(pieces_df.withColumns(extra_columns))


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Map piece rank ranges to sequences and offsets, with one row per pattern and size."""
    slots = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, bins in sorted(plan.items(), reverse=True):
        offset = 0
        for size, copies in Counter(pattern).items():
            slots.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    bins * copies,
                    next_sequence_id,
                    copies,
                    offset,
                )
            )
            assigned_counts[size] += bins * copies
            offset += size * copies
        next_sequence_id += bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    max_padding: float = 0.02,
    max_pivots: int = 1_000,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. Its
    token IDs are stored in ``ids`` (little-endian, two or four bytes each), and ``ids_crc32`` is
    their checksum as 32-bit integers. Sequences are numbered from 0 and filled without gaps.
    Documents are split further if the padding fraction would exceed ``max_padding``. Raising
    ``max_pivots`` brings the linear program closer to its optimum, at about a millisecond per pivot
    regardless of corpus size.

    Every token of every row is placed exactly once, even if ``doc_id`` is null or duplicated. A
    null or empty text becomes the single token ``end_id``. Pieces of equal length are ranked by
    ``doc_id`` and ``start``, so the result does not depend on partitioning. Other columns are
    ignored, and empty input produces empty output.
    """
    scale = _Scale.of(sequence_length)
    pieces_df = _materialize_pieces(
        _tokenize_and_split(docs, sequence_length, tokenizer_file, end_id), scale
    )
    demand = np.zeros(scale.capacity + 1, np.int64)
    for size, count in pieces_df.groupBy("size").count().collect():
        demand[size] = count
    if (split_points := find_split_points(demand, max_padding)).any():
        pieces_df = _materialize_pieces(
            _split_pieces(pieces_df, split_points, scale.grain), scale
        )
        demand = demand_after_splits(demand, split_points)
    # Safe to broadcast for any corpus: a few patterns per size, each with under 50 distinct sizes.
    slots_df = broadcast(
        _build_slot_table(docs.sparkSession, cutting_plan(demand, max_pivots))
    )

    ranked_df = with_window_aggregates(
        pieces_df,
        ["size"],
        ["doc_id", "start", "ids_crc32", "doc_tokens", "tie"],
        rough_count=int(demand.sum()),
        row_weight=DOCUMENT_WEIGHT,
        rank=row_count(),
    )
    assigned_df = (
        ranked_df.join(slots_df, "size")
        .filter("rank >= first_rank AND rank < first_rank + ranks")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withColumn(
            "offset", expr("first_offset + (rank - first_rank) % copies * size")
        )
    )
    if scale.grain > 1:
        cumulative_length = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy("offset")
        )
        assigned_df = assigned_df.withColumn(
            "offset", cumulative_length - col("length")
        )
    return assigned_df.select(*_PIECE_NUMBERS, "sequence_id", "offset", "ids")


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per sequence, with padded ``input_ids`` and piece ``doc_ids`` and ``lengths``.

    A trainer can use the lengths to mask attention between pieces and find where padding begins.
    """

    @arrow_udf("array<int>")
    def pad_sequences(ids: pa.Array, counts: pa.Array) -> pa.Array:
        sequences = np.full((len(ids), sequence_length), pad_id, np.int32)
        for sequence, packed, count in zip(
            sequences, ids.to_pylist(), counts.to_pylist()
        ):
            sequence[:count] = _unpack_token_ids(packed, count)
        return pa.array(list(sequences), pa.list_(pa.int32()))

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            pad_sequences(concatenated_ids, "filled").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
