"""Detect documents contaminated with exact or approximate matches of an evaluation benchmark.

Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space. Long
benchmark items are split into overlapping pieces. Items are indexed in blocks and broadcast to the
tasks that scan the corpus. The search scans the corpus once per block and does not shuffle it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    length,
    sort_array,
)

from fundsift.llm.arrays import decode_utf8, flatten_code_points, split_batches
from fundsift.llm.corpus import ROW_KEY_TYPE, row_key, text_bytes, wrap_rows
from fundsift.llm.qgram_filter import QGramIndex
from fundsift.operators.folds import sum_of
from fundsift.operators.ordered import with_window_aggregates
from fundsift.operators.skew import repartition_small_scan
from fundsift.operators.stacking import union_by_name
from fundsift.sources.scratch import materialize
from fundsift.sources.tables import create_empty_df

_HIT_SCHEMA = f"row_key {ROW_KEY_TYPE}, piece_no bigint, edits bigint"
_PROBES_PER_PIECE = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching documents against benchmark items.

    A document matches an item if it contains one of the item's probes with at most ``error_rate``
    edits per character. A probe is any substring of ``probe_chars`` characters, or the whole item
    if it is shorter. Items under ``min_chars`` are skipped because they would match by chance.
    ``gram_chars`` and ``probes_per_block`` only affect performance: a block holds about
    ``probes_per_block * probe_chars`` characters.
    """

    probe_chars: int = 60
    error_rate: float = 0.1
    min_chars: int = 30
    gram_chars: int = 7
    probes_per_block: int = 50_000


def normalize_texts(texts: list[str]) -> list[str]:
    """Lowercase each text and join its alphanumeric runs with single spaces."""
    code_points, offsets = flatten_code_points([f"{text.lower()} " for text in texts])
    is_alnum = np.zeros(code_points.max(initial=0) + 1, bool)
    is_alnum[code_points] = True
    is_alnum[is_alnum] = [
        chr(code_point).isalnum() for code_point in np.flatnonzero(is_alnum)
    ]
    in_word = is_alnum[code_points]
    keep_mask = in_word | np.roll(in_word, 1)
    normalized = np.where(in_word, code_points, np.uint32(ord(" ")))
    normalized[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = ord("\n"), True
    lines = normalized[keep_mask].tobytes().decode("utf-32-le").split("\n")
    return [line.rstrip(" ") for line in lines[:-1]]


def _split_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Split items into distinct (``item_id``, ``piece``) rows, with every probe inside a piece."""
    size = config.probe_chars
    step = config.probe_chars * _PROBES_PER_PIECE

    def split_item(item: str) -> list[str]:
        last_start = max(len(item) - size, 0)
        starts = range(0, last_start + 1, step) if len(item) >= config.min_chars else []
        return [item[start : start + step + size - 1] for start in starts]

    @arrow_udf("array<string>")
    def split_items(items: pa.Array) -> pa.Array:
        return pa.array(
            map(split_item, normalize_texts(decode_utf8(items))), pa.list_(pa.string())
        )

    return benchmark.select(
        "item_id", explode(split_items(text_bytes())).alias("piece")
    ).distinct()


def _search_block(
    texts: DataFrame, block: pa.Table, config: OverlapConfig
) -> DataFrame:
    """Search all texts for one block of numbered pieces and materialize the hits."""
    pieces = block["piece"].to_pylist()
    index = QGramIndex(pieces, config.gram_chars, config.error_rate, config.probe_chars)
    index_bc = texts.sparkSession.sparkContext.broadcast(
        (index, block["piece_no"].to_numpy())
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, piece_numbers = index_bc.value
        for batch in split_batches(batches):
            for row_idx, piece_idx, edits in index.search(
                normalize_texts(decode_utf8(batch["text"]))
            ):
                columns = [
                    batch["row_key"].take(row_idx),
                    piece_numbers[piece_idx],
                    edits,
                ]
                yield pa.record_batch(columns, names=["row_key", "piece_no", "edits"])

    hits = materialize(texts.mapInArrow(search, _HIT_SCHEMA))
    index_bc.destroy()
    return hits


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each matching (``row_key``, ``item_id``) pair with the ``edits`` of its best probe."""
    pieces = materialize(_split_benchmark_items(benchmark, config))
    unique_pieces = pieces.select("piece").distinct()
    # Number pieces by cumulative length in probes, so a piece_no range bounds a block's size.
    running_size = sum_of(ceil(length("piece") / config.probe_chars))
    numbered = materialize(
        with_window_aggregates(unique_pieces, [], ["piece"], piece_no=running_size)
    )
    texts = repartition_small_scan(docs.select(row_key(), text_bytes()))
    hits = [create_empty_df(docs.sparkSession, _HIT_SCHEMA)]
    block_col = expr(f"(piece_no - 1) DIV {config.probes_per_block}")
    for (block_id,) in numbered.select(block_col).distinct().collect():
        hits.append(
            _search_block(
                texts, numbered.filter(block_col == block_id).toArrow(), config
            )
        )
    items = materialize(numbered.join(pieces, "piece").select("piece_no", "item_id"))
    grouped_hits = (
        union_by_name(hits).join(items, "piece_no").groupBy("row_key", "item_id")
    )
    return grouped_hits.agg(F.min("edits").alias("edits"))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and the matching benchmark items.

    ``n_items`` counts the matching items, ``item_ids`` lists their sorted IDs, and ``edits`` is the
    minimum edit distance of any matching probe, or null. Items with a null ID are searched and
    together count as one unlisted item. Null and empty texts never match on either side, and an
    empty benchmark flags no rows. Only ``text`` is compared; other columns are ignored.
    """
    matches = find_benchmark_matches(docs, benchmark, config).groupBy("row_key")
    matches = matches.agg(
        count("*").alias("n_items"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    return (
        docs.select(row_key())
        .join(materialize(matches), "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(item_ids, array()) AS item_ids",
            "edits",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving the input columns."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark, config).select("row_key").distinct()
    )
    return (
        wrap_rows(docs).join(contaminated_keys, "row_key", "left_anti").select("row.*")
    )
