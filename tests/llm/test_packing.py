import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsift.llm.cutting_stock import (
    find_split_points,
    cutting_plan,
    demand_after_splits,
    fractional_plan,
)
from fundsift.llm.packing import assemble_sequences, pack_documents
from fundsift.llm.tokens import Encoder
from fundsift.llm.word_cache import WordCache
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    get_token_ids,
    tokenizer,
)

FRAGMENTS = [
    *" \n\t\r.,!'s7aZé中😀\xa0\x85\x1c\u2003\u3000",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return tokenizer(request.param), Encoder(tokenizer(request.param).to_str())


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    reference_tokenizer, encoder = encoders
    actual = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in actual] == expected


def test_word_cache_distinguishes_similar_words_and_resets_when_full():
    cache, miss_counts = WordCache(max_bytes=400), []

    def reverse_words(words: pa.Array) -> pa.Array:
        miss_counts.append(len(words))
        return pa.array([word[::-1] for word in words.to_pylist()])

    similar_words = [b"the same start %d and the same end" % i for i in range(9)]
    for words in (
        [b"a", b"b", b"a"],
        [b"b", b"a"],
        similar_words[:1],
        similar_words[1:],
        [b"a"],
    ):
        assert cache.map(pa.array(words), reverse_words).to_pylist() == [
            word[::-1] for word in words
        ]
    assert miss_counts == [2, 1, 8, 1]


def make_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(size, 0) for size in range(capacity + 1)])


def test_column_generation_reaches_known_optimum():
    demand = make_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert sum(
        num_bins for _, num_bins in fractional_plan(demand, 100)
    ) == pytest.approx(452.25)
    assert cutting_plan(demand, 100).total() == 453
    assert cutting_plan(demand, 0).total() > 470


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_cutting_plan_matches_demand_and_splits_bound_waste(counts):
    demand = make_histogram(40, counts)
    split_demand = demand_after_splits(demand, find_split_points(demand, 0.02))
    plan = cutting_plan(split_demand, 200)
    packed_counts = Counter()
    for pattern, num_bins in plan.items():
        assert sum(pattern) <= 40
        packed_counts.update(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    assert make_histogram(40, packed_counts).tolist() == split_demand.tolist()
    total_size = sum(size * count for size, count in counts.items())
    assert split_demand @ np.arange(41) == total_size
    assert plan.total() * 40 <= 1.02 * total_size + 3 * 40


@pytest.mark.parametrize("length", [64, 1024, 3001])
def test_packs_each_token_exactly_once_without_gaps(spark, small_shares, length):
    rows = [
        (n, make_random_text(n, 3 + 7 * n % 300)) for n in range(200)
    ] + make_edge_case_documents()
    chunks = pack_documents(
        make_documents_df(spark, rows), length, max_pivots=50
    ).collect()

    expected = Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in ((doc_id, get_token_ids(text)) for doc_id, text in rows)
        for position, token in enumerate(ids)
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u2")
        assert (len(ids), zlib.crc32(ids.astype("<u4"))) == (
            chunk.length,
            chunk.ids_crc32,
        )
        indexed_tokens = enumerate(ids, chunk.start)
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *pair) for pair in indexed_tokens
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= length
    )
    assert len(sequence_lengths) <= 1.02 * expected.total() / length + 1


def test_documents_just_over_half_sequence_length_are_split_not_padded(
    spark, small_shares
):
    text = " a" * 36
    chunks_df = pack_documents(
        make_documents_df(spark, [(n, text) for n in range(300)]), 64
    )
    sequences = assemble_sequences(chunks_df, 64, pad_id=-1).collect()
    assert len(sequences) <= 1.02 * 300 * 37 / 64 + 1
    token_counts = Counter(
        token for sequence in sequences for token in sequence.input_ids
    )
    assert token_counts - Counter({-1: token_counts[-1]}) == Counter(
        get_token_ids(text) * 300
    )
    for sequence in sequences:
        assert sequence.input_ids[sum(sequence.lengths) :] == [-1] * (
            64 - sum(sequence.lengths)
        )


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )
