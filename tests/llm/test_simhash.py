import random

import numpy as np
import pytest
import xxhash

from fundsift.llm.components import connected_components
from fundsift.llm.hamming_join import hamming_classes
from fundsift.llm.hamming_trie import Trie, class_labels
from fundsift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from fundsift.operators.skew import HotKeys, key_hash
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.compare import assert_rows
from tests.support.tables import make_df


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(values, max_distance: int) -> list[set[int]]:
    clusters, unvisited = [], set(values)
    while unvisited:
        cluster = [unvisited.pop()]
        for value in cluster:
            neighbours = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            cluster += neighbours
        clusters.append(set(cluster))
    return clusters


def make_clustered_fingerprints(
    count: int, num_centres: int, seed: int = 0
) -> list[int]:
    """Generate distinct, clustered fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_centres))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(rng.choice(values[: rng.choice([3, count])]) ^ flip_mask)
    return sorted(set(values))


@pytest.mark.parametrize(("distance", "exact_bits"), [(0, 0), (4, 0), (4, 20), (9, 3)])
def test_trie_finds_each_pair_within_distance_once(distance, exact_bits):
    values = make_clustered_fingerprints(700, 20)
    actual = np.hstack(
        list(Trie(np.array(values, np.uint64)).close_pairs(distance, exact_bits))
    )
    expected = [
        [i, j]
        for i, a in enumerate(values)
        for j, b in enumerate(values)
        if i < j and (a ^ b).bit_count() <= distance and (a ^ b) >> 64 - exact_bits == 0
    ]
    assert sorted(map(sorted, actual.T.tolist())) == expected


def test_pruning_connected_subtrees_preserves_clusters():
    rng = random.Random(5)
    centres = [rng.getrandbits(14) << 30 for _ in range(40)]
    values = sorted({rng.choice(centres) | rng.getrandbits(9) for _ in range(3_000)})
    labels = class_labels(np.array(values, np.uint64), 3, 0)
    cluster_min = {
        value: min(members)
        for members in reference_clusters(values, 3)
        for value in members
    }
    assert [values[label] for label in labels] == [
        cluster_min[value] for value in values
    ]
    assert 1 < len(set(labels)) < 40


def test_splitting_skewed_branches_preserves_edges(spark, small_shares):
    values = make_clustered_fingerprints(900, 1)
    rng = random.Random(3)
    values += {0xABCDEF << 40 | rng.getrandbits(24) for _ in range(1_100)}
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in values], "fingerprint bigint"
    )
    clusters = [
        sorted(map(signed, members)) for members in reference_clusters(values, 4)
    ]
    expected = [(member, members[0]) for members in clusters for member in members[1:]]
    assert_rows(hamming_classes(fingerprints_df, 4), expected)


def test_isolated_subtree_in_skewed_branch_keeps_its_edges(
    spark, small_shares, monkeypatch
):
    def mark_all_keys_hot(df, keys, _):
        hashes = df.select(key_hash(keys)).distinct().collect()
        return HotKeys(tuple(keys), tuple(value for (value,) in hashes))

    monkeypatch.setattr(HotKeys, "find", mark_all_keys_hot)
    # Each cluster fills one subtree. The outlier differs from its only neighbour in four of the six
    # blocks, so the pair shares only one branch, which also contains the other cluster.
    cluster_mask = 0xFF << 24
    outlier_mask = 1 << 23 | 1 << 41 | 1 << 52 | 1 << 62
    values = [
        *(n << 54 for n in range(20)),
        *(cluster_mask | n << 54 for n in range(19)),
        cluster_mask | outlier_mask,
    ]
    fingerprints_df = make_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    expected = [
        (value, value & cluster_mask)
        for value in values
        if value not in (0, cluster_mask)
    ]
    assert_rows(hamming_classes(fingerprints_df, 4), expected)


def test_connected_components_handles_long_path_and_large_star(spark, small_shares):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5_000, 5_000),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_near_duplicate_groups_and_dedup_match_brute_force(spark):
    rows = [
        (n, f"{make_random_text(n % 12, 300)} {make_random_text(n, n % 7).upper()}")
        for n in range(90)
    ]
    rows += [
        *make_edge_case_documents(),
        (None, rows[0][1]),
        (200, "ÉA b"),
        (201, "éa b"),
        (202, "Éa\x0bB"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    canonical_ids = {}
    for members in (clusters := reference_clusters(fingerprints, 4)):
        doc_ids = [
            n
            for (n, _), fp in zip(rows, fingerprints)
            if fp in members and n is not None
        ]
        canonical_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    assert any(len(members) > 2 for members in clusters)

    docs_df = make_documents_df(spark, rows)
    expected = [
        (doc_id, signed(fp), canonical_ids[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert_rows(find_near_duplicate_groups(docs_df), expected)
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert len(deduped_rows) == len(clusters) and all(
        row[2:] == COLLIDING_COLUMNS for row in deduped_rows
    )
    assert all(
        row.doc_id == canonical_ids[reference_fingerprint(row.text)]
        for row in deduped_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_corpus_without_near_duplicates_is_unchanged(spark, rows):
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, rows)).select("doc_id", "text"),
        rows,
    )
