"""Tests for Golay keys, edges and connected components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import sort_records, rows
from threadtiers.llm import golay
from threadtiers.llm.components import EDGE_SCHEMA, connected_components
from threadtiers.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_components,
)
from threadtiers.plans.bounded import create_local_dataframe


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (x, y)
        for x, y in combinations(fingerprints, 2)
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def test_decode_finds_codeword_within_three_bits():
    words = np.random.default_rng(0).integers(0, 2**23, 100_000)
    codewords = golay.decode(words)
    assert np.bitwise_count(words ^ codewords).max() == 3
    weight_counts = np.bincount(np.bitwise_count(np.unique(codewords)))
    assert weight_counts[weight_counts > 0].tolist() == [
        1,
        253,
        506,
        1288,
        1288,
        506,
        253,
        1,
    ]


def test_fingerprints_within_four_bits_share_a_key_and_others_rarely_collide():
    def count_pairs_sharing_key(left, right):
        (left_keys, left_indices), (right_keys, right_indices) = map(
            golay.fuzzy_keys, (left, right)
        )
        shared_keys = np.intersect1d(
            left_indices << 40 | left_keys, right_indices << 40 | right_keys
        )
        return len(np.unique(shared_keys >> 40))

    rng = np.random.default_rng(1)
    fingerprints = perturbed = rng.integers(-(2**63), 2**63 - 1, 4_000)
    for _ in range(4):
        perturbed = perturbed ^ 1 << rng.integers(0, 64, len(fingerprints))
        assert count_pairs_sharing_key(fingerprints, perturbed) == len(fingerprints)
    assert count_pairs_sharing_key(fingerprints, np.roll(fingerprints, 1)) == 0


@pytest.mark.parametrize("distance, block_size", [(4, 512), (4, 16), (2, 16)])
def test_edge_connectivity_matches_brute_force_with_dense_cluster(
    spark, distance, block_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        rng.choice(centres[: rng.choice((1, 30))])
        ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for n in rng.choices(range(2, 6), k=900)
    }
    nodes = [value - 2**63 for value in fingerprints]
    fingerprints_df = create_local_dataframe(
        spark, zip(nodes), "fingerprint bigint"
    ).coalesce(2)
    edges = rows(build_fingerprint_edges(fingerprints_df, distance, block_size))
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(
        nodes, find_near_duplicate_pairs(nodes, distance)
    )


def test_connected_components_on_shuffled_path_star_and_random_graphs(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 700))]
    edges += [rng.sample(range(1_000, 1_300), 2) for _ in range(150)]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = reference_connected_components(range(1_300), edges).items()
    assert rows(connected_components(edges_df)) == [
        (n, root) for n, root in expected if root != n
    ]


def test_components_match_brute_force_with_edge_cases_and_conflicting_columns(
    spark, no_broadcast
):
    records = list(EDGE_CASE_DOCUMENTS)
    for group_id in range(4):
        words = generate_words(600, group_id)
        for n in range(12):
            words[50 * n] = "CHANGED"
            records.append((group_id + 4 * (n * 5 % 12), " \n".join(words)))
    fingerprints = [reference_simhash(text) for _, text in records]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert len(set(roots.values())) < len(roots) - 20
    component_ids = {}
    for doc_id, value in sort_records(
        (doc_id, value) for (doc_id, _), value in zip(records, fingerprints)
    ):
        component_ids.setdefault(roots[value], doc_id)
    expected = [
        (i, f"{value:016x}", component_ids[roots[value]])
        for (i, _), value in zip(records, fingerprints)
    ]

    docs_df = with_conflicting_columns(make_documents_df(spark, records), "fingerprint")
    assert rows(simhash_components(docs_df)) == sort_records(expected)
    assert rows(simhash_components(docs_df.limit(0))) == []


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    first, second, third = (generate_text(80, seed) for seed in range(3))
    records = [
        (5, first),
        (2, first.replace(" ", "\t")),
        *[(7, second)] * 2,
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*records, (None, third), (None, third)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        records[1],
        records[2],
        (8, None),
        (None, third),
    ]
