import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortlab.llm import joins, queries, simhash
from cohortlab.llm.components import connected_components
from cohortlab.runtime.bounded import create_local_dataframe
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    generate_text,
    load_sample_rows,
    write_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_report_matches_brute_force(spark, small_dir, tmp_path):
    long_text = generate_text(1, 3000)
    rows = load_sample_rows(small_dir) + [
        (-i, f"{long_text.upper()} {generate_text(i, 12 * i)}") for i in range(1, 20)
    ]
    fingerprints = {
        row[0]: fingerprint(row[1]) for row in [*rows, (-99, generate_text(2, 80_000))]
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 4)
    )
    assert max(map(len, components.values())) > 3
    expected = [
        (
            doc_id,
            f"{doc_fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[doc_fingerprint]
            ),
        )
        for doc_id, doc_fingerprint in fingerprints.items()
    ]
    data_dir = write_documents(tmp_path, [*rows, (-99, generate_text(2, 80_000))])
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicates(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "distance, max_variants", [(0, 10**6), (3, 10**6), (4, 10**6), (4, 20_000)]
)
def test_edges_produce_same_components_as_all_pairs_search(
    spark, distance, max_variants
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in (120, 10, 10, 5, 5, 2, 2, 2):
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_fingerprint_edges(
        fingerprints_df, distance, max_variants
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_of_path_and_star_graphs_with_small_partitions(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(150)]
    edges += [(-5, -6), (-6, -5), (-9, -9)]
    random.Random(0).shuffle(edges)
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), 40
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        find_connected_components(set(np.ravel(edges)), edges).values()
    )


def test_deduplication_keeps_one_row_per_component_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    text_a = generate_text(1, 2000)
    text_b = generate_text(2, 100)
    text_c = generate_text(3, 100)
    expected = [(3, text_a), (3, text_b), (None, text_c), (8, None)]
    docs_df = documents(
        spark,
        expected
        + [
            (3, text_a),
            (4, text_a + " more"),
            (4, text_a),
            (None, text_a),
            (None, text_c),
            (9, " "),
        ],
    )
    result_df = simhash.drop_near_duplicates(docs_df)
    assert_same_rows(collect_sorted_rows(result_df.select("doc_id", "text")), expected)
    assert preserves_extra_columns(result_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
