import itertools
import random

import numpy as np
import pytest
import xxhash

from matchlake.llm import components, pigeonhole
from matchlake.llm.components import connected_components
from matchlake.llm.pigeonhole import (
    CostModel,
    allocate_thresholds,
    choose_partition_count,
    partition_bits,
    find_hamming_edges,
)
from matchlake.llm.queries import run_near_duplicates
from matchlake.llm.simhash import drop_near_duplicates, group_near_duplicates
from matchlake.llm.tables import read_corpus_table
from tests.llm.support import (
    create_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

NODES_SCHEMA = "node long, fingerprint long"


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, distance=3):
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root] if root not in component_ids else []
        while stack:
            component_ids[node := stack.pop()] = root
            neighbours = [
                other
                for other in fingerprints
                if (fingerprints[node] ^ fingerprints[other]).bit_count() <= distance
            ]
            stack += [
                other
                for other in neighbours
                if other not in component_ids and other not in stack
            ]
    return component_ids


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_sample_documents_match_brute_force(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    component_ids = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_tuples(run_near_duplicates(spark, small_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "partition_count"), [(3, 2), (3, 3), (3, None), (5, 4), (0, None)]
)
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, monkeypatch, distance, partition_count
):
    monkeypatch.setattr(pigeonhole, "TILE_ROWS", 16)
    rng, values = random.Random(distance), []
    # Half of the random walks start with the same upper bits. Each step is at or just over the Hamming threshold.
    for walk in range(60):
        value = rng.getrandbits(24 if walk % 2 else 64)
        for _ in range(10):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), distance + rng.choice([0, 0, 1]))
            )
            values.append(value)
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    nodes = create_df(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        NODES_SCHEMA,
    )
    expected = [
        edge
        for edge in reference_connected_components(fingerprints, distance).items()
        if edge[0] != edge[1]
    ]
    assert collect_sorted_tuples(
        connected_components(find_hamming_edges(nodes, distance, partition_count))
    ) == sort_rows(expected)


def test_dense_cluster_produces_few_edges(spark):
    values = [1 << a | 1 << b for a, b in itertools.combinations(range(63), 2)]
    assert find_hamming_edges(
        create_df(spark, list(enumerate(values)), NODES_SCHEMA), 3
    ).count() < 10 * len(values)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1)
    feasible = [
        thresholds
        for thresholds in itertools.product(range(-1, 4), repeat=3)
        if sum(thresholds) == 3 - 3 + 1
    ]
    for column, actual in enumerate(allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            feasible,
            key=lambda thresholds: costs[range(3), np.add(thresholds, 1), column].sum(),
        )


def test_correlated_bits_share_a_skipped_partition(spark):
    bits = np.random.default_rng(2).integers(0, 2, (5000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = partition_bits((bits.T @ bits).astype(float), len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4)) and sorted(
        sum(partitions, [])
    ) == list(range(64))
    values = np.packbits(bits, bitorder="little").view(np.int64)
    model = CostModel(
        create_df(spark, list(enumerate(values.tolist())), NODES_SCHEMA),
        len(values),
        partitions,
        3,
    )
    thresholds = allocate_thresholds(model.costs(values))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        choose_partition_count(size, 3) for size in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_stars", lambda edges: edges)
    chains = [
        random.Random(3).sample(range(start, start + 40), 40) for start in (-20, 100)
    ]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in itertools.pairwise(chain)
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_tuples(
        connected_components(create_df(spark, edges, components.EDGE_SCHEMA))
    ) == sort_rows(expected)


def test_handles_edge_case_rows(spark, as_if_huge):
    long_text = prose(random.Random(4), 80_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (4, "One"),
        (5, "oNE\t"),
        (None, "lost"),
        (6, long_text),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, [*rows, (7, long_text + " more"), (8, "É b"), (8, None), (9, "é b")]
        )
    )
    groups = group_near_duplicates(docs)
    expected = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 6), (8, 8), (9, 9)]
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == expected
    assert groups.filter("doc_id = 6").first().fingerprint == to_signed_int64(
        reference_fingerprint(long_text)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_tuples(
        deduplicated, "doc_id"
    ) == [(1,), (4,), (6,), (8,), (9,)]


def test_no_documents(spark):
    assert collect_sorted_tuples(group_near_duplicates(create_df(spark, []))) == []
