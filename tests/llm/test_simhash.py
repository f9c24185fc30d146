"""Tests for SimHash near-duplicate detection and its helpers, checked against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skylag.llm import queries
from skylag.llm.components import connected_components
from skylag.llm.pigeonhole import (
    allocate_thresholds,
    find_hamming_links,
    group_correlated_bits,
)
from skylag.llm.simhash import drop_near_duplicates, find_near_duplicates
from skylag.operators.measured import checkpoint_and_measure
from skylag.sources.tables import read_table
from tests.llm.corpus import collect_by_id, components, documents, prose


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        (
            pair
            for pair in pairs
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count()
            <= max_distance
        ),
    )


def test_query_matches_brute_force_components(spark, sample_dir):
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = reference_components(fingerprints, 3)
    actual = collect_by_id(
        queries.simhash_duplicates(spark, sample_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", expected[doc_id]) for doc_id in texts
    }


def test_handles_edge_case_texts_and_near_duplicates(spark, either_plan):
    base_text = prose(1, 3000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "a b",
        "A\tB",
        "É b c",
        "é b c",
        "a b c d",
        prose(2, 200_000),
    ]
    texts += [f"{base_text} {prose(i, 4)}" for i in range(60)] + ["the same text"] * 100
    rows = [(50 - i, text) for i, text in enumerate(texts)]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    actual = collect_by_id(
        find_near_duplicates(documents(spark, rows)), "fingerprint", "component_id"
    )
    assert {
        doc_id: fingerprint % 2**64 for doc_id, (fingerprint, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: component for doc_id, (_, component) in actual.items()
    } == reference_components(fingerprints, 3)


def test_drops_null_ids_and_deduplicates_rows(spark):
    docs = documents(
        spark, [(None, "x"), (2, "a b"), (2, "a b"), (3, "A B"), (4, None), (5, "")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_by_id(deduped_df, "text") == {
        2: "a b",
        4: None,
    }
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("distance", "n_parts"), [(0, None), (3, 2), (3, 3), (3, 6), (6, None)]
)
def test_hamming_links_match_brute_force_on_skewed_and_clustered_fingerprints(
    spark, distance, n_parts
):
    rng, values = random.Random(distance), set()
    for _ in range(40):
        center = rng.getrandbits(64) & rng.choice([2**64 - 1, 2**24 - 1, 2**64 - 2**40])
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            for _ in range(15)
        }
    fingerprints = dict(enumerate(values))
    rows = [
        (row_id, (value + 2**63) % 2**64 - 2**63)
        for row_id, value in fingerprints.items()
    ]
    table = checkpoint_and_measure(
        spark.createDataFrame(rows, "id bigint, fingerprint bigint")
    )
    links = find_hamming_links(table, distance, n_parts, slice_rows=8).collect()
    assert components(fingerprints, links) == reference_components(
        fingerprints, distance
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = list(
        np.cumsum(np.random.default_rng(0).exponential(size=(3, 50, 5)) ** 3, axis=2)
    )
    feasible = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, actual in enumerate(allocate_thresholds(costs, 3)):
        assert tuple(actual) == min(
            feasible,
            key=lambda allocation: sum(
                cost[row, t + 1] for cost, t in zip(costs, allocation)
            ),
        )


def test_groups_correlated_bits_together():
    cluster_ids = np.arange(64) % 4
    groups = group_correlated_bits(0.8 * (cluster_ids[:, None] == cluster_ids), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_connected_components_on_chain_and_star_graphs(spark, either_plan):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(400, 700)),
        (-5, -5),
    ]
    actual = collect_by_id(
        connected_components(
            spark.createDataFrame(edges, "node bigint, parent bigint")
        ),
        "component",
        key="node",
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}
