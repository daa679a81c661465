"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandlake.llm import simhash
from demandlake.llm.components import connected_components, spanning_edges
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_component_roots(fingerprints, edges).items()
    )


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0\0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


def test_fingerprint_counts_all_shingles_of_very_long_text():
    text = "one two three " * 30_000 + "four " * 200_000
    assert simhash.fingerprint(text.encode()) == xxh64_intdigest(b"four four four", 42)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    assert dict(spanning_edges(np.array(edges).T).T.tolist()) == {
        a: b for a, b in roots.items() if a != b
    }


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(-100, 100), 60)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1500))]
    components = connected_components(
        spark.createDataFrame([*edges, (500, 500), (501, None)], "a long, b long")
    )
    assert sorted(map(tuple, components.collect())) == sorted(
        reference_component_roots({*chain, *range(1000, 1500), 2000}, edges).items()
    )


@pytest.mark.parametrize("tile_size", [1, 4096])
def test_transitive_near_duplicates_match_brute_force_for_any_tile_size(
    spark, tile_size
):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two"]
    for seed in range(6):
        words = prose(seed, 250).split(" ")
        for _ in range(30):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    actual = simhash.find_near_duplicate_groups(
        documents(spark, texts), tile_size=tile_size
    ).collect()
    expected = brute_force_clusters(list(enumerate(texts)))
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        )
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2


def test_candidate_search_prunes_most_pairs_without_false_negatives(spark):
    rng = random.Random(5)
    originals = [rng.getrandbits(64) for _ in range(1500)]
    near_pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
        for value in originals
    ]
    near_pairs = np.array(near_pairs, np.uint64).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for pair in near_pairs for value in pair], "fingerprint long"
    )
    tile_pairs = simhash.find_candidate_tile_pairs(
        fingerprints, radius=3, tile_size=4
    ).collect()
    candidate_pairs = {
        frozenset((a, b)) for left, right in tile_pairs for a in left for b in right
    }
    assert (
        candidate_pairs >= set(map(frozenset, near_pairs))
        and len(candidate_pairs) < 0.06 * 3000**2 / 2
    )
    assert len(
        {frozenset((min(left), min(right))) for left, right in tile_pairs}
    ) == len(tile_pairs)


EDGE_CASE_ROWS = [
    (None, "a"),
    (7, "a"),
    (5, "A"),
    (5, "A"),
    (5, "b"),
    (9, "b"),
    (None, "c"),
    (None, "C"),
    (1, None),
    (2, ""),
]


def test_assigns_groups_to_rows_with_null_and_duplicate_ids(spark):
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (None, 5),
        (7, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 5),
        (None, None),
        (None, None),
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == sorted(
        expected, key=repr
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", F.lower("text")) == [
        (1, None),
        (5, "a"),
        (5, "b"),
        (None, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
