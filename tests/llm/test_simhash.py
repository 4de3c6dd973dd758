"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from shelfcast.llm import leaders
from shelfcast.llm.bk_tree import BkTree
from shelfcast.llm.components import connected_components
from shelfcast.llm.queries import near_copy_groups
from shelfcast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    get_physical_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words_of(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts, max_distance=2):
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    component_ids = reference_components(
        ids,
        [
            (a, b)
            for a in ids
            for b in ids[:a]
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in ids]


def generate_near_duplicates(seed, n_copies):
    rng = random.Random(seed)
    words = generate_text(seed, 400).split()
    edits = [rng.sample(range(400), rng.randint(0, 2)) for _ in range(n_copies)]
    return [
        " ".join(
            f"w{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        )
        for positions in edits
    ]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, 700), np.uint64)
    )
    fingerprints = np.append(
        rng.choice(rng.integers(0, 2**64, 5, np.uint64), 700) ^ flip_masks,
        np.uint64([0, 2**64 - 1]),
    )
    tree = BkTree.from_bytes(BkTree.build(fingerprints[300:]).to_bytes())
    actual = [
        pair
        for batch in tree.within(np.unique(fingerprints), radius)
        for pair in zip(*batch)
    ]
    expected = {
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints[300:].tolist()
        if (a ^ b).bit_count() <= radius
    }
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 300)]
        + [(n, n + 500) for n in range(400, 450)]
    )
    labels = dict(
        connected_components(
            create_literal_df(spark, edges * 2, "a long, b long"), edges_per_task
        ).collect()
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert (
        len({(labels[node], expected[node]) for node in labels})
        == len(set(labels.values()))
        == 52
    )


def assert_groups(spark, texts, config):
    actual = collect_sorted(find_near_duplicates(documents(spark, texts), config))
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == reference_groups(texts, config.max_distance)
    return actual


def test_groups_match_brute_force(spark):
    actual = assert_groups(
        spark,
        edge_case_texts()
        + generate_near_duplicates(1, 150)
        + generate_near_duplicates(2, 40),
        SimHashConfig(shard_size=16),
    )
    assert (
        len({component_id for *_, component_id in actual})
        < len({fingerprint for _, fingerprint, _ in actual}) - 20
    )
    assert actual[:3] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]


def test_skewed_buckets_and_hot_fingerprint_group_correctly_without_broadcasts(
    spark, without_broadcasts
):
    texts = generate_near_duplicates(3, 120) + ["the very same text"] * 700
    assert_groups(spark, texts, SimHashConfig(max_distance=3, shard_size=8))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    texts = [first, first.upper(), first, second, second, third, None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[5, 3, None, 3, 3, None, 9, 8])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_sorted(deduped_df, "doc_id", "text")) == {
        (3, first.upper()),
        (3, second),
        (None, third),
        (8, ""),
    }
    assert deduped_df.count() == 4
    assert sorted(
        row.component_id or 0 for row in find_near_duplicates(docs).collect()
    ) == [0, 3, 3, 3, 3, 3, 8, 8]


@pytest.mark.parametrize("filter_words", [1 << 21, 2])
def test_only_prefiltered_duplicate_candidates_are_shuffled(
    spark, monkeypatch, filter_words
):
    docs = materialize(
        documents(spark, [generate_text(i % 300, 30) for i in range(330)])
    )
    assert "Exchange hash" not in get_physical_plan(drop_near_duplicates(docs))
    left_dfs = []
    original_join = leaders.balanced_join
    monkeypatch.setattr(leaders, "is_small", lambda df: False)
    monkeypatch.setattr(leaders, "_FILTER_WORDS", filter_words)
    monkeypatch.setattr(
        leaders,
        "balanced_join",
        lambda *args: left_dfs.append(args[0]) or original_join(*args),
    )
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        docs.filter("doc_id < 300")
    )
    assert (
        left_dfs[-1].count() == 30
        if filter_words > 2
        else 30 < left_dfs[-1].count() < 150
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    texts = [
        row["text"]
        for row in sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"])
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(texts)
    ]
    assert collect_sorted(near_copy_groups(spark, sample)) == expected
