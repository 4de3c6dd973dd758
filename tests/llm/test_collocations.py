"""Test phrase counts and collocations against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import collocations, phrase_counts
from shelfcast.llm.collocations import (
    CollocationConfig,
    find_collocations_from_counts,
    find_collocations,
    score_phrases,
)
from shelfcast.llm.hat_trie import Container, HatTrie, KeyLayout
from shelfcast.llm.phrase_counts import MemoryConfig, count_phrases, plan_partitions
from shelfcast.llm.queries import phrase_collocations
from shelfcast.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

LOW_MEMORY = MemoryConfig(
    chunk_bytes=3000, burst_size=40, max_phrases=2000, partition_bytes=20_000
)


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[offset:] for offset in range(size)))
                )
    return +counts


def reference_collocations(rows, settings):
    counts = reference_counts(rows, settings.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= settings.min_count
    }
    nested_phrases = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= settings.nested_percent * counts[lang, words[start:stop]]
    }
    scored = []
    for (lang, words), count in candidates.items():
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (x * y), k, x, y)
            for k, (x, y) in enumerate(splits)
        )
        if (lang, words) not in nested_phrases:
            scored.append(
                (lang, " ".join(words), count, left, right, counts[lang, ()], score)
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return sorted(row for row in ranked if row[1] <= settings.top)


def generate_repetitive_text(seed, n_words):
    """Generate text using all delimiter types and a small vocabulary, so that phrases repeat."""
    rng = random.Random(seed)
    words = [
        "New York",
        "new york city",
        "the",
        "a",
        "a\x01",
        "É",
        "é",
        "東京 タワー",
        "😀",
        "～",
        "x y",
    ]
    delimiters = [" "] * 12 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    return "".join(rng.choice(words) + rng.choice(delimiters) for _ in range(n_words))


@pytest.fixture(scope="module")
def rows():
    texts = [
        *edge_case_texts(),
        *(generate_repetitive_text(seed % 25, 300) for seed in range(30)),
        "la " * 5000,
        generate_repetitive_text(99, 9000),
    ]
    return [([None, "und", "en", "e n\n"][i % 4], text) for i, text in enumerate(texts)]


def make_documents_df(spark, rows):
    langs, texts = zip(*rows)
    return with_conflicting_columns(
        documents(spark, texts, [None] * len(rows), lang=langs)
    )


def test_trie_bursts_containers_and_spills_whole_subtrees():
    layout = KeyLayout(3)
    rng = np.random.default_rng(0)
    expected = Counter()
    trie = HatTrie(layout, burst_size=50)
    for _ in range(8):
        keys = layout.pack(np.minimum(rng.zipf(1.3, (3, 2000)), 900))
        expected.update(keys.tolist())
        trie.add(*np.unique(keys, return_counts=True))

    def get_depth(subtree):
        assert isinstance(subtree, HatTrie) or subtree.size <= 50
        return (
            0
            if isinstance(subtree, Container)
            else 1 + max(map(get_depth, subtree.children))
        )

    assert get_depth(trie) == 3 and (trie.size, trie.total) == (
        len(expected),
        expected.total(),
    )
    spilled = trie.spill(keep=len(expected) // 2)
    retained = trie.entries()
    assert 0 < trie.size <= len(expected) // 2
    assert not set(layout.word(spilled[0], 0)) & set(layout.word(retained[0], 0))
    assert dict(zip(*spilled)) | dict(zip(*retained)) == expected


@pytest.mark.parametrize(
    "max_words, memory",
    [(3, MemoryConfig()), (3, LOW_MEMORY), (1, LOW_MEMORY), (7, MemoryConfig())],
)
def test_counts_are_exact_regardless_of_memory_limits(
    spark, rows, max_words, memory, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "_PROBE_SHARE", 0.5)
    counts_df = count_phrases(make_documents_df(spark, rows), max_words, memory=memory)
    actual = (
        counts_df.groupBy("lang", "phrase", "n_words")
        .sum("count")
        .toArrow()
        .to_pylist()
    )
    assert {tuple(row.values()) for row in actual} == {
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(rows, max_words).items()
    }


@pytest.mark.parametrize(
    "settings",
    [
        CollocationConfig(),
        CollocationConfig(2, 3, 50, 7),
        CollocationConfig(4, 2, 30, 500),
    ],
)
def test_collocations_match_reference(
    spark, rows, settings, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(collocations, "_FAN_IN", 3)
    expected = reference_collocations(rows, settings)
    assert (
        expected
        and collect_sorted(find_collocations(make_documents_df(spark, rows), settings))
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**14 - 1
    left = 3 * 10**14
    right = 6 * 10**14
    counts = [("en", "a b", 2, count), ("en", "a", 1, left), ("en", "b", 1, right)]
    scored_df = score_phrases(
        create_literal_df(
            spark, counts, "lang string, phrase string, n_words int, count long"
        )
    )
    assert collect_sorted(scored_df) == [("en", "a b", count, left, right, 499_999)]


def test_skewed_bigram_subtree_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_PROBE_SHARE", 0.2)
    texts = [
        ". ".join(f"of the {word}" for word in generate_text(seed, 50).split())
        for seed in range(400)
    ]
    binary_df = documents(spark, texts).select(col("text").cast("binary"))
    partitions = plan_partitions(binary_df, 3, LOW_MEMORY)
    words = [
        b"",
        b"of",
        b"the",
        *(word.encode() for word in set(generate_text(0, 9000).split())),
    ]
    suffix_ids = np.arange(3, len(words))
    partition_ids = partitions.of(
        iter([0 * suffix_ids + 1, 0 * suffix_ids + 2, suffix_ids]),
        phrase_counts._hash_words(words),
    )
    assert (
        partitions.count > 10
        and np.bincount(partition_ids).max() < 1.5 * len(suffix_ids) / partitions.count
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_input_without_words_returns_no_collocations(spark, texts):
    result_df = find_collocations(documents(spark, texts))
    assert result_df.isEmpty() and result_df.columns[:3] == ["lang", "rank", "phrase"]


def test_query_matches_reference_and_sql(spark, sample):
    rows = [(row["lang"], row["text"]) for row in read_rows(sample, "documents")]
    assert collect_sorted(phrase_collocations(spark, sample)) == reference_collocations(
        rows, CollocationConfig()
    )
    assert_matches_sql(spark, phrase_collocations, sample)


def test_collocations_from_partial_counts_match_full_corpus(spark, rows):
    batches = [[*rows[start::3], ("en", "rare in each")] for start in range(3)]
    partial_counts = [
        count_phrases(make_documents_df(spark, batch), max_words=4) for batch in batches
    ]
    settings = CollocationConfig(min_count=3, top=50)
    actual = collect_sorted(
        find_collocations_from_counts(
            [*partial_counts, count_phrases(documents(spark, []))], settings
        )
    )
    assert actual == reference_collocations(
        [row for batch in batches for row in batch], settings
    )
    assert "rare in each" in {phrase for _, _, phrase, *_ in actual}
