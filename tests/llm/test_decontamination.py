"""Test the FM-index and decontamination against a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from shelfcast.llm.decontamination import (
    DecontaminationConfig,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from shelfcast.llm.fm_index import FmIndex, build_suffix_array
from shelfcast.llm.queries import contamination_report
from shelfcast.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_texts,
    get_physical_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def reference_contamination(text, items, window_words):
    def tokenize(text):
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    matches = tokenize(text)
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in matches]
    word_positions = defaultdict(list)
    for position, word in enumerate(words):
        word_positions[word].append(position)
    for item_id, item_text in items:
        item_words = [match[0] for match in tokenize(item_text)]
        size = min(window_words, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in {
            start for window in windows for start in word_positions[window[0]]
        }:
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
        spans,
    )


@pytest.mark.parametrize(
    "n_symbols, size", [(1, 0), (1, 300), (2, 500), (7, 400), (70_000, 200)]
)
def test_fm_index_finds_all_occurrences(n_symbols, size):
    text = np.tile(
        np.random.default_rng(size).integers(1, n_symbols + 1, size), 2
    ).tolist()
    terminated_text = [*text, 0]
    assert build_suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    index = FmIndex(np.array(text, int), sample_every=5)
    for phrase in (
        text[start : start + 4][::step]
        for start in range(0, size, 37)
        for step in (1, -1)
    ):
        _, *suffix_ranges = index.search(np.array([phrase]))
        assert sorted(index.locate(*suffix_ranges)) == [
            offset for offset in range(len(text)) if text[offset : offset + 4] == phrase
        ]


@pytest.mark.parametrize(
    "settings",
    [
        DecontaminationConfig(),
        DecontaminationConfig(
            window_words=6, shard_bytes=300, benchmark_block_bytes=250
        ),
    ],
)
def test_contamination_matches_reference(spark, settings):
    rng = random.Random(5)

    def generate_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é東"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_random_text(size))
        for item_id, size in zip(range(6, 14), [5, 7, 9, 10, 11, 14, 20, 25])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (None, "far"),
        (9, "東京 😀"),
        items[4],
        (23, generate_text(99, 12)),
    ]
    texts = (
        edge_case_texts()
        + [generate_random_text(size) for size in range(80)]
        + [text for _, text in items]
    )
    actual = collect_sorted(
        find_contamination(documents(spark, texts), benchmark(spark, items), settings)
    )
    assert actual == [
        (doc_id, *reference_contamination(text, items, settings.window_words))
        for doc_id, text in enumerate(texts)
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["first half", "second half"]).coalesce(1)
    assert collect_sorted(
        find_contamination(docs, benchmark(spark, [(1, "half second")])), "n_hit"
    ) == [(0,), (0,)]


@pytest.mark.parametrize(
    "settings",
    [DecontaminationConfig(), DecontaminationConfig(benchmark_block_bytes=100)],
)
def test_row_and_span_removal_scan_once_and_preserve_other_data(spark, settings):
    texts = [
        "Café: Secret answer! Kept, secret ANSWER",
        "clean",
        "clean",
        None,
        "secret answer",
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids=[1, 1, 1, 2, None]))
    unrelated_items = [(seed, generate_text(seed, 12)) for seed in range(2, 9)]
    items = with_conflicting_columns(
        benchmark(spark, [(1, "secret answer"), *unrelated_items])
    )
    # Check lazy evaluation: this input raises an error if the corpus is scanned eagerly.
    drop_contaminated(
        spark.range(9).selectExpr("id", "string(raise_error('read')) AS text"),
        items,
        settings,
    )
    filtered_df = drop_contaminated(docs, items, settings)
    redacted_df = remove_contaminated_spans(docs, items, settings)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.filter("text IS NULL OR text = 'clean'")
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted(redacted_df, "text") == [
        (None,),
        ("",),
        ("Café: ! Kept, ",),
        ("clean",),
        ("clean",),
    ]
    assert collect_sorted(redacted_df.drop("text")) == collect_sorted(docs.drop("text"))


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert collect_sorted(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    ) == [(0, 2, 0, [], [])]


def test_query_matches_reference_and_sql(spark, sample):
    items = [(row["item_id"], row["text"]) for row in read_rows(sample, "benchmark")]
    actual_by_id = {
        row.doc_id: row for row in contamination_report(spark, sample).collect()
    }
    for row in read_rows(sample, "documents"):
        n_words, n_hit, item_ids, _ = reference_contamination(row["text"], items, 10)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual_by_id.pop(row["doc_id"])[1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert not actual_by_id
    assert_matches_sql(spark, contamination_report, sample)
