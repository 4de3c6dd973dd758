"""Test quality rules against reference counts of repeated n-grams and duplicate lines."""

import random
from collections import Counter

import pytest

from shelfcast.llm.quality import QualityRules, drop_low_quality, measure_quality
from shelfcast.llm.queries import repetition_quality
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_texts,
    get_physical_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def reference_quality_counts(text):
    words = words_of(text)
    lines = (text or "").split("\n")

    def find_repeated_ngram_positions(length):
        ngrams = list(zip(*(words[shift:] for shift in range(length))))
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }

    def char_coverage(covered_words):
        return sum(map(len, covered_words)) / max(sum(map(len, words)), 1)

    duplicate_lines = [
        line for i, line in enumerate(lines) if words_of(line) and line in lines[:i]
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_ngram_positions(3)),
        "base_failed": len(words) < 50
        or 2 * len(find_repeated_ngram_positions(3)) > len(words),
        "line_coverage": char_coverage(words_of("\n".join(duplicate_lines))),
        **{
            f"coverage_{n}": char_coverage(
                words[i] for i in find_repeated_ngram_positions(n)
            )
            for n in (5, 7, 10)
        },
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é\t", "東京 ", "a\n", "\n", "#<", " \r\n", "A "]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments[:vocab_size], k=size))
        for vocab_size in (1, 2, 5, 9)
        for size in range(90)
    ]
    texts += ["ab " * 50_000, "a b c", "a b c"]
    for row in measure_quality(documents(spark, texts)).collect():
        expected = reference_quality_counts(texts[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected
        ), row.doc_id


def test_each_rule_rejects_violations_and_keeps_clean_texts(spark):
    heading = generate_text(1, 12)
    passage = generate_text(2, 23)
    expected = {
        generate_text(3, 50): (False, True),
        f"{heading}\n{generate_text(4, 50)}\n{heading}": (False, True),
        generate_text(3, 49): (True, False),
        generate_text(5, 10).join(" " * 8): (True, False),
        f"{passage} {generate_text(6, 50)} {passage}": (False, False),
        generate_text(7, 50) + "\nUnsubscribeFromThisNewsletter" * 8: (False, False),
        generate_text(8, 60).replace(" ", " | "): (False, False),
    }
    metrics_df = measure_quality(documents(spark, list(expected)))
    assert [
        row[1:] for row in collect_sorted(metrics_df, "doc_id", "base_failed", "kept")
    ] == list(expected.values())


def test_filter_preserves_passing_rows_and_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [generate_text(1, 60)] * 3 + [None, ""], ids=[7, 7, None, 1, 2]
        )
    )
    filtered_df = drop_low_quality(docs)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.filter("length(text) > 0")
    )
    assert measure_quality(docs).count() == 5
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert (
        drop_low_quality(docs, QualityRules(min_words=0, max_ngram_coverage={})).count()
        == 5
    )


def test_empty_input_returns_no_rows(spark):
    assert measure_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_and_sql(spark, sample):
    actual = {row.doc_id: row for row in repetition_quality(spark, sample).collect()}
    for row in read_rows(sample, "documents"):
        expected = reference_quality_counts(row["text"])
        assert {
            name: actual[row["doc_id"]][name] for name in expected
        } == pytest.approx(expected)
    assert_matches_sql(spark, repetition_quality, sample)
