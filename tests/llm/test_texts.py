"""Test span expressions against equivalent edits on Python strings."""

import random

from pyspark.sql.functions import format_string

from shelfcast.llm.texts import replace_spans
from shelfcast.sources.literals import create_literal_df
from tests.support import collect_sorted


def reference_replace_spans(text, spans):
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{start}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_replaces_overlapping_spans_across_chunks_of_unicode_text(spark):
    rng, rows = random.Random(5), []
    for row_id, size in enumerate([1, 2, 511, 512, 513, 1024, 3000] * 20):
        starts = sorted(rng.choices(range(size), k=row_id % 9))
        spans = [
            (start, min(start + rng.choice([1, 5, 600]), size)) for start in starts
        ]
        rows.append((row_id, "".join(rng.choices("a é😀\n\r", k=size)), spans))
    df = create_literal_df(
        spark,
        rows,
        "number int, text string, spans array<struct<start: int, end: int>>",
    )
    replaced_col = replace_spans(
        df.text, df.spans, lambda span: format_string("[%d]", span.start)
    )
    expected = [
        (row_id, reference_replace_spans(text, spans)) for row_id, text, spans in rows
    ]
    assert collect_sorted(df.select("number", replaced_col)) == expected
