"""Shared column expressions for working with text and text spans."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

BLANK = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"

_CHUNK_CHARS = 512


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(f"{NOT_BLANK}+")).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def format_spans(spans: Column | str, *fields: str) -> Column:
    """Format an array of spans as a string, joining fields with colons and spans with commas."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. ``start`` and ``end`` are code point offsets.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's replacement.
    Seeking to a code point takes linear time, so long texts are split into chunks first.
    """

    def apply_replacements(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            joined_chunks = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return joined_chunks.substr(start % _CHUNK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(slice_text(max_ends[i], span.start), replacement(span))
            return when(span.start >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    max_ends = array_prepend(running_maxima(spans["end"]), 0)
    return when(
        size(spans) > 0, bind_once(apply_replacements, chunks, max_ends)
    ).otherwise(text)


def bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, evaluating each value once rather than per array element that references it."""
    names = [f"value_{i}" for i in range(len(values))]
    bindings = array(struct(*(value.alias(name) for value, name in zip(values, names))))
    return transform(bindings, lambda bound: func(*(bound[name] for name in names)))[0]


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an int array."""
    return _prefix_scan(values, operator.add)


def running_maxima(values: Column) -> Column:
    """Return the inclusive running maximum of an array of non-negative ints."""
    return _prefix_scan(values, greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan using ``combine``.

    The stride doubles at each step (Hillis-Steele), which takes O(n log n) work compared with
    O(n^2) for appending elements one at a time.
    """
    strides = F.filter(
        lit([1 << power for power in range(31)]), lambda stride: stride < size(values)
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(strides, values.cast("array<int>"), scan_step)
