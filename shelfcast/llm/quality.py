"""Text quality filters based on repeated n-grams and duplicate lines.

Each text is evaluated independently, so the operator runs as a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import (
    TokenizedTexts,
    binary_array,
    build_byte_mask,
    map_slices,
    splitmix64,
)
from shelfcast.llm.texts import or_empty

_IS_WORD_BYTE = ~build_byte_mask(b" \t\n\v\f\r")
_IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
_REPEAT_WINDOW = 3
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality text.

    ``min_words`` and ``max_repeat_percent`` are the base rules. ``max_ngram_coverage`` maps each
    n-gram length to the maximum fraction of word characters in repeated n-grams. First occurrences
    also count, so the thresholds allow for a short text that repeats its heading at the end.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.45, 7: 0.42, 10: 0.40}
    )
    max_line_coverage: float = 0.25
    max_symbols_per_word: float = 0.25

    def __post_init__(self) -> None:
        if any(length < 1 for length in self.max_ngram_coverage):
            raise ValueError("n-gram lengths start at 1")


def compute_text_quality(
    text: Column | str, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct of quality metrics and pass/fail flags. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in trigrams that occur more than once;
    - ``base_failed``: the text has too few words, or too many words in repeated trigrams;
    - ``kept``: the text passes every rule;
    - ``line_coverage`` and ``coverage_<n>``: the fraction of ``word_chars`` in duplicate lines and
      in repeated n-grams of each length, respectively.

    All metrics are 0 for a null or empty text. Long texts are never truncated.
    """
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    coverage_fields = [
        "line_coverage",
        *(f"coverage_{length}" for length in sorted(rules.max_ngram_coverage)),
    ]
    field_types = dict.fromkeys(count_fields, "long") | {
        "base_failed": "boolean",
        "kept": "boolean",
    }
    field_types |= dict.fromkeys(coverage_fields, "double")

    def evaluate_slice(texts: pa.Array) -> pa.Array:
        metrics = _evaluate_rules(TokenizedTexts.split(texts, _IS_WORD_BYTE), rules)
        return pa.StructArray.from_arrays(
            [metrics[name] for name in field_types], list(field_types)
        )

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    )
    def quality_udf(texts: pa.Array) -> pa.Array:
        return map_slices(evaluate_slice, texts, _SLICE_BYTES)

    return quality_udf(or_empty(text))


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id`` and the ``compute_text_quality`` fields for every row, including duplicates.

    Thresholds are inclusive. Other columns are ignored, and empty input yields an empty result.
    """
    return docs.select(
        "doc_id", compute_text_quality("text", rules).alias("quality")
    ).select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, preserving all columns."""
    return docs.filter(compute_text_quality("text", rules)["kept"])


def _evaluate_rules(
    words: TokenizedTexts, rules: QualityRules
) -> dict[str, np.ndarray]:
    n_words = words.counts
    word_lengths = words.code_points_before(words.ends) - words.code_points_before(
        words.starts
    )

    def sum_per_text(
        selection: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        weights = None if weights is None else weights[selection]
        return np.bincount(words.text_numbers[selection], weights, len(n_words)).astype(
            np.int64
        )

    word_chars = sum_per_text(slice(None), word_lengths)

    def compute_coverage(is_covered: np.ndarray) -> np.ndarray:
        return sum_per_text(is_covered, word_lengths) / np.maximum(word_chars, 1)

    ngram_masks = dict(
        _iter_repeated_ngram_masks(words, {_REPEAT_WINDOW, *rules.max_ngram_coverage})
    )
    dup_line_starts, dup_line_mask = _find_duplicate_lines(words)
    n_repeat_words = sum_per_text(ngram_masks[_REPEAT_WINDOW])
    n_symbols = np.diff(
        np.searchsorted(np.flatnonzero(_IS_SYMBOL[words.data]), words.text_offsets)
    )
    checks = {
        "line_coverage": (compute_coverage(dup_line_mask), rules.max_line_coverage)
    }
    checks |= {
        f"coverage_{n}": (compute_coverage(ngram_masks[n]), limit)
        for n, limit in rules.max_ngram_coverage.items()
    }

    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (n_symbols <= rules.max_symbols_per_word * n_words)
    for coverage, limit in checks.values():
        passed &= coverage <= limit
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": sum_per_text(dup_line_starts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": passed,
        **{name: coverage for name, (coverage, _) in checks.items()},
    }


def _iter_repeated_ngram_masks(
    words: TokenizedTexts, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with a mask of the words in n-grams that repeat within their own text.

    A 64-bit polynomial hash, seeded per text, starts at every word and is extended one word at a
    time. An n-gram can only repeat if its prefix does, so unique prefixes are pruned.
    """
    word_hashes = splitmix64(words.encode()[0])
    text_ends = words.first_words[words.text_numbers + 1]
    starts = np.arange(len(word_hashes))
    hashes = splitmix64(~words.text_numbers)
    prefix_length = 0
    for length in sorted(lengths):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        for offset in range(prefix_length, length):
            hashes = hashes * _HASH_BASE + word_hashes[starts + offset]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        prefix_length = length
        deltas = np.zeros(len(word_hashes) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + length] -= 1
        yield length, np.cumsum(deltas[:-1]) > 0


def _find_duplicate_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Find lines that duplicate an earlier line of the same text.

    Return the index of each such line's first word, and a mask of all words in those lines.
    """
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    line_codes = (
        binary_array(words.data, line_offsets).dictionary_encode().indices.to_numpy()
    )
    text_ids = np.searchsorted(words.text_offsets, line_offsets[:-1], "right")
    first_words = np.searchsorted(words.starts, line_offsets)
    n_words = np.diff(first_words)
    is_duplicate = n_words > 0
    is_duplicate[
        np.unique(text_ids * len(line_codes) + line_codes, return_index=True)[1]
    ] = False
    return first_words[:-1][is_duplicate], np.repeat(is_duplicate, n_words)
