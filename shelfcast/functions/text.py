"""Unicode-aware normalization and tokenization of free-text shop, item and category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    upper,
    when,
)

# Punctuation removed when normalizing a name.
PUNCTUATION = '.,"()!'

# Tokens are whitespace-delimited; terms are runs of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"\P{IsWhite_Space}+"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Delimiters that end the top-level category in a category name, in order of precedence.
CATEGORY_SEPARATORS = (" -", " (")


def strip_punctuation(name: Column) -> Column:
    """Remove punctuation and convert to uppercase, so that ``N.Town`` and ``ntown`` match."""
    # Uppercase first: Spark simplifies lower(upper(x)) to lower(x), which would leave U+00DF (sharp s) unfolded.
    return regexp_replace(upper(name), f"[{PUNCTUATION}]", "")


def tokenize(text: Column) -> Column:
    """Split text into non-empty tokens on Unicode whitespace."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def clean_name(name: Column) -> Column:
    """Normalize a name: remove punctuation, convert to uppercase and collapse whitespace."""
    return array_join(tokenize(strip_punctuation(name)), " ")


def location_name(shop_name: Column) -> Column:
    """Extract the town, the first token of the normalized shop name. Return null if there are no tokens."""
    return get(tokenize(strip_punctuation(shop_name)), 0)


def terms_of(name: Column) -> Column:
    """Extract the lowercase terms of a normalized name, including duplicates. Null gives an empty array."""
    normalized = lower(strip_punctuation(coalesce(name, lit(""))))
    return regexp_extract_all(normalized, lit(TERM_PATTERN), 0)


def occurrences(terms: Column, term: str) -> Column:
    """Count the occurrences of ``term`` in an array of terms."""
    return size(terms) - size(array_remove(terms, term))


def major_category(category_name: Column) -> Column:
    """Extract the top-level category, e.g. ``Maps (old)`` from ``Maps (old) - Wall``."""
    prefixes = [
        when(
            category_name.contains(separator),
            substring_index(category_name, separator, 1),
        )
        for separator in CATEGORY_SEPARATORS
    ]
    return coalesce(*prefixes, category_name)
