"""URL filtering with a broadcast trie of allow and block rules.

A rule such as ``example.net/en/`` matches that host and all its subdomains when the path starts
with ``/en/``. The trie is keyed by host labels in reverse order, followed by path segments, so
lookup time depends on the length of the URL rather than the number of rules. Rules are broadcast
in blocks of bounded size, and each block requires one pass over the URLs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    substr,
    substring_index,
)

from shelfcast.llm.offsets import iter_broadcast_blocks
from shelfcast.llm.texts import lower_ascii, or_empty
from shelfcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_BLOCK_BYTES = 8 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SEGMENT_PATTERN = re.compile("[^/]*/|[^/]+")

# Fields are ordered by match precedence: longer rule, then longer host, then block over allow.
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"

# Sentinel keys that cannot collide with a host label or path segment. _PATHS holds a host's path
# subtree. _ENDINGS holds the rules that end at a node, indexed by the suffix after their last slash.
_PATHS, _ENDINGS = 0, 1


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    block_bytes: int = RULE_BLOCK_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and the ``verdict`` for each ``url``.

    ``rules`` has the columns ``rule`` and ``verdict`` (allow or block). The host runs from the first
    ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the verdict
    is ``default``. Ties on rule length go to the longer host, then to block. Null rules are ignored, and a
    rule without a path matches its whole host. Each input row produces one output row, including
    duplicates and URLs of any length. Other columns are ignored. Either DataFrame may be empty.
    """
    classified = _apply_url_rules(
        pages.select("page_id", "url"), rules, default, block_bytes
    )
    return classified.select("row.page_id", "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    block_bytes: int = RULE_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose ``url`` is allowed, with all columns unchanged."""
    return (
        _apply_url_rules(pages, rules, default, block_bytes)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str, block_bytes: int
) -> DataFrame:
    _validate_verdict(default)
    url = make_valid_utf8(or_empty("url"))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    url_cols = (
        lower_ascii(host).alias("host"),
        path.alias("path"),
        lit(None).cast(_MATCH_SCHEMA).alias("best"),
    )
    classified = pages.select(struct("*").alias("row"), *url_cols)
    rule_host = substring_index("rule", "/", 1)
    rule_cols = lower_ascii(rule_host).alias("host"), substr(
        "rule", F.length(rule_host) + 1
    ).alias("path")
    parsed_rules = rules.filter(isnotnull("rule")).select(*rule_cols, "verdict")
    for block, is_last in iter_broadcast_blocks(parsed_rules, block_bytes):
        classified = classified.withColumn(
            "best", greatest("best", _find_longest_match(pages.sparkSession, block))
        )
        classified = classified if is_last else materialize(classified)
    return classified.select(
        "row",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _find_longest_match(spark: SparkSession, rules: pa.Table) -> Column:
    trie = spark.sparkContext.broadcast(_build_trie(zip(*rules.to_pydict().values())))
    fields = {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }

    @arrow_udf(_MATCH_SCHEMA)
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_iter_matches(trie.value, *url), default=None) for url in urls],
            pa.struct(fields),
        )

    return best_match("host", "path")


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    root: dict = {}
    for host, path, verdict in rules:
        _validate_verdict(verdict)
        directory, slash, suffix = path.rpartition("/")
        node = root
        segments = _SEGMENT_PATTERN.findall(directory + slash)
        for key in [
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(suffix),
        ]:
            node = node.setdefault(key, {})
        match = len(host + path), len(host), verdict, host + path
        node[suffix] = max(match, node.get(suffix, match))
    return root


def _iter_matches(root: dict, host: str, path: str) -> Iterator[tuple]:
    node = root
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield from _iter_path_matches(node[_PATHS], path)


def _iter_path_matches(node: dict, path: str) -> Iterator[tuple]:
    for segment in [*_SEGMENT_PATTERN.findall(path), ""]:
        for length, matches_by_suffix in node.get(_ENDINGS, {}).items():
            if match := matches_by_suffix.get(segment[:length]):
                yield match
        if (node := node.get(segment)) is None:
            return


def _validate_verdict(verdict: str | None) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")
