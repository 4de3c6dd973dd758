"""Test the URL rule trie against brute-force matching of every rule to every URL."""

import random
import re

import pytest

from shelfcast.llm.queries import URL_RULES, url_verdicts
from shelfcast.llm.urls import RULE_BLOCK_BYTES, drop_blocked, classify_urls
from shelfcast.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_matches_sql,
    get_physical_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

EDGE_CASE_URLS = [
    None,
    "",
    "net/",
    "://",
    "x://NET",
    "x://a.net?x=/a/",
    "x://a.net#/",
    "x://.net/",
    "x://a.net./",
    "x://anet/",
]
EDGE_CASE_URLS += [
    "x://É.Net/a/b\n",
    "a://b://a.net/",
    "x://u@a.net:80/a",
    "x://" + "a." * 50_000 + "net" + "/a" * 50_000,
]


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string")


def make_rules_df(spark, rows):
    return create_literal_df(spark, rows, "rule string, verdict string")


def reference_url_match(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [(-1, 0, "allow", None)]
    for rule, verdict in rules:
        rule_host = rule.partition("/")[0]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule.removeprefix(rule_host)
        ):
            matches.append((len(rule), len(rule_host), verdict, rule))
    return host, path, *max(matches)[:1:-1]


@pytest.mark.parametrize("block_bytes", [RULE_BLOCK_BYTES, 400])
def test_longest_matching_rule_takes_precedence(spark, block_bytes):
    rng = random.Random(2)

    def generate_address():
        labels = [
            *rng.choices(["a", "b", "ab"], k=rng.randint(0, 2)),
            rng.choice(["net", "org"]),
        ]
        return ".".join(labels) + "/".join(
            ["", *rng.choices(["a", "ab", "b", ""], k=rng.randint(0, 3))]
        )

    rules = [
        ("net/", "block"),
        *((generate_address(), rng.choice(["allow", "block"])) for _ in range(60)),
    ]
    urls = EDGE_CASE_URLS + [
        f"https://{generate_address()}{rng.choice(['', '?q=/a', '#b'])}"
        for _ in range(1000)
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)),
        make_rules_df(spark, rules),
        block_bytes=block_bytes,
    )
    assert collect_sorted(classified_df) == [
        (page_id, *reference_url_match(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_filter_handles_conflicting_rules_and_default_verdict(spark):
    pages_df = with_conflicting_columns(
        pages(
            spark,
            [(1, "x://a.org/"), (1, "x://a.org/"), (None, None), (2, "x://a.net/")],
        )
    )
    rules_df = with_conflicting_columns(
        make_rules_df(
            spark,
            [("net/", "allow"), ("NET/", "block"), (None, None), ("org", "allow")],
        )
    )
    assert collect_sorted(drop_blocked(pages_df, rules_df)) == collect_sorted(
        pages_df.filter("NOT page_id <=> 2")
    )
    assert collect_sorted(
        drop_blocked(pages_df, rules_df, default="block")
    ) == collect_sorted(pages_df.filter("page_id = 1"))
    assert "Exchange" not in get_physical_plan(drop_blocked(pages_df, rules_df))
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, make_rules_df(spark, [("net/", "maybe")]))


def test_empty_tables(spark):
    assert classify_urls(
        pages(spark, []), make_rules_df(spark, [("net/", "block")])
    ).isEmpty()
    assert collect_sorted(
        classify_urls(pages(spark, [(1, "x://a/b")]), make_rules_df(spark, []))
    ) == [(1, "a", "/b", None, "allow")]


def test_query_matches_reference_and_sql(spark, sample):
    urls = sorted((row["page_id"], row["url"]) for row in read_rows(sample, "pages"))
    expected = [
        (page_id, *reference_url_match(url, URL_RULES.items())) for page_id, url in urls
    ]
    assert collect_sorted(url_verdicts(spark, sample)) == expected
    assert_matches_sql(spark, url_verdicts, sample)
