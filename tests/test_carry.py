"""Tests for forward fill against a plain Python reference implementation."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import desc

from shelfcast.operators import carry
from shelfcast.operators.carry import forward_fill_skewed
from shelfcast.sources.literals import create_literal_df
from tests.support import get_physical_plan, rows_per_partition, collect_sorted

ROWS_SCHEMA = "shop int, item string, at int, price double, `the.day` date, tags array<string>, other int"
FILL_COLUMNS = ["price", "the.day", "tags"]


def reference_forward_fill(rows, n_keys):
    def sort_key(row):
        return (row[2] is not None, row[2]), [
            (value is None, value) for value in row[3:6]
        ]

    last_values, filled = {}, []
    for row in sorted(rows, key=sort_key):
        key, values = row[:n_keys], row[3:6]
        if None not in key:
            previous = last_values.get(key, values)
            values = last_values[key] = [
                old if new is None else new for new, old in zip(values, previous)
            ]
        filled.append((*row[:3], *values, row[6]))
    return filled


@pytest.mark.parametrize(
    "keys, probe_share", [(["shop", "item"], 1.0), (["shop", "item"], 0.0), ([], 1.0)]
)
def test_forward_fill_matches_reference_with_mixed_types_ties_and_duplicates(
    spark, monkeypatch, keys, probe_share
):
    monkeypatch.setattr(carry, "_PROBE_SHARE", probe_share)
    rng = random.Random(0)

    def value_or_null(value, probability):
        return value if rng.random() < probability else None

    def make_row(index):
        key = rng.choice(
            [
                (1, "hot"),
                (1, "hot"),
                (None, "x"),
                (rng.randrange(40), value_or_null("y", 0.9)),
            ]
        )
        values = value_or_null(index / 2, 0.3), value_or_null(
            date.fromordinal(735000 + index), 0.002
        )
        return (
            *key,
            value_or_null(rng.randrange(900), 0.98),
            *values,
            value_or_null([str(index)], 0.05),
            None,
        )

    rows = [make_row(index) for index in range(4000)]
    rows += rows[:300]
    filled_df = forward_fill_skewed(
        create_literal_df(spark, rows, ROWS_SCHEMA).repartition(5),
        FILL_COLUMNS,
        ["at"],
        keys,
    )
    assert filled_df.columns == ["shop", "item", "at", *FILL_COLUMNS, "other"]
    assert sorted(map(tuple, filled_df.collect()), key=repr) == sorted(
        reference_forward_fill(rows, len(keys)), key=repr
    )


@pytest.mark.parametrize("order", ["id", "sign(id)"])
def test_skewed_key_spans_many_partitions_even_with_tied_sort_keys(
    spark, configure, order
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    )
    df = spark.range(150_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS shop",
        f"{order} AS at",
        "if(id = 0, 9, NULL) AS price",
    )
    filled_df = forward_fill_skewed(df, ["price"], ["at"], ["shop"])
    sizes = rows_per_partition(filled_df.filter("price = 9"))
    assert sum(sizes) == 50_000 and len(sizes) > 8 and max(sizes) < 12_000
    assert "Python" not in get_physical_plan(filled_df)


def test_descending_order_fills_map_column_backward(spark, monkeypatch):
    monkeypatch.setattr(carry, "_PROBE_SHARE", 1.0)
    df = spark.range(40).selectExpr(
        "id", "if(id % 30 = 5, map('id', id), NULL) AS labels"
    )
    filled_df = forward_fill_skewed(df, ["labels"], [desc("id")], keys=[])
    expected = [5] * 6 + [35] * 30 + [None] * 4
    assert collect_sorted(filled_df.selectExpr("id", "labels.id AS carried")) == list(
        enumerate(expected)
    )
