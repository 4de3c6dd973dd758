"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.plans.estimates import (
    approx_active_series,
    approx_frequent_terms,
    approx_sales_quantiles,
)
from tests.inputs import edge_case_tables
from tests.support import collect_sorted, write_inputs


def test_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = np.random.default_rng(0)
    sales = edge_case_tables()["daily_sales"] + [
        (None, 0, min(i % 10, 2), 1, rng.lognormal(), float(rng.geometric(0.3)))
        for i in range(60_000)
    ]
    groups = {}
    for _, _, shop, _, price, units in sales:
        for measure, value in (("item_price", price), ("item_cnt_day", units)):
            if shop is not None and value is not None and np.isfinite(value):
                groups.setdefault((shop, measure), []).append(value)
                groups.setdefault((None, measure), []).append(value)
    actual = collect_sorted(
        approx_sales_quantiles(spark, write_inputs(tmp_path, daily_sales=sales))
    )
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, 4)
    for shop, measure, per_mille, n, estimate in actual:
        values = np.array(groups[shop, measure])
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (per_mille + 0.5) / 1000 * n + 1
        assert (values <= estimate).sum() >= (per_mille - 0.5) / 1000 * n - 1


def test_active_series_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    dates = ["1.1.2013", "1.2.2013", "1.1.2014"]
    sales = [(dates[i % 3], 0, i % 2, i // 2, 1.0, 1.0) for i in range(90_000)]
    sales += [("1.1.2015", 0, 1, 1, None, -1.0), ("bad", 0, 1, 1, 1.0, 1.0)]
    baseline = collect_sorted(
        approx_active_series(spark, write_inputs(tmp_path / "a", daily_sales=sales))
    )
    duplicated_data = write_inputs(tmp_path / "b", daily_sales=sales[::-1] * 2)
    assert collect_sorted(approx_active_series(spark, duplicated_data)) == [
        (p, 2 * n, *e) for p, n, *e in baseline
    ]
    exact = dict.fromkeys(
        ["201301", "201302", "201401", "2014"], (30_000, 30_000, 30_000)
    )
    exact |= dict.fromkeys(["201501", "2015"], (1, 1, 1))
    exact |= {"2013": (60_000, 45_000, 60_000), "all": (90_001, 45_000, 90_000)}
    assert {period: n_rows for period, n_rows, *_ in baseline} == {
        p: n[0] for p, n in exact.items()
    }
    for period, *counts in baseline:
        assert counts == pytest.approx(exact[period], rel=0.05)


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_size(spark, tmp_path):
    words = [f"w{rank}" for rank in np.random.default_rng(0).zipf(1.1, 200_000)]
    products = [(i, " ".join(words[i::1000]), 1) for i in range(1000)] + [(-1, None, 1)]
    actual = collect_sorted(
        approx_frequent_terms(spark, write_inputs(tmp_path, products=products))
    )
    exact = Counter(words)
    assert len(exact) > 50_000
    assert {term for term, count in exact.items() if count >= 200} <= {
        row[0] for row in actual
    }
    for term, estimate, total in actual:
        assert (
            exact[term] >= 100
            and abs(estimate - exact[term]) <= 50
            and total == len(words)
        )


@pytest.mark.parametrize(
    "job", [approx_active_series, approx_frequent_terms, approx_sales_quantiles]
)
def test_empty_input_returns_no_rows(spark, no_sales, job):
    assert job(spark, no_sales).collect() == []
