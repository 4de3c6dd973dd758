"""Polynomial trends checked against least squares in exact rational arithmetic. All sales data is synthetic."""

from datetime import date
from math import sqrt
from statistics import fmean

import numpy as np
import pytest

from shelfcast import Month
from shelfcast.cli import main
from shelfcast.plans import trends
from tests.support import exact_polynomial_fit, collect_sorted, write_inputs

SERIES_BY_LENGTH = {
    length: np.random.default_rng(length).integers(1, 60, length).tolist()
    for length in (1, 2, 5, 12, 21, 34)
}
SERIES_BY_LENGTH |= {
    100: [3] * 15,
    101: [4, 0, 0, 9, 0, 0, 0, 0, 2, 0],
    102: [month**2 + 1 for month in range(11)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    sales = [
        (f"9.{month.month}.{month.year}", 0, 1, item_id, 10.0, float(units))
        for item_id, series in SERIES_BY_LENGTH.items()
        for month, units in zip(
            (Month(2015, 11) - len(series)).through(Month(2015, 10)), series
        )
        if units
    ]
    requests = [
        (request_id, 1, item_id)
        for request_id, item_id in enumerate([*SERIES_BY_LENGTH, 404])
    ]
    return write_inputs(
        tmp_path_factory.mktemp("polynomials"),
        daily_sales=sales,
        forecast_requests=requests,
    )


def close_to(values):
    return pytest.approx(values, rel=1e-9, abs=1e-7)


def blend(series, degree):
    return max(
        (exact_polynomial_fit(series, 1)[-1] + exact_polynomial_fit(series, degree)[-1])
        / 2,
        0,
    )


def test_forecasts_match_exact_fit_up_to_degree_twenty(spark, data):
    rows = trends.polynomial_trend(spark, data, degrees=(0, 3, 7, 12, 16, 20)).collect()
    assert len(rows) == 6 * len(SERIES_BY_LENGTH)
    assert [row.forecast for row in rows] == close_to(
        [
            exact_polynomial_fit(SERIES_BY_LENGTH[row.item_id], row.degree)[-1]
            for row in rows
        ]
    )


@pytest.mark.parametrize("degree", [3, 9])
def test_blended_and_fitted_trends_use_requested_degree(spark, data, degree):
    expected = [blend(series, degree) for series in SERIES_BY_LENGTH.values()]
    assert [
        row[-1]
        for row in collect_sorted(trends.blended_trend(spark, data, degree=degree))
    ] == close_to(expected)
    assert [
        row[-1]
        for row in collect_sorted(trends.trend_forecast(spark, data, degree=degree))
    ] == close_to([*expected, 0])
    fitted = [
        row[-1]
        for row in collect_sorted(trends.fitted_trends(spark, data, degree=degree))
    ]
    assert fitted == close_to(
        [
            value
            for series in SERIES_BY_LENGTH.values()
            for value in exact_polynomial_fit(series, degree)[:-1]
        ]
    )


def test_degree_search_selects_lowest_backtest_rmse(spark, data):
    *seen_rows, unseen_row = collect_sorted(trends.trend_degree_search(spark, data))
    assert unseen_row[2:] == (404, 0, None, None, 0)
    assert seen_rows[0][2:] == (1, 0, 2, None, SERIES_BY_LENGTH[1][0])
    for _, _, item_id, *actual in seen_rows[1:]:
        series = SERIES_BY_LENGTH[item_id]
        cutoffs = range(1, len(series))[-6:]
        rmses = {
            d: sqrt(fmean((blend(series[:t], d) - series[t]) ** 2 for t in cutoffs))
            for d in range(1, 9)
        }
        best_degree = min(
            degree
            for degree, rmse in rmses.items()
            if rmse <= min(rmses.values()) + 1e-6
        )
        assert actual == close_to(
            [len(cutoffs), best_degree, rmses[best_degree], blend(series, best_degree)]
        )


def test_pair_drilldown_defaults_to_best_seller_and_accepts_explicit_pair(
    spark, data, no_sales, tmp_path
):
    assert set(
        collect_sorted(trends.pair_drilldown(spark, data), "shop_id", "item_id")
    ) == {(1, 34)}
    assert trends.pair_drilldown(spark, no_sales).isEmpty()
    main(
        [
            "pair_drilldown",
            "--data",
            data,
            "--output",
            str(tmp_path),
            "--shop-id",
            "1",
            "--item-id",
            "101",
        ]
    )
    rows = collect_sorted(spark.read.parquet(f"{tmp_path}/pair_drilldown/result"))
    _, _, months, indexes, actual, prices, linear, polynomial, blended = map(
        list, zip(*rows)
    )
    assert (months[0], months[-1], indexes) == (
        date(2015, 1, 1),
        date(2015, 11, 1),
        list(range(11)),
    )
    assert actual == [*SERIES_BY_LENGTH[101], None] and prices == [
        10 if units else None for units in actual
    ]
    assert (linear, polynomial) == (
        close_to(exact_polynomial_fit(SERIES_BY_LENGTH[101], 1)),
        close_to(exact_polynomial_fit(SERIES_BY_LENGTH[101], 5)),
    )
    assert blended == close_to(np.add(linear, polynomial) / 2)
