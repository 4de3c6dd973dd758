"""Reports checked against hand-computed results on small tables. All sales data is synthetic."""

from math import sqrt

import pytest

from shelfcast.plans import reports, series, trends
from tests.support import collect_sorted, write_inputs

DIMENSIONS = {
    "shops": [(1, "North mall"), (2, "South mall")],
    "products": [(10, "Chess", 1), (11, "Poker", 2), (12, "Atlas", 3)],
    "item_categories": [(1, "Games - Board"), (2, "Games - Cards"), (3, "Books")],
}


@pytest.fixture
def with_sales(tmp_path):
    """Return a function that writes the input tables from (m.yyyy, shop, item, price, units) tuples."""

    def write_sales(*sales, date_blocks=None):
        rows = [
            (f"1.{month}", block, *rest)
            for (month, *rest), block in zip(sales, date_blocks or [0] * len(sales))
        ]
        return write_inputs(tmp_path, daily_sales=rows, **DIMENSIONS)

    return write_sales


def test_price_change(spark, with_sales):
    january_sales = (
        ("1.2013", 1, 10, 10, 1),
        ("1.2013", 2, 10, 20, 3),
        ("1.2013", 1, 11, 5, 2),
        ("1.2013", 1, 12, 9, 9),
    )
    later_sales = (
        ("2.2013", 1, 10, 21, 1),
        ("2.2013", 1, 11, 8, 2),
        ("2.2013", 1, 12, 9, -1),
        ("3.2013", 1, 12, 9, 1),
    )
    changes = collect_sorted(
        reports.price_change(spark, with_sales(*january_sales, *later_sales))
    )
    assert changes == [("201302", 2, (21 * 4 + 8 * 2) / (70 + 10), 3 / 6)]


def test_seasonal_index(spark, with_sales):
    game_sales = (
        ("12.2013", 1, 10, 1, 4),
        ("12.2014", 99, 11, 1, 5),
        ("3.2014", 1, 10, 1, 3),
        ("3.2015", 1, 10, 1, 50),
    )
    index_df = reports.seasonal_index(
        spark, with_sales(*game_sales, ("5.2013", 1, 12, 1, -2))
    )
    assert index_df.count() == 24
    assert collect_sorted(index_df.filter("units != 0")) == [
        ("Books", "05", -2, None),
        ("Games", "03", 3, 3),
        ("Games", "12", 9, 9),
    ]


def test_seasonal_autocorrelation(spark, with_sales):
    months = [f"{block % 12 + 1}.{2013 + block // 12}" for block in range(34)]
    alternating = [(month, 1, 10, 1, 2) for month in months[::2]]
    constant = [(month, 1, 11, 1, 7) for month in months]
    actual = collect_sorted(
        reports.seasonal_autocorrelation(spark, with_sales(*alternating, *constant))
    )
    assert actual[:12] == [
        (10, lag, pytest.approx((-1) ** lag * (34 - lag) / 34)) for lag in range(1, 13)
    ]
    assert actual[12:] == [(11, lag, None) for lag in range(1, 13)]


def test_seasonal_decomposition_recovers_linear_trend_and_december_peak(
    spark, with_sales
):
    sales = [
        (f"{t % 12 + 1}.{2013 + t // 12}", 1, 10, 1, 20 + t + 12 * (t % 12 == 11))
        for t in range(34)
    ]
    components = collect_sorted(
        reports.seasonal_decomposition(spark, with_sales(*sales))
    )
    assert len(components) == 34 and components[0][:4] == (
        "NORTH",
        "Games",
        "201301",
        20,
    )
    for t, (*_, trend, seasonal, adjusted, residual) in enumerate(components):
        assert (seasonal, adjusted) == pytest.approx(
            (11 if t % 12 == 11 else -1, 21 + t)
        )
        assert (trend, residual) == (
            pytest.approx((21 + t, 0), abs=1e-9) if 6 <= t < 28 else (None, None)
        )


def test_sales_level_totals(spark, with_sales):
    north_sales = (
        ("1.2013", 1, 10, 10, 1),
        ("1.2013", 1, 10, 20, 3),
        ("1.2013", 1, 12, None, 5),
    )
    totals_df = reports.sales_level_totals(
        spark,
        with_sales(*north_sales, ("1.2013", 2, 11, 4, 2), ("1.2013", 99, 11, 4, 9)),
    )
    assert collect_sorted(totals_df.drop("year_month")) == [
        ("category", None, "Books", 3, 5, None),
        ("category", None, "Games", 1, 4, 60),
        ("category", None, "Games", 2, 2, 8),
        ("chain", None, None, None, 11, 68),
        ("location_major", "NORTH", "Books", None, 5, None),
        ("location_major", "NORTH", "Games", None, 4, 60),
        ("location_major", "SOUTH", "Games", None, 2, 8),
        ("major", None, "Books", None, 5, None),
        ("major", None, "Games", None, 6, 68),
    ]


def test_trend_rolling_backtest(spark, with_sales):
    rising = ("8.2015", 1, 10, 1, 2), ("9.2015", 1, 10, 1, 5), ("10.2015", 1, 10, 1, 7)
    errors = collect_sorted(
        trends.trend_rolling_backtest(
            spark, with_sales(*rising, ("8.2015", 2, 10, 1, 4))
        )
    )
    # October forecasts for the rising pair are 8, 11, their mean or 5. The other pair is clipped to 0 (no error).
    october_errors = {"blend": 2.5, "last_month": 2, "linear": 1, "quadratic": 4}
    assert errors[:4] == [
        ("201509", method, 2, pytest.approx(sqrt((3**2 + 4**2) / 2)))
        for method in october_errors
    ]
    assert errors[4:] == [
        ("201510", method, 2, pytest.approx(error / sqrt(2)))
        for method, error in october_errors.items()
    ]


def test_month_pivot(spark, with_sales):
    data = with_sales(
        ("2.2013", 1, 10, 1, 1),
        ("2.2013", 1, 10, 1, 2),
        ("2.2013", 1, 10, 1, 7),
        date_blocks=[1, 1, 2],
    )
    attributes = "201302", 1, 10, "NORTH", "mall=1", "Games - Board"
    assert collect_sorted(series.month_pivot(spark, data)) == [
        (*attributes, None, (3 + 7) / 2, *[None] * 10)
    ]
