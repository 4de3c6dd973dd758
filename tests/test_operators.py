"""Tests for DataFrame operators and jobs not expressible in SQL, using hand-computed cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, desc

from shelfcast import Month, Scope
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.cold_start import TrendModel
from shelfcast.operators.dimensions import Shops
from shelfcast.operators.encoding import OneHotEncoding, align_columns
from shelfcast.operators.gaps import fill_daily_gaps
from shelfcast.operators.matrices import SeasonalWindow
from shelfcast.operators.numbering import with_row_number
from shelfcast.operators.rollup import monthly_rollup
from shelfcast.operators.scaling import Scaler
from shelfcast.operators.splits import with_random_holdout, with_temporal_holdout
from shelfcast.operators.trends import series_moments, with_trend_forecasts
from shelfcast.plans.features import minmax_scale, random_split
from shelfcast.plans.preparation import shop_tier_split
from shelfcast.plans.series import fill_missing_months, stack_years
from shelfcast.plans.trends import polynomial_trend
from shelfcast.sources import schemas
from shelfcast.sources.literals import create_literal_df
from tests.inputs import SALES, SHOPS
from tests.support import exact_polynomial_fit, collect_sorted

NOVEMBER = Month(2015, 11)


@pytest.fixture
def sales(spark):
    return clean_sales(create_literal_df(spark, SALES, schemas.DAILY_SALES), 500)


def test_monthly_revenue_is_mean_price_times_units(sales):
    monthly = collect_sorted(
        monthly_rollup(sales), "period", "item_cnt_month", "avg_price", "sales_month"
    )
    assert len(monthly) == 8
    assert monthly[0] == (Month(2013, 1).period, 3, 200, 600)


def test_town_names_are_dropped_after_selecting_top_terms(spark):
    shops = Shops(create_literal_df(spark, SHOPS, schemas.SHOPS), n_terms=3)
    assert shops.vocabulary.totals == {"мега": 4, "тц": 3}
    assert (31, "ТВЕРЬ", 2, 0, "мега=2") in collect_sorted(shops.attributes)


def test_fill_daily_gaps_forward_fills_price(spark):
    raw = [("30.01.2013", 0, 1, 1, 10.0, 2.0), ("02.02.2013", 1, 1, 1, 12.0, 1.0)]
    filled_df = fill_daily_gaps(
        clean_sales(create_literal_df(spark, raw, schemas.DAILY_SALES), 500)
    )
    assert collect_sorted(
        filled_df, "sale_date", "item_cnt_day", "item_price", "is_filled"
    ) == [
        (date(2013, 1, 30), 2, 10, False),
        (date(2013, 1, 31), 0, 10, True),
        (date(2013, 2, 1), 0, 10, True),
        (date(2013, 2, 2), 1, 12, False),
    ]


def test_trend_forecasts_for_short_series(spark):
    cases = {(7,): (7, 7), (2, 5): (8, 11), (9, 4): (-1, -6), (6, 0, 0, 0): (-3, 4.5)}
    rows = [
        (1, item, NOVEMBER.period - len(series) + x, float(units))
        for item, series in enumerate(cases)
        for x, units in enumerate(series)
        if units
    ]
    sparse_df = create_literal_df(
        spark, rows, "shop_id int, item_id int, period int, item_cnt_day double"
    )
    result_df = with_trend_forecasts(series_moments(sparse_df, NOVEMBER))
    assert [
        row[1:] for row in collect_sorted(result_df, "item_id", "linear", "quadratic")
    ] == list(cases.values())


def test_cold_start_prefers_item_then_shop(spark, sales):
    pairs = [(31, 11), (5, 10), (5, 11), (2, 77), (99, 77), (5, 77)]
    requests_df = create_literal_df(
        spark, [(n, *p) for n, p in enumerate(pairs)], schemas.FORECAST_REQUESTS
    )
    forecasts = collect_sorted(TrendModel.fit(sales, NOVEMBER).forecast(requests_df))
    assert [row[3:] for row in forecasts] == [
        (9.5, "trend"),
        (5, "item_november"),
        (3.5, "item"),
        (4, "shop_november"),
        (7, "shop"),
        (None, "none"),
    ]


def test_seasonal_window_is_derived_from_target_month(sales):
    season = SeasonalWindow(Scope(target_month=Month(2014, 3)))
    assert (2, 10, 2013, 3, 0, 499) in collect_sorted(
        season.past_years(season.matrix(sales))
    )
    with pytest.raises(ValueError, match="January"):
        SeasonalWindow(Scope(target_month=Month(2015, 1)))


def test_one_hot_encoding_uses_only_training_categories(spark):
    train_df = create_literal_df(
        spark, [("b",), ("a",), ("c",), (None,)], "town string"
    )
    scoring_df = create_literal_df(spark, [("c",), ("d",), (None,)], "town string")
    encoded_df = OneHotEncoding.fit(train_df, "town", "loc_").encode(
        scoring_df, ["town"]
    )
    assert encoded_df.columns == ["town", "loc_b", "loc_c"]
    assert collect_sorted(encoded_df) == [(None, 0, 0), ("c", 0, 1), ("d", 0, 0)]


def test_align_columns_fills_drops_and_reorders(spark):
    df = create_literal_df(spark, [(1, 2, None, 4)], "id int, b int, c int, extra int")
    aligned_df = align_columns(df, ["c", "a.x", "b"], keep=["id"])
    assert aligned_df.first().asDict() == {"id": 1, "c": 0, "a.x": 0, "b": 2}
    assert aligned_df.columns == ["id", "c", "a.x", "b"]


@pytest.mark.parametrize(
    "fit, expected", [(Scaler.standard, 3.674235), (Scaler.min_max, 2)]
)
def test_scaling_and_inverse_transform(spark, fit, expected):
    schema = "x double, constant double"
    scaler = fit(
        create_literal_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], schema),
        ["x", "constant"],
    )
    result_df = create_literal_df(spark, [(5, 2.1)], schema).select(
        scaler.scaled("x"),
        scaler.scaled("constant"),
        scaler.restored(scaler.scaled("x"), "x"),
    )
    assert collect_sorted(result_df)[0] == pytest.approx((expected, 2, 5))


def test_temporal_holdout_counts_only_observed_months(spark):
    df = create_literal_df(spark, [(3,), (9,), (9,), (40,)], "period int")
    assert collect_sorted(with_temporal_holdout(df, 2)) == [
        (3, 1, False),
        (9, 2, True),
        (9, 2, True),
        (40, 3, True),
    ]
    with pytest.raises(ValueError):
        with_temporal_holdout(df, 0)


def test_random_holdout_is_uniform_independent_and_deterministic(spark):
    df = spark.range(20_000).selectExpr("id div 2 AS pair", "id % 2 AS year")
    split = collect_sorted(with_random_holdout(df, df.columns))
    assert split == collect_sorted(with_random_holdout(df.repartition(5), df.columns))
    assert split != collect_sorted(with_random_holdout(df, df.columns, seed=1))
    held_out = np.array([row[2] for row in split]).reshape(-1, 2)
    assert held_out.mean(axis=0) == pytest.approx([0.2, 0.2], abs=0.016)
    assert held_out.all(axis=1).mean() == pytest.approx(0.04, abs=0.008)


def test_split_and_scaled_examples_match_stacked_years(spark, odd, tmp_path):
    index_cols = ["shop_item", "year"]

    def to_indexed_pandas(df):
        keyed_df = df.withColumn("shop_item", concat_ws("_", "shop_id", "item_id"))
        return keyed_df.toPandas().set_index(index_cols).sort_index()

    stacked = stack_years(spark, odd).toPandas().set_index(index_cols).sort_index()
    split = to_indexed_pandas(random_split(spark, odd, str(tmp_path)))
    assert split.label.equals(stacked.p11)
    stored = to_indexed_pandas(
        spark.read.parquet(f"{tmp_path}/random_split/examples/is_test=false")
    )
    training = stacked[~split.is_test]
    assert np.array_equal(stored.features.tolist(), training.drop(columns="p11"))
    expected = (stacked - training.min()) / (training.max() - training.min()).replace(
        0, 1
    )
    assert np.allclose(
        to_indexed_pandas(minmax_scale(spark, odd)).filter(regex=r"s\d"), expected
    )


def test_polynomial_trends_fit_gap_filled_series(spark, odd):
    dense = fill_missing_months(spark, odd).orderBy("time_index").toPandas()
    expected = {
        (*pair, degree, len(units)): exact_polynomial_fit(
            [int(2 * value) for value in units], degree
        )[-1]
        / 2
        for pair, units in dense.groupby(["shop_id", "item_id"]).item_cnt_month
        for degree in (2, 3, 4)
    }
    actual = {row[:-1]: row[-1] for row in collect_sorted(polynomial_trend(spark, odd))}
    assert actual == pytest.approx(expected, abs=1e-8)


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(1000).repartition(3), [desc("id")], "place", start=1
    )
    assert collect_sorted(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]
