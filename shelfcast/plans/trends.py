"""Per-series linear and polynomial trend forecasts and their evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
)

from shelfcast.functions.dates import month_start, year_month
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import floor_forecast, rmse, sum_where
from shelfcast.functions.polynomials import evaluate_linear_fit, slope
from shelfcast.models.polynomials import select_best_degree
from shelfcast.months import Month
from shelfcast.operators.cleaning import drop_outliers, filter_series
from shelfcast.operators.cold_start import TrendModel
from shelfcast.operators.gaps import series_arrays
from shelfcast.operators.joins import look_up
from shelfcast.operators.rollup import monthly_units
from shelfcast.operators.trends import (
    fitted_curves,
    forecast_by_trend,
    moment_columns,
    polynomial_curves,
    polynomial_forecast,
    rolling_moments,
    series_forecasts,
    series_moments,
    trend_units,
    with_trend_forecasts,
)
from shelfcast.plans.lookups import open_series_store
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.outputs import job_folder, publish, read_forecast, write_forecast
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths

_SEGMENT_KEYS = ["loc_name", "major_category"]


def trend_forecast(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    degree: int = 2,
) -> DataFrame:
    """Forecast each request as the mean of its shop-item pair's linear and polynomial trends.

    Forecasts are floored at 0, and pairs with no sales history get 0. Writes ``forecast``
    and ``forecast.csv``.
    """
    run = RunContext(spark, data, scope)

    def write_outputs(folder: SharedPath) -> None:
        forecast_df = forecast_by_trend(
            run.requests, run.sales, scope.target_month, degree
        )
        write_forecast(forecast_df.drop("n_months"), folder)

    return read_forecast(
        run.publish(output, "trend_forecast", write_outputs, degree=degree)
    )


def trend_forecast_with_fallback(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Forecast like ``trend_forecast``, using ``fallback_average`` for pairs with no sales history.

    The ``source`` column records which method produced each forecast.
    """
    run = RunContext(spark, data, scope)

    def write_outputs(folder: SharedPath) -> None:
        write_forecast(
            TrendModel.fit(run.sales, scope.target_month).forecast(run.requests), folder
        )

    return read_forecast(
        run.publish(output, "trend_forecast_with_fallback", write_outputs)
    )


def fallback_average(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each request from its item's mean monthly units, falling back to its shop's mean."""
    run = RunContext(spark, data, scope)
    return TrendModel.fit(run.sales, scope.target_month).add_averages(run.requests)


def trend_forecast_backfill(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    first_target: Month = Month(2015, 9),
) -> DataFrame:
    """Backfill the trend forecast for each month from ``first_target`` through the target month.

    Each forecast uses only earlier months and is published to its own directory, so a rerun
    skips completed months. Sales are read once for the whole backfill.
    """
    if first_target > scope.target_month:
        raise ValueError(
            f"the first target {first_target} lies after the last, {scope.target_month}"
        )
    run = RunContext(spark, data, scope)
    folder = job_folder(spark, output, "trend_forecast_backfill")
    get_monthly_units = cache(lambda: materialize(monthly_units(run.sales)))

    def write_outputs(target: Month, staging_dir: SharedPath) -> None:
        forecast_df = forecast_by_trend(
            run.requests, get_monthly_units(), target, units="item_cnt_month"
        )
        target_col = lit(str(target)).alias("target_month")
        write_forecast(
            forecast_df.select(target_col, "id", "n_months", "item_cnt_month"),
            staging_dir,
        )

    month_dirs = [
        publish(
            folder / str(target),
            partial(write_outputs, target),
            run,
            threshold=scope.threshold,
        )
        for target in first_target.through(scope.target_month)
    ]
    return reduce(DataFrame.unionByName, map(read_forecast, month_dirs))


def linear_trend(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each series' least-squares line and its unclipped forecast for the target month."""
    n_months = col("n_months")
    return series_moments(
        RunContext(spark, data, scope).sales, scope.target_month, degree=1
    ).select(
        *SHOP_ITEM_KEYS,
        n_months,
        slope(moment_columns(1), n_months).alias("slope"),
        evaluate_linear_fit(moment_columns(1), n_months, lit(0)).alias("intercept"),
        polynomial_forecast(1).alias("forecast"),
    )


def polynomial_trend(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    degrees: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Return each series' unclipped least-squares polynomial forecast for each of ``degrees``."""
    degrees = list(dict.fromkeys(degrees))
    series_df = series_forecasts(
        RunContext(spark, data, scope).sales, scope.target_month, degrees
    )
    by_degree = explode_outer(map_from_arrays(lit(degrees), "forecasts")).alias(
        "degree", "forecast"
    )
    return series_df.select("*", by_degree).select(
        *SHOP_ITEM_KEYS, "degree", "n_months", "forecast"
    )


def blended_trend(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    degree: int = 2,
) -> DataFrame:
    """Return each series' linear and polynomial forecasts, their mean, and that mean floored at 0.

    The polynomial column is named ``quadratic_forecast`` for degree 2 and ``polynomial_forecast`` otherwise.
    """
    linear = col("forecasts")[0]
    polynomial = col("forecasts")[1]
    return series_forecasts(
        RunContext(spark, data, scope).sales, scope.target_month, [1, degree]
    ).select(
        *SHOP_ITEM_KEYS,
        "n_months",
        linear.alias("linear_forecast"),
        polynomial.alias(
            "quadratic_forecast" if degree == 2 else "polynomial_forecast"
        ),
        ((linear + polynomial) / 2).alias("blend"),
        floor_forecast((linear + polynomial) / 2).alias("item_cnt_month"),
    )


def fitted_trends(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    degree: int = 2,
) -> DataFrame:
    """Return each series' monthly actuals with linear and polynomial fitted values, for plotting.

    The polynomial column is named ``quadratic_fit`` for degree 2 and ``polynomial_fit`` otherwise.
    """
    monthly_df = monthly_units(RunContext(spark, data, scope).sales)
    target = scope.target_month
    if degree == 2:
        return fitted_curves(monthly_df, target).select(
            *_curve_columns(), "linear_fit", "quadratic_fit"
        )
    curves_df = polynomial_curves(monthly_df, target, degree).dropna(
        subset="item_cnt_month"
    )
    return curves_df.select(*_curve_columns(), "linear_fit", "polynomial_fit")


def pair_drilldown(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    shop_id: int | None = None,
    item_id: int | None = None,
    degree: int = 5,
    store: str = "",
) -> DataFrame:
    """Return one shop-item pair's monthly units, mean price, fitted curves and blend up to the target month.

    Defaults to the top-selling pair if no shop and item are given. Values are not floored or capped.
    If ``store`` is the path of a ``series_store``, only the pair's bucket is read from it.
    """
    if (shop_id is None) != (item_id is None):
        raise ValueError("name both a shop and an item, or neither")
    store_table = open_series_store(SharedPath(spark, store)) if store else None

    def filter_history(sales_df: DataFrame) -> DataFrame:
        return drop_outliers(sales_df, scope.threshold).filter(
            col("period") < scope.target_month.period
        )

    run = RunContext(spark, data, scope)
    if shop_id is None:
        sales_df = filter_history(store_table.scan() if store_table else run.sales)
        ranked_df = (
            sales_df.groupBy(SHOP_ITEM_KEYS)
            .agg(F.sum("item_cnt_day").alias("units"))
            .orderBy(desc("units"), *SHOP_ITEM_KEYS)
        )
        shop_id, item_id = ranked_df.select(SHOP_ITEM_KEYS).first() or (None, None)
    agg_exprs = F.sum("item_cnt_day").alias("item_cnt_month"), avg("item_price").alias(
        "avg_price"
    )
    pair_sales_df = (
        store_table.one(shop_id, item_id)
        if store_table
        else filter_series(run.sales, shop_id, item_id)
    )
    monthly_df = materialize(
        filter_history(pair_sales_df).groupBy(*SHOP_ITEM_KEYS, "period").agg(*agg_exprs)
    )
    curves_df = polynomial_curves(monthly_df, scope.target_month, degree)
    blend = expr("(linear_fit + polynomial_fit) / 2 AS blend")
    with_price_df = curves_df.join(
        monthly_df.select("period", "avg_price"), "period", "left"
    ).orderBy("period")
    return with_price_df.select(
        *_curve_columns(), "avg_price", "linear_fit", "polynomial_fit", blend
    )


def _curve_columns() -> list[Column | str]:
    month_col = month_start(col("period")).alias("month_start")
    return [
        *SHOP_ITEM_KEYS,
        month_col,
        "time_index",
        col("item_cnt_month").alias("actual"),
    ]


def trend_degree_search(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    degrees: Sequence[int] = tuple(range(1, 9)),
    n_trials: int = 6,
) -> DataFrame:
    """Forecast each request with the degree whose blend best predicted its pair's latest months.

    Ties go to the lower degree. Series too short to backtest default to degree 2. Pairs with no
    sales history get a null degree and 0 units. Writes ``forecast`` and ``forecast.csv``.
    """
    run = RunContext(spark, data, scope)

    def write_outputs(folder: SharedPath) -> None:
        series_df = series_arrays(monthly_units(run.sales), scope.last_month)
        requested_df = series_df.join(
            run.requests.select(SHOP_ITEM_KEYS).distinct(), SHOP_ITEM_KEYS
        )
        best_df = requested_df.select(
            *SHOP_ITEM_KEYS,
            select_best_degree(col("series"), degrees, n_trials).alias("best"),
        )
        forecast_df = look_up(run.requests, best_df).select(
            "id", *SHOP_ITEM_KEYS, "best.*"
        )
        write_forecast(forecast_df.fillna(0, ["n_trials", "item_cnt_month"]), folder)

    return read_forecast(
        run.publish(
            output,
            "trend_degree_search",
            write_outputs,
            degrees=tuple(degrees),
            n_trials=n_trials,
        )
    )


def trend_rolling_backtest(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_targets: int = 12,
) -> DataFrame:
    """Return the RMSE of each trend method and a last-month baseline for the latest ``n_targets`` months.

    Each month is forecast from earlier months only, and forecasts are floored at 0.
    """
    monthly_df = monthly_units(RunContext(spark, data, scope).sales)
    moments_df = rolling_moments(
        monthly_df, scope.target_month - n_targets, scope.last_month
    )
    methods = ["linear", "quadratic", "blend", "last_month"]
    rmse_cols = [
        rmse(col("actual"), floor_forecast(col(name))).alias(name) for name in methods
    ]
    return (
        with_trend_forecasts(moments_df)
        .groupBy("target")
        .agg(count("*").alias("n_series"), *rmse_cols)
        .unpivot(["target", "n_series"], methods, "method", "rmse")
        .select(
            year_month(col("target")).alias("target_month"),
            "method",
            "n_series",
            "rmse",
        )
    )


def trend_error_by_segment(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the trend forecast error for the last month of history, by location and major category."""
    run = RunContext(spark, data, scope)
    holdout_month = scope.last_month
    moments_df = series_moments(
        run.sales, holdout_month, units_in={"actual": holdout_month}
    )
    return (
        run.segment(moments_df.withColumn("forecast", trend_units()))
        .groupBy(_SEGMENT_KEYS)
        .agg(
            count("*").alias("n_series"),
            F.sum("actual").alias("actual_units"),
            F.sum("forecast").alias("forecast_units"),
            rmse(col("actual"), col("forecast")).alias("rmse"),
        )
    )


def forecast_totals_by_segment(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the requested pairs' trend forecasts by location and major category, for planning.

    Includes the same pairs' actual units one month and one year before the target month for comparison.
    """
    run = RunContext(spark, data, scope)
    target = scope.target_month
    comparison_months = {
        "last_month_units": target - 1,
        f"last_{target.name}_units": target - 12,
    }
    moments_df = series_moments(run.sales, target, units_in=comparison_months)
    pairs_df = (
        run.requests.select(SHOP_ITEM_KEYS)
        .distinct()
        .join(moments_df, SHOP_ITEM_KEYS, "left")
    )
    has_history = col("n_months").isNotNull()
    return (
        run.segment(pairs_df)
        .groupBy(_SEGMENT_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            count_if(~has_history).alias("n_cold"),
            F.sum(trend_units()).alias("forecast_units"),
            *(
                sum_where(has_history, col(name)).alias(name)
                for name in comparison_months
            ),
        )
    )
