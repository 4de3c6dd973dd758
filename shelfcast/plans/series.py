"""Jobs that look up, gap-fill, pivot and stack sales time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from shelfcast.functions.dates import month_start, year_month
from shelfcast.functions.keys import SHOP_ITEM_KEYS, series_key
from shelfcast.operators.cleaning import drop_outliers
from shelfcast.operators.gaps import daily_prices, fill_daily_gaps, fill_monthly_gaps
from shelfcast.operators.joins import look_up
from shelfcast.operators.matrices import (
    SeasonalWindow,
    month_column,
    pivot_months_of_year,
    pivot_periods,
)
from shelfcast.operators.rollup import monthly_sums, monthly_units
from shelfcast.operators.sizing import repartition_by_size
from shelfcast.plans.lookups import open_series_store
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths


def series_lookup(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    store: str = "",
) -> DataFrame:
    """Return the monthly sales history of each forecast request. Requests without history are omitted.

    If ``store`` is a ``series_store`` directory, only the buckets of the requested shop-item pairs are read.
    """
    run = RunContext(spark, data, scope)
    if store:
        sales = drop_outliers(
            open_series_store(SharedPath(spark, store)).many(run.requests),
            scope.threshold,
        )
    else:
        sales = run.sales
    return look_up(run.requests, monthly_units(sales), how="inner").select(
        "id",
        *SHOP_ITEM_KEYS,
        month_start(col("period")).alias("month_start"),
        "item_cnt_month",
    )


def series_bounds(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each series' first and last sale dates, row count and number of days with sales."""
    day_keys = [*SHOP_ITEM_KEYS, "sale_date"]
    daily_counts = (
        repartition_by_size(
            RunContext(spark, data, scope).sales.select(day_keys), day_keys
        )
        .groupBy(day_keys)
        .count()
    )
    return (
        repartition_by_size(daily_counts, SHOP_ITEM_KEYS)
        .groupBy(SHOP_ITEM_KEYS)
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            zeroifnull(F.sum("count")).alias("n_rows"),
            count("*").alias("n_days"),
        )
    )


def sales_periods(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct months with sales, in order, to check for missing or unexpected months."""
    periods = (
        RunContext(spark, data, scope)
        .sales.select("period")
        .distinct()
        .orderBy("period")
    )
    return periods.select(year_month(col("period")).alias("year_month"))


def prices_in_force(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each series' maximum price per day with sales, forward-filling missing prices."""
    return daily_prices(RunContext(spark, data, scope).sales)


def fill_missing_days(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fill the missing days in each series with 0 units and the last known price."""
    return fill_daily_gaps(RunContext(spark, data, scope).sales)


def fill_missing_months(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fill the missing months in each series, from its first month to the last month of history."""
    filled = fill_monthly_gaps(
        monthly_units(RunContext(spark, data, scope).sales), scope.last_month
    )
    start_date = month_start(col("period")).alias("month_start")
    return filled.select(
        *SHOP_ITEM_KEYS, start_date, "time_index", "item_cnt_month", "is_filled"
    )


def period_matrix(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot units into one row per series and one column per month of history."""
    matrix = pivot_periods(RunContext(spark, data, scope).history, scope.history)
    return matrix.select(series_key(), *map(month_column, scope.history))


def month_pivot(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot each known shop-item pair's monthly units by calendar month and join its attributes."""
    run = RunContext(spark, data, scope)
    pivoted = pivot_months_of_year(monthly_sums(run.sales))
    return run.describe(pivoted).select(
        year_month(col("period")).alias("year_month"),
        *[*SHOP_ITEM_KEYS, "loc_name", "shop_terms", "item_category_name"],
        *pivoted.drop("period", *SHOP_ITEM_KEYS).columns,
    )


def stack_years(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build seasonal training rows, one per series and past year, from January to the target calendar month."""
    season = SeasonalWindow(scope)
    examples = season.past_years(season.matrix(RunContext(spark, data, scope).history))
    return examples.select(series_key(), "year", *season.columns)


def current_year_frame(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build seasonal scoring rows from the target year to date for every series, requested or not."""
    season = SeasonalWindow(scope)
    year_to_date = season.current_year(
        season.matrix(RunContext(spark, data, scope).history)
    )
    return year_to_date.select(series_key(), *season.features)
