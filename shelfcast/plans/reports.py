"""Reports on sales volume, revenue and price trends by location and product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    zip_with,
)

from shelfcast.functions.dates import month_of, format_month, year_month, year_of
from shelfcast.functions.numbers import sum_where
from shelfcast.operators.matrices import month_column, pivot_periods
from shelfcast.operators.numbering import with_row_number
from shelfcast.operators.rollup import monthly_rollup, monthly_units
from shelfcast.operators.tiers import SHOP_TIERS, Tiers, tier_of_rank
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths

# Grouping columns for each aggregation level of ``sales_level_totals``.
_LEVELS = {
    "chain": [],
    "major": ["major_category"],
    "category": ["major_category", "item_category_id"],
    "location_major": ["loc_name", "major_category"],
}


def trend_overall(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly units and revenue across all shops and items."""
    return _monthly_totals(RunContext(spark, data, scope).sales)


def trend_by_location(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly units and revenue per location. Shops without a location are grouped together."""
    run = RunContext(spark, data, scope)
    shop_totals = run.shops.locate(_monthly_totals(run.sales, "shop_id"))
    return shop_totals.groupBy("loc_name", "year_month").agg(*_total_aggregates())


def trend_by_shop_type(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly units and revenue per shop type. A shop is counted in full under each of its types."""
    run = RunContext(spark, data, scope)
    term_counts = run.shops.attributes.select(
        "shop_id", inline(run.shops.vocabulary.entries())
    )
    return (
        _monthly_totals(run.sales, "shop_id")
        .join(term_counts.filter(col("term_count") > 0), "shop_id")
        .groupBy("term", "year_month")
        .agg(count("*").alias("n_shops"), *_total_aggregates())
    )


def sales_level_totals(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly units and revenue for known shops and items at multiple aggregation levels."""
    run = RunContext(spark, data, scope)
    dimension_cols = ["loc_name", "major_category", "item_category_id"]
    base_totals = (
        run.segment(monthly_rollup(run.sales))
        .groupBy("period", *dimension_cols)
        .agg(*_total_aggregates("item_cnt_month", "sales_month"))
    )
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            year_month(col("period")).alias("year_month"),
            *(
                when(lit(name in group_cols), col(name)).alias(name)
                for name in dimension_cols
            ),
        )
        for level, group_cols in _LEVELS.items()
    ]
    return (
        base_totals.select(inline(array(*grouping_sets)), "units", "revenue")
        .groupBy("level", "year_month", *dimension_cols)
        .agg(*_total_aggregates())
    )


def _monthly_totals(sales: DataFrame, *keys: str) -> DataFrame:
    totals = (
        monthly_rollup(sales)
        .groupBy(*keys, "period")
        .agg(*_total_aggregates("item_cnt_month", "sales_month"))
    )
    return totals.select(
        *keys, year_month(col("period")).alias("year_month"), "units", "revenue"
    )


def _total_aggregates(
    units_col: str = "units", revenue_col: str = "revenue"
) -> list[Column]:
    return [F.sum(units_col).alias("units"), F.sum(revenue_col).alias("revenue")]


def location_share(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each location's units, share of total units and number of months with sales."""
    run = RunContext(spark, data, scope)
    location_totals = materialize(
        run.shops.locate(monthly_units(run.sales, ["shop_id"]))
        .groupBy("loc_name")
        .agg(
            F.sum("item_cnt_month").alias("units"),
            count_distinct("period").alias("active_months"),
        )
    )
    share = try_divide("units", location_totals.select(F.sum("units")).scalar())
    return location_totals.select(
        "loc_name", "units", share.alias("share"), "active_months"
    )


def shop_volume_tiers(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    tiers: Tiers = SHOP_TIERS,
) -> DataFrame:
    """Rank all shops by units sold and assign them to tiers of the same sizes as the existing ``tiers``."""
    run = RunContext(spark, data, scope)
    shop_units = run.sales.groupBy("shop_id").agg(F.sum("item_cnt_day").alias("units"))
    volumes = (
        run["shops"]
        .select("shop_id")
        .join(shop_units, "shop_id", "left")
        .fillna({"units": 0.0})
    )
    rank = col("volume_rank")
    return with_row_number(
        volumes, [desc("units"), "shop_id"], "volume_rank", start=1
    ).select(
        "shop_id",
        "units",
        rank.cast("int"),
        tier_of_rank(rank, tiers).alias("shop_group"),
    )


def seasonal_index(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the ratio of each calendar month's units to the monthly average, per major category.

    Only complete years are included. The index is null unless the category's total is positive.
    """
    run = RunContext(spark, data, scope)
    period, units = col("period"), col("units")
    item_months = (
        run.sales.filter(year_of(period).isin(scope.complete_years))
        .groupBy("item_id", month_of(period).alias("month_no"))
        .agg(F.sum("item_cnt_day").alias("units"))
    )
    month_totals = array(
        *(sum_where(col("month_no") == month, units) for month in range(1, 13))
    )
    return (
        run.catalog.describe(item_months)
        .groupBy("major_category")
        .agg(month_totals.alias("months"), F.sum(units).alias("total"))
        .select(
            "major_category", "total", posexplode("months").alias("offset", "units")
        )
        .select(
            "major_category",
            format_month(col("offset") + 1).alias("month"),
            units,
            when(col("total") > 0, 12 * units / col("total")).alias("seasonal_index"),
        )
    )


def seasonal_decomposition(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Decompose monthly units per location and major category into trend, seasonal and residual components.

    ``trend`` is the centred 12-month moving average, null in the first and last six months. ``seasonal``
    is each calendar month's mean deviation from the trend, centred on 0; it requires two years of history.
    """
    run = RunContext(spark, data, scope)
    segment_keys = ["loc_name", "major_category"]
    monthly = run.segment(monthly_units(run.history)).withColumnRenamed(
        "item_cnt_month", "item_cnt_day"
    )
    exploded_months = posexplode(array(*map(month_column, scope.history))).alias(
        "step", "units"
    )
    dense_series = pivot_periods(monthly, scope.history, segment_keys).select(
        *segment_keys, exploded_months
    )

    step = col("step")
    units = col("units")
    trend = col("trend")
    segment_window = Window.partitionBy(segment_keys)
    ordered_window = segment_window.orderBy(step)
    endpoint_mean = (
        F.lag(units, 6).over(ordered_window) + lead(units, 6).over(ordered_window)
    ) / 2
    deviation = avg(units - trend).over(Window.partitionBy(*segment_keys, step % 12))
    seasonal = col("deviation") - avg(when(step < 12, col("deviation"))).over(
        segment_window
    )
    return (
        dense_series.withColumn(
            "trend",
            (F.sum(units).over(ordered_window.rowsBetween(-5, 5)) + endpoint_mean) / 12,
        )
        .withColumn("deviation", deviation)
        .withColumn("year_month", year_month(scope.first_month.period + step))
        .select(*segment_keys, "year_month", units, trend, seasonal.alias("seasonal"))
        .withColumn("adjusted", units - col("seasonal"))
        .withColumn("residual", col("adjusted") - trend)
    )


def seasonal_autocorrelation(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    max_lag: int = 12,
) -> DataFrame:
    """Compute the autocorrelation of each item's monthly units at each lag; null for a constant series."""
    matrix = pivot_periods(
        RunContext(spark, data, scope).history, scope.history, ["item_id"]
    )
    n_months = len(scope.history)
    lag = col("lag_months")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def autocovariance(shift: Column) -> Column:
        overlap = greatest(n_months - shift, lit(0))
        lagged = F.slice("centred", 1, overlap)
        current = F.slice("centred", shift + 1, overlap)
        return array_sum(zip_with(lagged, current, lambda x, y: x * y))

    has_variance = array_min("series") < array_max("series")
    return (
        matrix.select(
            "item_id", array(*map(month_column, scope.history)).alias("series")
        )
        .withColumn("mean", array_sum(col("series")) / n_months)
        .withColumn(
            "centred", array(*(col("series")[t] - col("mean") for t in range(n_months)))
        )
        .withColumn("variance", when(has_variance, autocovariance(lit(0))))
        .withColumn("lag_months", explode(sequence(lit(1), lit(max_lag))))
        .select(
            "item_id",
            lag,
            try_divide(autocovariance(lag), "variance").alias("autocorrelation"),
        )
    )


def price_change(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute month-on-month price and volume ratios for items sold in both months.

    The price ratio is a Laspeyres index: the cost of the previous month's basket at current prices
    divided by its original cost. Product returns and rows without a positive price are excluded.
    """
    units = col("item_cnt_day")
    price = col("item_price")
    period = col("period")
    item_months = (
        RunContext(spark, data, scope)
        .sales.filter((units > 0) & (price > 0))
        .groupBy("item_id", period)
        .agg(
            F.sum(units).alias("units"),
            (F.sum(price * units) / F.sum(units)).alias("price"),
        )
    )
    item_window = Window.partitionBy("item_id").orderBy(period)
    lag_cols = {
        f"last_{name}": F.lag(name).over(item_window)
        for name in ("period", "units", "price")
    }
    prev_units = col("last_units")
    return (
        item_months.withColumns(lag_cols)
        .filter(col("last_period") == period - 1)
        .groupBy(year_month(period).alias("year_month"))
        .agg(
            count("*").alias("n_items"),
            try_divide(
                F.sum(col("price") * prev_units), F.sum(col("last_price") * prev_units)
            ).alias("price_ratio"),
            (F.sum("units") / F.sum(prev_units)).alias("units_ratio"),
        )
    )
