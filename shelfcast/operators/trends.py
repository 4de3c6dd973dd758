"""Fit polynomial trends to all series in parallel.

Each series spans its first month with sales through the month before the target, with missing
months treated as 0. A single aggregation computes its length and moments, from which
``shelfcast.functions.polynomials`` derives all low-degree fits. High-degree polynomials are fitted
to the full series instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode_outer,
    sequence,
    when,
)

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import floor_forecast, sum_where
from shelfcast.functions.polynomials import (
    MAX_MOMENT_DEGREE,
    evaluate_linear_fit,
    moment_terms,
    forecast_next_value,
    evaluate_quadratic_fit,
)
from shelfcast.models.polynomials import polynomial_curve, polynomial_forecasts
from shelfcast.months import Month
from shelfcast.operators.gaps import fill_monthly_gaps, series_arrays
from shelfcast.operators.joins import look_up


def moment_names(degree: int = 2) -> list[str]:
    """Return the names of the moment columns needed for fits up to ``degree``."""
    return [f"moment_{order}" for order in range(degree + 1)]


def moment_columns(degree: int = 2) -> list[Column]:
    """Return the moment columns needed for fits up to ``degree``."""
    return [col(name) for name in moment_names(degree)]


def moment_aggregates(
    target_month: Month, units: str, degree: int = 2
) -> dict[str, Column]:
    """Build aggregate expressions for ``n_months`` and the moments of a series before ``target_month``."""
    age = target_month.period - 1 - col("period")
    moment_sums = map(F.sum, moment_terms(age, when(age >= 0, col(units)), degree))
    return {"n_months": F.max(age + 1), **dict(zip(moment_names(degree), moment_sums))}


def series_moments(
    sales: DataFrame,
    target_month: Month,
    degree: int = 2,
    units: str = "item_cnt_day",
    units_in: Mapping[str, Month] | None = None,
) -> DataFrame:
    """Compute the moments of each series with sales before ``target_month``. Supports streaming input.

    ``units_in`` maps extra column names to months whose units are summed in the same aggregation.
    """
    agg_exprs = moment_aggregates(target_month, units, degree)
    for name, month in (units_in or {}).items():
        agg_exprs[name] = sum_where(col("period") == month.period, col(units))
    moments_df = sales.groupBy(SHOP_ITEM_KEYS).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return moments_df.filter(col("n_months") > 0)


def polynomial_forecast(degree: int) -> Column:
    """Evaluate a series' polynomial fit of the given degree at the target month."""
    return forecast_next_value(moment_columns(degree), col("n_months"), degree)


def with_trend_forecasts(moments_df: DataFrame) -> DataFrame:
    """Add the unclipped ``linear`` and ``quadratic`` forecasts and their mean, ``blend``."""
    forecasts = {"linear": polynomial_forecast(1), "quadratic": polynomial_forecast(2)}
    return moments_df.withColumns(forecasts).withColumn(
        "blend", F.expr("(linear + quadratic) / 2")
    )


def trend_units() -> Column:
    """Return the mean of the linear and quadratic forecasts, or 0 if it is negative or has no history."""
    return floor_forecast((polynomial_forecast(1) + polynomial_forecast(2)) / 2)


def series_forecasts(
    sales: DataFrame,
    target_month: Month,
    degrees: Sequence[int],
    units: str = "item_cnt_day",
) -> DataFrame:
    """Return ``n_months`` and an array of unclipped ``forecasts``, one per degree, for each series."""
    if max(degrees) <= MAX_MOMENT_DEGREE:
        series_df = series_moments(sales, target_month, max(degrees), units)
        forecasts = array(*map(polynomial_forecast, degrees))
    else:
        monthly_df = sales.groupBy(*SHOP_ITEM_KEYS, "period").agg(
            F.sum(units).alias("item_cnt_month")
        )
        series_df = series_arrays(monthly_df, target_month - 1)
        forecasts = polynomial_forecasts(col("series"), degrees)
    return series_df.select(*SHOP_ITEM_KEYS, "n_months", forecasts.alias("forecasts"))


def forecast_by_trend(
    requests: DataFrame,
    sales: DataFrame,
    target_month: Month,
    degree: int = 2,
    units: str = "item_cnt_day",
) -> DataFrame:
    """Add history length ``n_months`` and forecast ``item_cnt_month``; both are 0 for unseen shop-item pairs."""
    blend = floor_forecast(F.expr("(forecasts[0] + forecasts[1]) / 2"))
    series_df = series_forecasts(sales, target_month, [1, degree], units)
    forecasts_df = series_df.select(
        *SHOP_ITEM_KEYS, "n_months", blend.alias("item_cnt_month")
    )
    joined_df = look_up(requests, forecasts_df).fillna(
        0, ["n_months", "item_cnt_month"]
    )
    return joined_df.select(*requests.columns, "n_months", "item_cnt_month")


def fitted_curves(monthly_df: DataFrame, target_month: Month) -> DataFrame:
    """Return the units, ``linear_fit`` and ``quadratic_fit`` for every month of every series."""
    window = Window.partitionBy(*SHOP_ITEM_KEYS)
    agg_exprs = moment_aggregates(target_month, "item_cnt_month")
    moments_df = monthly_df.filter(col("period") < target_month.period).withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    fit_args = moment_columns(), col("n_months"), col("time_index")
    fit_cols = {
        "linear_fit": evaluate_linear_fit(*fit_args),
        "quadratic_fit": evaluate_quadratic_fit(*fit_args),
    }
    return fill_monthly_gaps(moments_df, target_month - 1).withColumns(fit_cols)


def polynomial_curves(
    monthly_df: DataFrame, target_month: Month, degree: int
) -> DataFrame:
    """Like ``fitted_curves``, but with a ``polynomial_fit`` of any degree and including the target month."""
    fit_cols = {
        "linear_fit": polynomial_curve(col("series"), 1),
        "polynomial_fit": polynomial_curve(col("series"), degree),
    }
    series_df = (
        series_arrays(monthly_df, target_month - 1)
        .withColumns(fit_cols)
        .withColumnRenamed("series", "item_cnt_month")
    )
    explode_expr = posexplode_outer(arrays_zip("item_cnt_month", *fit_cols)).alias(
        "time_index", "month"
    )
    period = target_month.period - col("n_months") + col("time_index")
    exploded_df = series_df.select(*SHOP_ITEM_KEYS, "n_months", explode_expr)
    return exploded_df.select(
        *SHOP_ITEM_KEYS, period.alias("period"), "time_index", "month.*"
    )


def rolling_moments(
    monthly_df: DataFrame, first_target: Month, last_target: Month
) -> DataFrame:
    """Compute point-in-time moments for each series before each ``target`` period in a range.

    A series has one row per target after its first month, with the previous month's units in
    ``last_month`` and the target month's units in ``actual``. All targets share the same
    cumulative sums, so the sales are scanned once regardless of the length of the range.
    """
    period = col("period")
    target = col("target")
    units = col("item_cnt_month")
    window = Window.partitionBy(*SHOP_ITEM_KEYS).orderBy(period)
    origin = last_target + 1
    agg_exprs = moment_aggregates(origin, "item_cnt_month")
    cumulative_df = monthly_df.filter(period <= last_target.period).withColumns(
        {
            **{name: expr.over(window) for name, expr in agg_exprs.items()},
            "next_period": lead(period).over(window),
            "next_units": lead(units).over(window),
        }
    )
    valid_from = greatest(period + 1, lit(first_target.period))
    valid_to = least("next_period", lit(last_target.period))
    targets_df = cumulative_df.filter(valid_from <= valid_to).withColumn(
        "target", explode(sequence(valid_from, valid_to))
    )
    shift = target - origin.period
    m0, m1, m2 = moment_columns()
    shifted_moments = (
        m0,
        m1 + shift * m0,
        m2 + 2 * shift * m1 + shift * (shift - 1) * m0,
    )
    return targets_df.select(
        *SHOP_ITEM_KEYS,
        target,
        (col("n_months") + shift).alias("n_months"),
        *(expr.alias(name) for name, expr in zip(moment_names(), shifted_moments)),
        when(period == target - 1, units).otherwise(0.0).alias("last_month"),
        when(col("next_period") == target, col("next_units"))
        .otherwise(0.0)
        .alias("actual"),
    )
