"""Pivot sales into wide format: one row per series, one column per month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr

from shelfcast.functions.dates import month_of, year_of
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.months import Month
from shelfcast.scope import Scope


def month_column(month: Month) -> str:
    """Return the period matrix column name for a calendar month, such as ``m201301``."""
    return f"m{month}"


def pivot_periods(
    sales: DataFrame, months: Sequence[Month], keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Pivot ``sales`` to one row per series with its units in each of ``months``, defaulting to 0.

    Columns come from ``months`` rather than the data, so a month without sales does not misalign lags.
    """
    agg_exprs = [
        _sum_units_where(f"period = {month.period}", month_column(month))
        for month in months
    ]
    return sales.groupBy(*keys).agg(*agg_exprs)


def _sum_units_where(condition: str, alias: str) -> Column:
    """Sum units with a FILTER clause. Skipping other months' rows saves most of the work in a wide pivot."""
    return expr(f"coalesce(sum(item_cnt_day) FILTER (WHERE {condition}), 0) AS {alias}")


def pivot_months_of_year(
    monthly_df: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Pivot mean units per key and period into ``m01`` to ``m12``, leaving the other months null."""
    means_df = monthly_df.groupBy("period", *keys).agg(
        avg("item_cnt_month").alias("units")
    )
    month_exprs = [
        f"if(month_no = {month_no}, units, NULL) AS m{month_no:02d}"
        for month_no in range(1, 13)
    ]
    return means_df.withColumn("month_no", month_of(col("period"))).selectExpr(
        "period", *keys, *month_exprs
    )


@dataclass(frozen=True)
class SeasonalWindow:
    """A yearly window from January through the target month, with columns ``p01``, ``p02``...

    Past years provide training examples, with the earlier months as features and the target
    month as the label. The target year has features but no label.
    """

    scope: Scope

    def __post_init__(self) -> None:
        if self.scope.target_month.month == 1:
            raise ValueError(
                "a January target has no earlier month in its year to learn from"
            )
        if not self.scope.past_years:
            raise ValueError("the history holds the target's month of no earlier year")

    @property
    def columns(self) -> list[str]:
        """The feature column names, followed by the label column name."""
        return [
            f"p{month_no:02d}"
            for month_no in range(1, self.scope.target_month.month + 1)
        ]

    @property
    def features(self) -> list[str]:
        """The column names for the months before the target month, oldest first."""
        return self.columns[:-1]

    @property
    def label(self) -> str:
        """The column name for the target month."""
        return self.columns[-1]

    def matrix(self, sales: DataFrame) -> DataFrame:
        """Build the period matrix used by ``past_years`` and ``current_year``."""
        years = [*self.scope.past_years, self.scope.target_month.year]
        return pivot_periods(
            sales, [month for year in years for month in self._months(year)]
        )

    def past_years(self, matrix_df: DataFrame) -> DataFrame:
        """Return one training example per series and past year, including years without sales."""
        structs = [
            f"struct({year} AS year, {', '.join(self._cells(year))})"
            for year in self.scope.past_years
        ]
        return matrix_df.selectExpr(
            *SHOP_ITEM_KEYS, f"inline(array({', '.join(structs)}))"
        )

    def current_year(self, matrix_df: DataFrame) -> DataFrame:
        """Return the features of each series for the target year."""
        return matrix_df.selectExpr(
            *SHOP_ITEM_KEYS, *self._cells(self.scope.target_month.year)
        )

    def active_years(self, sales: DataFrame) -> DataFrame:
        """Return one row per series and year with sales, even if they fall outside the window."""
        agg_exprs = [
            _sum_units_where(f"month_no = {i}", name)
            for i, name in enumerate(self.columns, 1)
        ]
        date_cols = {
            "year": year_of(col("period")),
            "month_no": month_of(col("period")),
        }
        return (
            sales.withColumns(date_cols)
            .groupBy(*SHOP_ITEM_KEYS, "year")
            .agg(*agg_exprs)
        )

    def _months(self, year: int) -> list[Month]:
        end_month = min(
            Month(year, self.scope.target_month.month), self.scope.last_month
        )
        return Month(year, 1).through(end_month)

    def _cells(self, year: int) -> list[str]:
        month_aliases = zip(self._months(year), self.columns)
        return [f"{month_column(month)} AS {alias}" for month, alias in month_aliases]
