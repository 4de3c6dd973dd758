"""Jobs that build the cleaned daily and monthly tables used by reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from shelfcast.functions.dates import period_columns, year_month
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.operators.audit import accepted_sales, route_sales
from shelfcast.operators.dimensions import ITEM_ATTRIBUTES
from shelfcast.operators.rollup import (
    to_monthly_output,
    monthly_rollup,
    monthly_units,
    with_daily_revenue,
    with_output_labels,
)
from shelfcast.operators.sizing import repartition_if_small
from shelfcast.operators.tiers import SHOP_TIERS, Tiers, tier_of_shop
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.session import CONCURRENT_WRITER_SETTINGS, configured
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths

_ATTRIBUTE_COLUMNS = ["loc_name", "shop_terms", *ITEM_ATTRIBUTES]
_DAILY_COLUMNS = [
    *["sale_date", "date_block_num", "year", "month", "year_month"],
    *[*SHOP_ITEM_KEYS, "item_price", "item_cnt_day", "sales_day"],
]


def clean_daily_sales(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return typed daily sales with periods and revenue, excluding outliers. Needs no dimension tables."""
    return with_output_labels(
        with_daily_revenue(RunContext(spark, data, scope).sales)
    ).select(_DAILY_COLUMNS)


def enriched_daily_sales(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return cleaned daily sales enriched with periods, revenue, and shop and item attributes.

    Writes ``sales`` as two partitions in a single pass. ``outcome=accepted`` is the daily table, which
    also has one count column per shop term. ``outcome=rejected`` holds each rejected row as ``raw``,
    with its rejection ``reason``.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        raw_df = repartition_if_small(run["daily_sales"])
        columns = [*_DAILY_COLUMNS, *_ATTRIBUTE_COLUMNS, *run.shops.term_columns]
        routed_df = route_sales(
            raw_df, run.shops, run.catalog, scope.threshold, columns
        )
        with configured(spark, CONCURRENT_WRITER_SETTINGS):
            write_table(routed_df, output_dir / "sales", partition_by=["outcome"])

    sales_df = read_table(run.publish(output, "enriched_daily_sales", write) / "sales")
    return _drop_term_columns(accepted_sales(sales_df))


def enriched_monthly_sales(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return monthly sales for known shops and items, enriched with their attributes.

    Writes ``sales``, which also has one count column per shop term.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        enriched_df = run.describe(monthly_rollup(run.sales))
        write_table(
            to_monthly_output(
                enriched_df, *_ATTRIBUTE_COLUMNS, *run.shops.term_columns
            ),
            output_dir / "sales",
        )

    return _drop_term_columns(
        read_table(run.publish(output, "enriched_monthly_sales", write) / "sales")
    )


def _drop_term_columns(df: DataFrame) -> DataFrame:
    """Drop the ``term_*`` columns so that the schema does not depend on shop names."""
    return df.drop(*(name for name in df.columns if name.startswith("term_")))


def monthly_sales(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate units, mean price and revenue by month, shop and item, including IDs with no dimension match."""
    return to_monthly_output(monthly_rollup(RunContext(spark, data, scope).sales))


def monthly_sales_preview(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_rows: int = 5,
) -> DataFrame:
    """Return the first ``n_rows`` monthly rows in key order, numbered from 1. IDs sort as strings."""
    sort_cols = ["date_block_num", "year_month", *SHOP_ITEM_KEYS]
    preview_df = (
        monthly_sales(spark, data, scope=scope).orderBy(sort_cols).limit(n_rows)
    )
    return preview_df.select(
        row_number().over(Window.orderBy(sort_cols)).alias("row_no"), "*"
    )


def shop_tier_split(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    tiers: Tiers = SHOP_TIERS,
) -> DataFrame:
    """Return monthly units with each shop's tier as ``shop_group``, or null for shops not in ``tiers``.

    Writes ``sales`` partitioned by tier, so that tiers can be modelled separately.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        tiered_df = monthly_units(run.sales).select(
            year_month(col("period")).alias("year_month"),
            *SHOP_ITEM_KEYS,
            "item_cnt_month",
            tier_of_shop(col("shop_id"), tiers).alias("shop_group"),
        )
        write_table(tiered_df, output_dir / "sales", partition_by=["shop_group"])

    return read_table(
        run.publish(output, "shop_tier_split", write, tiers=tiers) / "sales"
    )


def distinct_pairs(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each known shop-item pair that has sales, with its location, shop type and category."""
    run = RunContext(spark, data, scope)
    pairs_df = run.describe(run.sales.select(SHOP_ITEM_KEYS).distinct())
    return pairs_df.select(
        *SHOP_ITEM_KEYS, "loc_name", "shop_terms", "item_category_name"
    )


def attribute_rollup(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate units by calendar month and known shop-item pair, with the shop's location and type."""
    run = RunContext(spark, data, scope)
    monthly_df = run.shops.describe(run.catalog.keep_known(monthly_units(run.sales)))
    calendar_cols = period_columns(col("period"))
    return monthly_df.withColumns(calendar_cols).select(
        *calendar_cols, *SHOP_ITEM_KEYS, "loc_name", "shop_terms", "item_cnt_month"
    )
