"""Jobs that generate and route forecast requests and export their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import clip_forecast
from shelfcast.operators.cleaning import sales_before_target
from shelfcast.operators.cold_start import with_history_flags
from shelfcast.operators.csv_lines import with_line_numbers
from shelfcast.operators.numbering import with_row_number
from shelfcast.operators.requests import generate_requests
from shelfcast.operators.trends import forecast_by_trend
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.csv_files import (
    read_csv,
    with_file_position,
    write_csv,
    write_single_csv,
)
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import FORECAST, FORECAST_REQUESTS
from shelfcast.sources.tables import DataPaths


def request_grid(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Generate next month's requests by cross joining the shops and items with sales in the last month of history.

    Writes ``requests.csv`` with the header ``ID,shop_id,item_id``.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        last_month_sales = run.sales.filter(col("period") == scope.last_month.period)
        write_csv(generate_requests(last_month_sales), output_dir / "requests.csv")

    return read_csv(
        run.publish(output, "request_grid", write) / "requests.csv", FORECAST_REQUESTS
    )


def renumber_requests(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Deduplicate requests by shop and item, and assign sequential ids from 0 in that order."""
    distinct_pairs = RunContext(spark, data).requests.select(SHOP_ITEM_KEYS).distinct()
    return with_row_number(distinct_pairs, SHOP_ITEM_KEYS, "id").select(
        "id", *SHOP_ITEM_KEYS
    )


def route_cold_start(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Flag whether each request's shop-item pair, shop and item have sales before the target month.

    Writes the ``requests`` table, partitioned by ``has_history``.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        flagged = with_history_flags(
            run.requests, sales_before_target(run["daily_sales"], scope)
        )
        write_table(flagged, output_dir / "requests", partition_by=["has_history"])

    return read_table(run.publish(output, "route_cold_start", write) / "requests")


def forecast_file_export(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Export the clipped trend forecast to a single ``forecast.csv`` file, ordered by id.

    Returns the rows read back from the file, each with its ``line_no``; the header is line 1.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        forecast = forecast_by_trend(run.requests, run.sales, scope.target_month)
        clipped = forecast.select(
            "id", clip_forecast(col("item_cnt_month")).alias("item_cnt_month")
        )
        write_single_csv(clipped, output_dir / "forecast.csv", order_by="id")

    exported = read_csv(
        run.publish(output, "forecast_file_export", write) / "forecast.csv", FORECAST
    )
    numbered = with_line_numbers(with_file_position(exported))
    return numbered.selectExpr("id", "line_no + 1 AS line_no", "item_cnt_month")
