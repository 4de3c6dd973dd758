"""Physical plan properties that determine how the jobs scale on large, skewed data."""

import re
import subprocess
import sys

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast import Month
from shelfcast.operators import joins, sizing
from shelfcast.operators.audit import route_sales
from shelfcast.operators.cleaning import filter_series
from shelfcast.operators.cold_start import TrendModel
from shelfcast.operators.dimensions import Catalog
from shelfcast.operators.gaps import fill_daily_gaps
from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.plans import (
    features,
    preparation,
    quality,
    reports,
    requests,
    series,
    trends,
)
from shelfcast.plans.run import RunContext
from shelfcast.sources.scratch import materialize
from tests.support import get_physical_plan, rows_per_partition, collect_sorted


@pytest.mark.parametrize(
    "job, n_shuffles",
    [
        (preparation.clean_daily_sales, 0),
        (preparation.monthly_sales, 1),
        (preparation.attribute_rollup, 1),
        (series.period_matrix, 1),
        (series.stack_years, 1),
        (series.fill_missing_months, 2),
        (trends.blended_trend, 1),
        (trends.polynomial_trend, 1),
        (trends.fitted_trends, 2),
        (trends.trend_rolling_backtest, 3),
        (reports.sales_level_totals, 3),
        (quality.cleaning_loss_audit, 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, sample, job, n_shuffles
):
    plan = get_physical_plan(job(spark, sample))
    assert len(re.findall(r"FileScan parquet \[sale_date", plan)) == 1
    assert len(re.findall(r"- Exchange ", plan)) == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_plan_pushes_down_filters_prunes_columns_and_parses_dates_once(
    spark, sample, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(series.period_matrix(spark, sample))
    assert "LessThan(item_cnt_day,500.0)" in plan
    assert "item_price" not in plan
    assert plan.count("$3-$2-$1") == 1


def test_series_filter_is_pushed_down_to_scan(spark, odd, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    series_df = filter_series(trends.fitted_trends(spark, odd), shop_id=31, item_id=11)
    assert "EqualTo(shop_id,31), EqualTo(item_id,11)" in get_physical_plan(series_df)
    assert sorted(row.actual for row in series_df.collect()) == [2, 5]


def test_lookup_balances_skewed_join_key_without_aqe(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS item_id"
    )
    joined_df = joins.look_up(
        skewed_df, spark.range(200_000).selectExpr("id AS item_id", "-id AS value")
    )
    sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 300_000 and max(sizes) < 1.3 * 300_000 / 8
    assert joined_df.filter(
        "NOT (value <=> if(item_id < 200000, -item_id, NULL))"
    ).isEmpty()


def test_sales_enrichment_scans_once_and_balances_skewed_item(
    spark, odd, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sale_exprs = (
        "'1.2.2014' AS sale_date",
        "2 AS shop_id",
        "double(id) AS item_price",
        "1.0D AS item_cnt_day",
    )
    raw_df = materialize(
        spark.range(300_000).selectExpr("if(id % 3 = 0, 7, id) AS item_id", *sale_exprs)
    )
    run = RunContext(spark, odd)
    products_df = spark.range(300_000).selectExpr(
        "id AS item_id", "string(id) AS item_name", "1 AS item_category_id"
    )
    catalog = Catalog(products_df, run["item_categories"])
    plan = get_physical_plan(
        route_sales(raw_df, run.shops, catalog, 500, ["item_name"])
    )
    assert (
        len(re.findall(r"FileScan parquet \S*sale_date", plan))
        == len(re.findall(r"MergeJoin \[item_id", plan))
        == 1
    )
    for joined_df in (
        joins.balanced_join(raw_df, products_df, ["item_id"]),
        route_sales(raw_df, run.shops, catalog, 500, []),
    ):
        assert (
            sum(sizes := rows_per_partition(joined_df)) == 300_000
            and max(sizes) < 1.3 * 300_000 / 8
        )


def test_fill_missing_days_scans_sales_once_without_reshuffling(spark, sample):
    plan = get_physical_plan(series.fill_missing_days(spark, sample))
    assert plan.count("item_cnt_day:double") == 1 and "hashpartitioning" not in plan


def test_gap_filling_balances_skewed_day_with_null_prices(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_exprs = (
        "1 AS shop_id",
        "if(id % 3 = 0, 0, id) AS item_id",
        "date'2014-02-01' AS sale_date",
    )
    filled_df = fill_daily_gaps(
        spark.range(300_000).selectExpr(
            *key_exprs, "id AS item_cnt_day", "if(id = 0, 9D, NULL) AS item_price"
        )
    )
    assert (
        sum(sizes := rows_per_partition(filled_df)) == 300_000
        and max(sizes) < 1.3 * 300_000 / 8
    )
    assert filled_df.filter("item_price = 9").count() == 100_000


def test_small_batch_prefilters_trends_with_broadcast_semi_join(
    spark, sample, configure, monkeypatch
):
    run = RunContext(spark, sample)
    model = TrendModel(*map(materialize, TrendModel.fit(run.sales, Month(2015, 11))))
    batch_df = materialize(
        model.trends.limit(2).selectExpr("1 AS id", "shop_id", "item_id")
    )
    monkeypatch.setattr(
        sizing, "MAX_BROADCAST_BYTES", sizing.estimate_size_bytes(batch_df)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filtered_model = model.narrowed(batch_df)
    assert not sizing.is_small(model.trends) and filtered_model.trends.count() == 2
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*FileScan parquet \S*trend",
        get_physical_plan(filtered_model.trends),
    )
    assert collect_sorted(filtered_model.forecast(batch_df)) == collect_sorted(
        model.forecast(batch_df)
    )


def test_broadcast_if_small_respects_size_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "Broadcast" in get_physical_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, max_bytes=100), "id")
    )


def simulate_executor_loss(spark):
    """Simulate losing the executor by dropping its cached blocks and shuffle outputs."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
