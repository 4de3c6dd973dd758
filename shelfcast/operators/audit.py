"""Rejection reasons for raw sales rows dropped by cleaning and the dimension joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from shelfcast.functions.dates import period_of
from shelfcast.functions.keys import quoted
from shelfcast.functions.numbers import finite_or_null, is_finite
from shelfcast.operators.cleaning import has_shop_and_item_ids, with_parsed_date
from shelfcast.operators.dimensions import Catalog, Shops
from shelfcast.operators.rollup import with_daily_revenue, with_output_labels


def row_rejection_rules(threshold: float) -> dict[str, Column]:
    """Return rejection rules for ``with_validation_columns`` output, in the order preparation applies them."""
    units = col("item_cnt_day")
    return {
        "missing_units": ~is_finite(units),
        "outlier": units >= threshold,
        "bad_date": col("parsed_date").isNull(),
        "missing_id": ~has_shop_and_item_ids(),
        "unknown_shop": ~col("shop_known"),
    }


def item_rejection_rules() -> dict[str, Column]:
    """Return rejection rules for otherwise valid rows, based on the columns added by ``Catalog.flag``."""
    return {
        "unknown_item": ~col("item_known"),
        "unknown_category": ~col("category_known"),
    }


def first_rejection_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def with_validation_columns(raw: DataFrame, shops: Shops) -> DataFrame:
    """Add ``parsed_date`` and ``shop_known`` to every raw row."""
    return shops.flag(with_parsed_date(raw, "parsed_date"))


def route_sales(
    raw: DataFrame,
    shops: Shops,
    catalog: Catalog,
    threshold: float,
    columns: Sequence[str],
) -> DataFrame:
    """Clean and enrich every raw row in one pass, and label it with an ``outcome``.

    ``accepted`` rows populate the given ``columns`` of the daily table. ``rejected`` rows instead
    have a ``reason`` and the original row in the ``raw`` struct.
    """
    dated = with_parsed_date(catalog.flag(raw, describe=True), "parsed_date")
    audit_cols = {
        "reason": first_rejection_reason(
            row_rejection_rules(threshold) | item_rejection_rules()
        ),
        "raw": struct(*raw.columns),
    }
    typed_cols = {
        "sale_date": col("parsed_date"),
        "period": period_of(col("parsed_date")),
        "item_price": finite_or_null(col("item_price")),
    }
    enriched = with_output_labels(
        with_daily_revenue(
            shops.flag(dated, describe=True)
            .withColumns(audit_cols)
            .withColumns(typed_cols)
        )
    )
    is_accepted = col("reason").isNull()
    return enriched.select(
        *(when(is_accepted, col(quoted(name))).alias(name) for name in columns),
        "reason",
        when(~is_accepted, col("raw")).alias("raw"),
        when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
    )


def accepted_sales(routed: DataFrame) -> DataFrame:
    """Return the rows accepted by ``route_sales``, which form the daily table."""
    return routed.filter(col("outcome") == "accepted").drop("reason", "raw", "outcome")


def rejected_sales(routed: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``route_sales``, each with its ``reason``."""
    return routed.filter(col("outcome") == "rejected").select("raw.*", "reason")
