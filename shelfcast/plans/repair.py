"""Impute missing values in raw rows instead of dropping the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.carry import forward_fill_skewed
from shelfcast.operators.cleaning import with_parsed_date
from shelfcast.plans.run import RunContext
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths

SEND_ORDER_COLUMNS = ["sent_at", "record_id"]


def sales_feed_repair(
    spark: SparkSession, data: DataPaths, output: str | None = None
) -> DataFrame:
    """Impute missing values in every row of the sales feed, including superseded versions and duplicates.

    In send order, invalid dates are forward-filled per shop and non-finite prices per shop-item pair;
    they are null if there is no earlier valid value. Missing units become 0. ``n_filled`` counts the
    imputed values in each row. Writes the ``feed`` table.
    """
    run = RunContext(spark, data)

    def count_non_null() -> Column:
        return sum(
            isnotnull(name).cast("int")
            for name in ("sale_date", "item_price", "item_cnt_day")
        )

    def write(output_dir: SharedPath) -> None:
        finite_cols = {
            name: finite_or_null(col(name)) for name in ("item_price", "item_cnt_day")
        }
        typed_df = (
            with_parsed_date(run["sales_feed"])
            .withColumns(finite_cols)
            .withColumn("n_sent", count_non_null())
        )
        date_filled_df = materialize(
            forward_fill_skewed(
                typed_df, ["sale_date"], SEND_ORDER_COLUMNS, ["shop_id"]
            )
        )
        imputed_df = forward_fill_skewed(
            date_filled_df, ["item_price"], SEND_ORDER_COLUMNS, SHOP_ITEM_KEYS
        ).fillna(0, "item_cnt_day")
        result_df = imputed_df.withColumn("n_filled", count_non_null() - col("n_sent"))
        write_table(result_df.drop("n_sent"), output_dir / "feed")

    return read_table(run.publish(output, "sales_feed_repair", write) / "feed")
