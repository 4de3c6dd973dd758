"""Ingest CSV files into typed tables, quarantining malformed lines, and export tables as CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.operators.csv_lines import OK, with_line_numbers, parse_lines
from shelfcast.plans.run import RunContext
from shelfcast.sources.csv_files import (
    read_csv,
    read_lines,
    write_csv,
    write_single_csv,
)
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import CORE_INPUTS, PRODUCTS
from shelfcast.sources.tables import DataPaths

_SALES_COLUMN_TYPES = {
    "sale_date": "date",
    "date_block_num": "bigint",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
}
_PRODUCT_COLUMN_TYPES = {
    "item_id": "bigint",
    "item_name": "string",
    "item_category_id": "bigint",
}


def sales_csv_ingest(
    spark: SparkSession, data: DataPaths, output: str | None = None, *, files: str = ""
) -> DataFrame:
    """Parse sales CSV files, returning each data line's status and, if ``ok``, its typed values.

    Reads from the ``files`` directory if given, otherwise from the ``sales_csv_lines`` table. Writes
    ``lines`` in two partitions: ``outcome=accepted`` is the typed table, and ``outcome=quarantined``
    holds each rejected line with its file name, line number, raw text and rejection reason.
    """
    return _ingest(
        RunContext(spark, data),
        output,
        files,
        "sales",
        _SALES_COLUMN_TYPES,
        {"sale_date": "bad_date"},
    )


def product_csv_ingest(
    spark: SparkSession, data: DataPaths, output: str | None = None, *, files: str = ""
) -> DataFrame:
    """Parse product CSV files, returning each data line's status and, if ``ok``, its typed values.

    Quotes, commas and whitespace in item names are preserved. Reads from the ``files`` directory if
    given, otherwise from the ``product_csv_lines`` table. The output layout matches ``sales_csv_ingest``.
    """
    required_fields = {"item_id": "missing_id"}
    return _ingest(
        RunContext(spark, data),
        output,
        files,
        "product",
        _PRODUCT_COLUMN_TYPES,
        required_fields,
    )


def csv_export(
    spark: SparkSession, data: DataPaths, output: str | None = None
) -> DataFrame:
    """Export the core inputs as CSV with headers, and return the sales read back from the export.

    The output directory can be used as the input of other jobs.
    """
    run = RunContext(spark, data)

    def write(output_dir: SharedPath) -> None:
        for table_name in CORE_INPUTS:
            write_csv(run[table_name], output_dir / f"{table_name}.csv")

    return RunContext(spark, str(run.publish(output, "csv_export", write)))[
        "daily_sales"
    ]


def catalog_file_export(
    spark: SparkSession, data: DataPaths, output: str | None = None
) -> DataFrame:
    """Export the items to a single ``products.csv`` file, and return them read back from it.

    Quotes, commas and line breaks in item names are preserved. Both formatting and reading are
    parallelized across tasks, regardless of file size.
    """
    run = RunContext(spark, data)

    def write(output_dir: SharedPath) -> None:
        write_single_csv(
            run["products"], output_dir / "products.csv", order_by="item_id"
        )

    output_dir = run.publish(output, "catalog_file_export", write)
    return read_csv(output_dir / "products.csv", PRODUCTS)


def _ingest(
    run: RunContext,
    output: str | None,
    files: str,
    dataset: str,
    column_types: Mapping[str, str],
    required_fields: Mapping[str, str],
) -> DataFrame:
    """Parse each line once, and write accepted and quarantined rows in a single pass."""
    source_dir = SharedPath(run.spark, files) if files else None

    def write(output_dir: SharedPath) -> None:
        lines_df = (
            with_line_numbers(read_lines(source_dir))
            if source_dir
            else run[f"{dataset}_csv_lines"]
        )
        is_rejected = col("status") != OK
        routed_df = parse_lines(lines_df, column_types, required_fields).withColumns(
            {
                "raw_line": when(is_rejected, col("raw_line")),
                "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
            }
        )
        write_table(routed_df, output_dir / "lines", partition_by=["outcome"])

    output_dir = run.publish(
        output,
        f"{dataset}_csv_ingest",
        write,
        files=source_dir and source_dir.fingerprint(),
    )
    return read_table(output_dir / "lines").select(
        "line_id", "file_name", "status", *column_types
    )
