"""Parse raw CSV lines into typed rows, each with a validation status."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    regexp_replace,
    transform,
    when,
)

from shelfcast.functions.csv_fields import field_value, parse_number, split_fields
from shelfcast.functions.dates import parse_date
from shelfcast.operators.sizing import broadcast_if_small, repartition_if_small
from shelfcast.sources.schemas import csv_name
from shelfcast.sources.scratch import materialize

OK = "ok"


def with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add ``line_id`` and a 1-based, per-file ``line_no`` to rows with file position columns.

    Only the line counts per file split are sorted; the lines themselves are not shuffled.
    """
    lines = materialize(raw_lines)
    split_keys = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    last_line_no = F.sum(count("*")).over(file_window)
    offsets = lines.groupBy(split_keys).agg(
        (last_line_no - F.max("scan_order")).alias("shift")
    )
    return lines.join(broadcast_if_small(materialize(offsets)), split_keys).select(
        col("scan_order").alias("line_id"),
        "file_name",
        (col("scan_order") + col("shift")).alias("line_no"),
        *lines.drop(*split_keys, "scan_order").columns,
    )


def parse_lines(
    lines: DataFrame, types: Mapping[str, str], required: Mapping[str, str]
) -> DataFrame:
    """Parse each non-empty line after the header, mapping fields to columns by the file's header.

    ``types`` gives each column's type: ``string``, ``bigint``, ``double`` or ``date``.
    ``status`` is the first match among ``bad_header``, ``bad_shape``, ``bad_number``, the status
    that ``required`` assigns to a null column, and ``ok``. The parsed columns are null unless
    the status is ``ok``.
    """
    headers = broadcast_if_small(materialize(_header_positions(lines, list(types))))
    data_lines = repartition_if_small(lines).filter(
        (col("line_no") > 1) & (col("raw_line") != "")
    )
    tokenized = data_lines.join(headers, "file_name", "left").withColumn(
        "fields", split_fields(col("raw_line"))
    )
    extracted = tokenized.withColumns(
        {name: get("fields", col("places")[i]) for i, name in enumerate(types)}
    ).withColumns({f"{name}_text": field_value(col(name)) for name in types})
    typed = extracted.withColumns(
        {
            name: _parse_field(col(f"{name}_text"), type_name)
            for name, type_name in types.items()
        }
    )
    bad_number_checks = [
        col(f"{name}_text").isNotNull() & col(name).isNull()
        for name, type_name in types.items()
        if type_name in ("bigint", "double")
    ]
    status = coalesce(
        when(col("places").isNull(), "bad_header"),
        when(~array_size("fields").eqNullSafe(len(types)), "bad_shape"),
        when(reduce(or_, bad_number_checks, lit(False)), "bad_number"),
        *(when(col(name).isNull(), reason) for name, reason in required.items()),
        lit(OK),
    )
    value_cols = [when(col("status") == OK, col(name)).alias(name) for name in types]
    return typed.withColumn("status", status).select(
        *lines.columns, "status", *value_cols
    )


def _header_positions(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return the field indexes (``places``) of ``columns`` for each file whose header has exactly those columns."""
    first_lines = (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(min_by("raw_line", "line_id").alias("header"))
    )
    header_without_bom = regexp_replace("header", r"\A\x{FEFF}", "")
    header_names = transform(split_fields(header_without_bom), field_value)
    positions = array(
        *(array_position("names", csv_name(name)) - 1 for name in columns)
    )
    return (
        first_lines.withColumn("names", header_names)
        .withColumn("places", positions.cast("array<int>"))
        .filter((array_size("names") == len(columns)) & (array_min("places") >= 0))
        .select("file_name", "places")
    )


def _parse_field(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    return parse_date(text) if type_name == "date" else parse_number(text, type_name)
