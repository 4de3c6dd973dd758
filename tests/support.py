"""Shared test helpers for writing small input tables, querying them with SQL and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from fractions import Fraction
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.definitions import build_sql_definition
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import INPUTS


def sample_data_path(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's declared schema."""
    schema = to_arrow_schema(INPUTS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for table in INPUTS:
        write_rows(folder / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def crash_before_writing(path_part: str) -> AbstractContextManager:
    """Patch ``SharedPath.write_bytes`` to raise ``SimulatedCrash`` for paths containing ``path_part``."""
    original_write_bytes = SharedPath.write_bytes

    def write_or_crash(path: SharedPath, content: bytes) -> None:
        if path_part in str(path):
            raise SimulatedCrash(str(path))
        original_write_bytes(path, content)

    return patch.object(SharedPath, "write_bytes", write_or_crash)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUTS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].schema.names == tables[1].schema.names
    assert tables[0].schema.types == tables[1].schema.types
    for name in tables[0].schema.names:
        assert (
            tables[0][name].null_count == tables[1][name].null_count
        ), f"nulls in {name}"
    pd.testing.assert_frame_equal(*map(_to_sorted_pandas, tables), rtol=1e-9, atol=1e-7)


def assert_matches_sql_definition(spark, job: Callable, data_dir: str) -> None:
    """Assert that a job's output matches the result of its SQL definition."""
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, build_sql_definition(job)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending with nulls first, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def exact_polynomial_fit(series: Sequence[int], degree: int) -> list[float]:
    """Fit a polynomial to a series and evaluate it at each observed month and the following month.

    Solves least squares in exact rational arithmetic, with a negligible ridge penalty on the
    non-constant coefficients.
    """
    design = np.array(
        [[Fraction(x) ** k for k in range(degree + 1)] for x in range(len(series) + 1)]
    )
    penalty = np.diag([Fraction(0)] + [Fraction(1, 10**40)] * degree)
    x_train = design[:-1]
    augmented = np.column_stack(
        [x_train.T @ x_train + penalty, x_train.T @ np.array(series, object)]
    )
    for pivot in range(len(augmented)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return [float(value) for value in design @ augmented[:, -1]]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(date_as_object=False, integer_object_nulls=True)
