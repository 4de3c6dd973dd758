"""Parquet tables written by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.functions.keys import quoted
from shelfcast.sources.paths import SharedPath

_SCHEMA_FILE = "_schema.json"


def write_table(
    rows: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    The schema is saved in a sidecar file. This preserves the types and positions of partition
    columns and makes an empty partitioned table readable.
    """
    rows.write.partitionBy(*partition_by).parquet(str(path))
    (path / _SCHEMA_FILE).write_json(rows.schema.jsonValue())
    return _scan(path, rows.schema)


def read_table(path: SharedPath) -> DataFrame:
    """Read a table written by ``write_table``."""
    return _scan(path, StructType.fromJson((path / _SCHEMA_FILE).read_json()))


def _scan(path: SharedPath, schema: StructType) -> DataFrame:
    return (
        path.spark.read.schema(schema)
        .parquet(str(path))
        .selectExpr(*map(quoted, schema.names))
    )
