"""Merge-on-read Parquet tables with upsert support.

An upsert writes only the changed rows to a new delta directory, then writes a small manifest listing
every table's directories. The manifest is the commit: until it exists, readers see the previous
snapshot. Files are never modified in place, and only one writer at a time is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath

# An upsert triggers compaction once a table has more than this many delta directories.
MAX_CHANGE_FOLDERS = 8


class _Layer(TypedDict):
    folder: str
    bytes: int


class KeyedTables:
    """A set of tables with unique keys whose changes are committed atomically.

    Writers pass each table's key columns in ``keys``; readers load them from the latest commit.
    Tables with a ``period`` column are partitioned by it, so month filters can prune partitions.
    Every file is sorted by key.
    """

    def __init__(
        self, folder: SharedPath, keys: Mapping[str, Sequence[str]] | None = None
    ) -> None:
        commits = (folder / "commits").children()
        manifest = commits[-1].read_json() if commits else {"keys": {}, "layers": {}}
        self.version = int(commits[-1].name) if commits else 0
        self._folder = folder
        self._keys = {**(keys or {}), **manifest["keys"]}
        self._layers: dict[str, list[_Layer]] = manifest["layers"]

    def __getitem__(self, table: str) -> DataFrame:
        """Return the current snapshot of a table. Later upserts do not affect the returned DataFrame."""
        return self._resolve(table, self._layers[table])

    def get(
        self, table: str, schema: StructType | str, where: Column | None = None
    ) -> DataFrame:
        """Return the current snapshot of a table, or an empty DataFrame with ``schema`` if it was never written.

        ``where`` is an optional predicate on the key columns, pushed down to every layer's scan.
        """
        if table not in self._layers:
            return create_literal_df(self._folder.spark, [], schema)
        return self._resolve(table, self._layers[table], where)

    def upsert(self, **changes: DataFrame) -> None:
        """Upsert rows into the named tables in a single commit. Keys must be unique within each DataFrame."""
        layers = dict(self._layers)
        for table, df in changes.items():
            layers[table] = self._compact(
                table, [*layers.get(table, []), self._write(table, df)]
            )
        with (
            self._folder / "commits" / f"{self.version + 1:012d}"
        ).staged() as staging_path:
            staging_path.write_json(
                {
                    "keys": {table: self._keys[table] for table in layers},
                    "layers": layers,
                }
            )
        self.version, self._layers = self.version + 1, layers

    def _write(self, table: str, df: DataFrame) -> _Layer:
        folder = f"{table}/{uuid.uuid4().hex}"
        if partition_cols := [name for name in df.columns if name == "period"]:
            df = df.hint("rebalance", *partition_cols)
        write_table(
            df.sortWithinPartitions(*partition_cols, *self._keys[table]),
            self._folder / folder,
            partition_cols,
        )
        return _Layer(
            folder=folder, bytes=(self._folder / folder).fingerprint()["bytes"]
        )

    def _compact(self, table: str, layers: list[_Layer]) -> list[_Layer]:
        """Compact accumulated deltas, rewriting the base layer only once their total size reaches its size."""
        base, *deltas = layers
        if len(deltas) <= MAX_CHANGE_FOLDERS:
            return layers
        if _size(deltas) < _size([base]):
            return [base, self._write(table, self._resolve(table, deltas))]
        return [self._write(table, self._resolve(table, layers))]

    def _resolve(
        self, table: str, layers: list[_Layer], where: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key. A base much larger than its deltas is anti-joined to avoid shuffling it."""
        layer_dfs = [read_table(self._folder / layer["folder"]) for layer in layers]
        layer_dfs = (
            layer_dfs if where is None else [df.filter(where) for df in layer_dfs]
        )
        (base_df, *delta_dfs), keys = layer_dfs, self._keys[table]
        if not delta_dfs or _size(layers[1:]) > _size(layers[:1]) / 2:
            return _merge_latest_by_key(layer_dfs, keys)
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in keys]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            _merge_latest_by_key(delta_dfs, keys)
        )


def _size(layers: Sequence[_Layer]) -> int:
    return sum(layer["bytes"] for layer in layers)


def _merge_latest_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``dfs`` and deduplicate by key, keeping the row from the last DataFrame that contains it."""
    if len(dfs) == 1:
        return dfs[0]
    columns = dfs[0].columns
    indexed_dfs = [df.withColumn("table_no", lit(i)) for i, df in enumerate(dfs)]
    latest_values = [
        max_by(name, "table_no").alias(name) for name in columns if name not in keys
    ]
    return (
        reduce(DataFrame.unionByName, indexed_dfs)
        .groupBy(*keys)
        .agg(*latest_values)
        .select(columns)
    )
