"""The input tables of a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import INPUTS, SchemaError

# Either a folder with one entry named after each table, or a mapping of table name to path.
DataPaths = str | Mapping[str, str]

_SUFFIXES = (".parquet", ".csv", "")


def find_table(folder: SharedPath, name: str) -> SharedPath | None:
    """Return the first of ``name.parquet``, ``name.csv`` or ``name`` found in ``folder``, or None."""
    candidates = (folder / f"{name}{suffix}" for suffix in _SUFFIXES)
    return next((path for path in candidates if path.exists()), None)


def is_csv(path: SharedPath) -> bool:
    """Return whether the path has a CSV extension."""
    return path.name.endswith((".csv", ".csv.gz"))


class Tables:
    """Reads inputs by name, as in ``tables["shops"]``, cast to their declared schemas.

    Paths ending in ``.csv`` or ``.csv.gz`` are read as CSV with a header, and all others as
    Parquet. Either may be a single file or a folder of files.
    """

    def __init__(self, spark: SparkSession, data: DataPaths) -> None:
        self.spark = spark
        self._data = data
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in INPUTS[name]
        ]
        return self.as_delivered(name).selectExpr(*casts)

    @property
    def opened(self) -> list[str]:
        """The names of the tables read so far."""
        return sorted(self._opened)

    def path(self, name: str) -> SharedPath:
        """Resolve a table name to its path."""
        if not isinstance(self._data, Mapping):
            path = find_table(SharedPath(self.spark, self._data), name)
        else:
            path = (
                SharedPath(self.spark, self._data[name]) if name in self._data else None
            )
        if path is None:
            raise FileNotFoundError(f"no table {name} in {self._data}")
        return path

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with all its source columns. Raise ``SchemaError`` if a declared one is missing."""
        if name not in self._opened:
            path, schema = self.path(name), INPUTS[name]
            if is_csv(path):
                df = read_csv(path, schema)
            else:
                df = self.spark.read.parquet(str(path))
            if missing := [
                column for column in schema.names if column not in df.columns
            ]:
                raise SchemaError(f"{path} lacks {', '.join(missing)}")
            self._opened[name] = df
        return self._opened[name]
