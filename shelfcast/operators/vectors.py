"""Sparse feature vectors with one-hot encoding for categorical attributes of any cardinality.

Category levels are stored in DataFrames, indexed with a distributed sort and joined to the input, so they
are never collected to the driver. A vector's cost depends only on its number of nonzero entries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    from_json,
    lit,
    posexplode,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from shelfcast.functions.keys import quoted
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.numbering import with_row_number
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class SparseEncoder:
    """Encodes rows as vectors of length ``size``: the numeric columns ``numbers``, then one-hot attributes.

    ``levels`` maps each attribute to a lookup table of ``level`` and ``position``. Levels are cast to strings
    and sorted by code point. The first is dropped and encodes as all zeros, as do nulls and unseen values.
    """

    numbers: list[str]
    prefixes: dict[str, str]
    size: int
    levels: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        prefixes: Mapping[str, str],
    ) -> SparseEncoder:
        """Index the levels of each attribute in ``prefixes`` in a single pass over the training set."""
        values = array(*map(_level_as_string, prefixes)).cast("array<string>")
        distinct_df = materialize(
            train_df.select(posexplode(values).alias("no", "level")).dropna().distinct()
        )
        level_stats = {
            i: stats
            for i, *stats in distinct_df.groupBy("no")
            .agg(F.min("level"), count("*"))
            .collect()
        }
        size, levels = len(numeric_cols), {}
        for i, attribute in enumerate(prefixes):
            reference_level, n_levels = level_stats.get(i, ("", 1))
            levels_df = distinct_df.filter(
                (col("no") == i) & (col("level") > reference_level)
            ).select("level")
            indexed_df = with_row_number(levels_df, ["level"], "position", start=size)
            levels[attribute] = materialize(
                indexed_df.selectExpr("level", "int(position) AS position")
            )
            size += n_levels - 1
        return cls(list(numeric_cols), dict(prefixes), size, levels)

    @classmethod
    def load(cls, path: SharedPath) -> SparseEncoder:
        """Load an encoder written by ``save``."""
        metadata = (path / "layout.json").read_json()
        level_dfs = (
            read_table(path / f"levels_{i}") for i in range(len(metadata["prefixes"]))
        )
        return cls(**metadata, levels=dict(zip(metadata["prefixes"], level_dfs)))

    def save(self, path: SharedPath) -> None:
        """Write ``layout.json`` and one table of levels per attribute."""
        metadata = dict(vars(self))
        for i, levels_df in enumerate(metadata.pop("levels").values()):
            write_table(levels_df, path / f"levels_{i}")
        (path / "layout.json").write_json(metadata)

    def encode(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature vector as ``output_col``. Null numeric values become 0, and no rows are dropped."""
        entries = [(lit(i), col(quoted(name))) for i, name in enumerate(self.numbers)]
        joined_df = df
        for i, (attribute, levels_df) in enumerate(self.levels.items()):
            join_key = {"_level": _level_as_string(attribute)}
            lookup_df = levels_df.toDF("_level", f"_position_{i}")
            probe_df = df.withColumns(join_key)
            joined_df = balanced_join(
                joined_df.withColumns(join_key), lookup_df, ["_level"], "left", probe_df
            )
            entries.append((col(f"_position_{i}"), lit(1)))
        passthrough_cols = (
            quoted(column) for column in df.columns if column != output_col
        )
        return joined_df.select(
            *passthrough_cols, make_sparse_vector(self.size, entries).alias(output_col)
        )

    def feature_names(self, spark: SparkSession) -> DataFrame:
        """Return the ``feature`` name at each ``position``: a numeric column name or a prefixed level."""
        one_hot_dfs = [
            self.levels[attribute].select("position", concat(lit(prefix), "level"))
            for attribute, prefix in self.prefixes.items()
        ]
        numeric_df = create_literal_df(
            spark, enumerate(self.numbers), "position int, feature string"
        )
        return reduce(DataFrame.union, one_hot_dfs, numeric_df)


def make_sparse_vector(size: int, entries: Sequence[tuple[Column, Column]]) -> Column:
    """Build a Spark ML sparse vector from (index, value) pairs in index order, omitting zeros and nulls.

    Spark cannot cast to ``VectorUDT``, but ``from_json`` can build one from its underlying struct in the JVM.
    """
    structs = (
        struct(idx.alias("place"), value.cast("double").alias("value"))
        for idx, value in entries
    )
    nonzero = F.filter(
        array(*structs), lambda entry: entry.place.isNotNull() & (entry.value != 0)
    )
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": nonzero["place"],
        "values": nonzero["value"],
    }
    vector_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return from_json(
        to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]


def vector_entries(vector: Column | str) -> Column:
    """Return the entries of a sparse vector as an array of (``position``, ``value``) structs."""
    vector_struct = unwrap_udt(vector)
    return arrays_zip(
        vector_struct["indices"].alias("position"),
        vector_struct["values"].alias("value"),
    )


def _level_as_string(attribute: str) -> Column:
    return col(quoted(attribute)).cast("string")
