"""Joins that handle skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from shelfcast.functions.keys import SHOP_ITEM_KEYS, quoted
from shelfcast.operators.sizing import is_small, estimate_size_bytes
from shelfcast.sources.literals import create_literal_df

# Limits on the number of hot keys to salt and the number of salts per key. Any key beyond the limit
# holds under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS, MAX_SALTS = 1000, 4096

# Inputs below this size are not salted, as even a single task can process them quickly.
MIN_SALTED_BYTES = 1 << 20

# Approximate number of rows per salt for a hot key.
ROWS_PER_SALT = 500

_MIN_PROBE_HITS = 3


@dataclass(frozen=True)
class HotKeys:
    """The most frequent join keys and their salt counts, computed once and reusable across joins."""

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling ``rows``. Each key gets salts in proportion to its sample count."""
        keys = list(keys)
        if rows.isStreaming or estimate_size_bytes(rows) < MIN_SALTED_BYTES:
            return cls(keys, None)
        sample_counts = (
            rows.select(keys).sample(1 / ROWS_PER_SALT, seed=0).groupBy(keys).count()
        )
        return cls.counted(
            sample_counts.filter(col("count") >= _MIN_PROBE_HITS), keys, col("count")
        )

    @classmethod
    def counted(
        cls, counts: DataFrame, keys: Sequence[str], n_salts: Column
    ) -> HotKeys:
        """Select hot keys from a table with one row per key, where ``n_salts`` gives each key's salt count."""
        salt_counts = counts.select(
            *keys, least(n_salts, lit(MAX_SALTS)).cast("int").alias("_n_salts")
        )
        top_keys = (
            salt_counts.filter("_n_salts > 1")
            .orderBy(desc("_n_salts"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        salts = (
            create_literal_df(counts.sparkSession, top_keys, salt_counts.schema)
            if top_keys
            else None
        )
        return cls(list(keys), salts)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``table`` with salting. The join type must not keep unmatched rows of ``table``.

        Rows with a hot key, including null, are distributed across its salts, and the table's rows for
        that key are replicated once per salt. This affects only the partitioning, never the result.
        """
        if self.salts is None:
            return rows.join(table, self.keys, how)
        hot_keys = broadcast(
            self.salts.withColumnsRenamed({key: f"_hot_{key}" for key in self.keys})
        )
        is_hot = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        n_salts = coalesce("_n_salts", lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return df.join(hot_keys, is_hot, "left").select(
                *map(quoted, df.columns), salt.alias("_salt")
            )

        # Hashing the partition id spreads exact duplicates and, unlike a random salt, is stable across task retries.
        row_salt = pmod(
            xxhash64(spark_partition_id(), *map(quoted, rows.columns)), n_salts
        )
        all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
        joined = with_salt(rows, row_salt).join(
            with_salt(table, all_salts), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, handling skew: broadcast the table if it is small, otherwise salt hot keys.

    Pass ``probe`` to detect hot keys in a DataFrame that has the same keys but is cheaper to compute than ``rows``.
    """
    if is_small(table):
        return rows.join(broadcast(table), list(keys), how)
    return HotKeys.of(rows if probe is None else probe, keys).join(rows, table, how)


def look_up(requests: DataFrame, *tables: DataFrame, how: str = "left") -> DataFrame:
    """Join requests to each table on whichever shop-item key columns it has, handling skewed keys."""
    joined = requests
    for table in tables:
        keys = [key for key in SHOP_ITEM_KEYS if key in table.columns]
        if is_small(table):
            joined = joined.join(broadcast(table), keys, how)
        else:
            joined = HotKeys.of(requests, keys).join(joined, table, how)
    return joined


def covering_range_filter(
    requests: DataFrame, key: str, max_ranges: int = 32
) -> Column:
    """Build a predicate of a few ranges covering every requested value of an integer key, and possibly others.

    Unlike a join, it is pushed down to the scan, which enables data skipping on a table sorted by that key.
    """
    key_col = col(key)
    min_key, max_key = requests.agg(F.min(key_col), F.max(key_col)).first()
    span = 0 if min_key is None else max_key - min_key
    bucket = shiftright(key_col, (span // max_ranges).bit_length())
    bounds = (
        requests.filter(key_col.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return reduce(
        Column.__or__,
        (key_col.between(lower, upper) for _, lower, upper in bounds),
        lit(False),
    )


def filter_by_keys(
    stored: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large stored table to the keys in ``requests``.

    A small key set is broadcast, so the stored table is scanned but not shuffled.
    """
    requested_keys = requests.select(*keys).distinct()
    return stored.join(
        broadcast(requested_keys) if is_small(requests) else requested_keys,
        list(keys),
        "left_semi",
    )


def lookup_join(
    requests: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join rows with distinct keys to a much larger stored table.

    A left join cannot broadcast its left side, so the stored table is first filtered to the requested keys.
    """
    return requests.join(filter_by_keys(stored, requests, keys), list(keys), "left")
