"""Tables clustered by key, so that point lookups read only a few files.

Rows are hash-partitioned by key into bucket directories, and each file is sorted by key. A lookup computes
its buckets and reads only those, without listing the whole table; Parquet statistics then skip the other
keys. Each batch is written as a segment with a bucket count based on its size. Compaction merges segments
to keep lookups cheap as batches accumulate.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.functions.keys import quoted
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.sizing import get_shuffle_partitions
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize

ROWS_PER_BUCKET = 4_000_000

# Small segments still get _MIN_BUCKETS buckets, provided they average at least _MIN_BUCKET_ROWS rows.
_MIN_BUCKETS, _MIN_BUCKET_ROWS = 32, 200

# Above this many keys, a lookup lists the table and prunes partitions instead of reading explicit bucket paths.
MAX_NAMED_KEYS = 4096

_BUCKET = "key_bucket"
_LAYOUT_FILE = "_layout.json"
_MERGED = "merged-"


@dataclass(frozen=True)
class Segment:
    """Rows written together. For a merged segment, ``replaced`` lists all segments compacted so far."""

    folder: SharedPath
    schema: StructType
    n_rows: int
    n_buckets: int
    replaced: Sequence[str]

    @classmethod
    def read(cls, folder: SharedPath) -> Segment:
        """Load a segment's metadata from ``folder``."""
        layout = (folder / _LAYOUT_FILE).read_json()
        return cls(folder, StructType.fromJson(layout.pop("schema")), **layout)

    def buckets(self, hashes: Collection[int]) -> list[SharedPath]:
        """Return the existing bucket directories for the given key hashes."""
        bucket_ids = {key_hash % self.n_buckets for key_hash in hashes}
        return [
            folder
            for bucket_id in bucket_ids
            if (folder := self.folder / f"{_BUCKET}={bucket_id}").exists()
        ]

    def rows_near(self, hashes_df: DataFrame) -> DataFrame:
        """Read the buckets that the ``hash`` column maps to. Only bucket IDs are collected to the driver."""
        bucket_ids = hashes_df.agg(
            collect_set(pmod("hash", lit(self.n_buckets)))
        ).first()[0]
        return read_table(self.folder).filter(
            f"{_BUCKET} IN ({', '.join(map(str, bucket_ids))})"
        )


@dataclass(frozen=True)
class ClusteredTable:
    """A table stored in ``folder`` and clustered by ``keys``. Keys need not be unique."""

    folder: SharedPath
    keys: Sequence[str]

    def add(
        self, df: DataFrame, batch_id: str, order: Sequence[str] = ()
    ) -> ClusteredTable:
        """Atomically append a batch, sorting each key's rows by ``order``.

        Idempotent: a ``batch_id`` that was already written is skipped. A heavily skewed key is split
        across several tasks, producing several files in its bucket.
        """
        segment_dir = self.folder / f"delivery-{quote(batch_id, safe='')}"
        existing_dirs = self.folder.children()
        if segment_dir.exists() or segment_dir.name in _compacted_segment_names(
            existing_dirs
        ):
            return self
        if existing_dirs and df.schema.simpleString() != self._schema().simpleString():
            raise ValueError(f"{batch_id} has other columns than {self.folder}")
        self._write(materialize(df), segment_dir, order)
        return self

    def compact(self, order: Sequence[str] = ()) -> ClusteredTable:
        """Merge small segments so that each remaining one has more rows than all smaller ones combined.

        This keeps both the segment count and write amplification logarithmic in the row count. The merged
        segment is committed with a single rename. Replaced segments stay on disk for in-flight readers;
        any that ``segments`` no longer returns can be expired.
        """
        by_size = sorted(self.segments(), key=lambda segment: segment.n_rows)
        running_totals = enumerate(accumulate(segment.n_rows for segment in by_size))
        n_to_merge = max(
            (i + 1 for i, total in running_totals if 2 * by_size[i].n_rows <= total),
            default=0,
        )
        if n_to_merge > 1:
            to_merge = by_size[:n_to_merge]
            replaced = sorted(
                _compacted_segment_names(self.folder.children())
                | {segment.folder.name for segment in to_merge}
            )
            merged_df = _union_segments(
                read_table(segment.folder) for segment in to_merge
            )
            self._write(
                merged_df,
                self.folder / f"{_MERGED}{len(replaced):09d}",
                order,
                replaced,
            )
        return self

    def segments(self) -> list[Segment]:
        """Return the active segments, excluding those replaced by compaction."""
        if not (segment_dirs := self.folder.children()):
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        replaced = _compacted_segment_names(segment_dirs)
        return [
            Segment.read(folder)
            for folder in segment_dirs
            if folder.name not in replaced
        ]

    def scan(self) -> DataFrame:
        """Read the full table."""
        return _union_segments(
            read_table(segment.folder) for segment in self.segments()
        )

    def one(self, *key: Any) -> DataFrame:
        """Look up the rows for a single key, reading one bucket per segment."""
        schema = self._schema()
        key_df = create_literal_df(
            self.folder.spark, [key], StructType([schema[name] for name in self.keys])
        )
        predicates = (col(quoted(name)) == value for name, value in zip(self.keys, key))
        return self._buckets_of(key_df).filter(reduce(Column.__and__, predicates))

    def many(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table against the keys in ``lookup_df``. Keys containing a null never match."""
        keys_df = materialize(lookup_df.select(*map(quoted, self.keys)).distinct())
        candidates_df = self._buckets_of(keys_df)
        return balanced_join(candidates_df, keys_df, self.keys, "left_semi").select(
            *map(quoted, candidates_df.columns)
        )

    def _write(
        self,
        df: DataFrame,
        folder: SharedPath,
        order: Sequence[str],
        replaced: Sequence[str] = (),
    ) -> None:
        n_rows = df.count()
        n_required_buckets = math.ceil(n_rows / ROWS_PER_BUCKET)
        n_buckets = max(
            n_required_buckets, min(_MIN_BUCKETS, n_rows // _MIN_BUCKET_ROWS), 1
        )
        bucketed_df = df.withColumn(
            _BUCKET, pmod(self._hash(df.schema), lit(n_buckets))
        )
        sort_cols = [_BUCKET, *map(quoted, [*self.keys, *order])]
        n_partitions = max(n_required_buckets, get_shuffle_partitions(df))
        partitioned_df = bucketed_df.repartitionByRange(
            n_partitions, *sort_cols, spark_partition_id()
        )
        layout = {"n_rows": n_rows, "n_buckets": n_buckets, "replaced": replaced}
        with folder.staged() as staging_dir:
            write_table(
                partitioned_df.sortWithinPartitions(sort_cols), staging_dir, [_BUCKET]
            )
            (staging_dir / _LAYOUT_FILE).write_json(
                layout | {"schema": df.schema.jsonValue()}
            )

    def _buckets_of(self, keys: DataFrame) -> DataFrame:
        segments = self.segments()
        spark = self.folder.spark
        schema = segments[0].schema
        hashes_df = keys.select(self._hash(schema).alias("hash"))
        hashes = [key_hash for (key_hash,) in hashes_df.take(MAX_NAMED_KEYS + 1)]
        if len(hashes) > MAX_NAMED_KEYS:
            return _union_segments(segment.rows_near(hashes_df) for segment in segments)
        bucket_paths = [
            str(folder) for segment in segments for folder in segment.buckets(hashes)
        ]
        return (
            spark.read.schema(schema).parquet(*bucket_paths)
            if bucket_paths
            else create_literal_df(spark, [], schema)
        )

    def _hash(self, schema: StructType) -> Column:
        """Hash the key columns, first casting them to the stored types because the hash is type-sensitive."""
        return xxhash64(
            *(col(quoted(name)).try_cast(schema[name].dataType) for name in self.keys)
        )

    def _schema(self) -> StructType:
        return self.segments()[0].schema


def _compacted_segment_names(segment_dirs: Sequence[SharedPath]) -> set[str]:
    """Return the names of all segments compacted so far, as recorded by the latest merged segment."""
    merged_dirs = [folder for folder in segment_dirs if folder.name.startswith(_MERGED)]
    return set(Segment.read(merged_dirs[-1]).replaced) if merged_dirs else set()


def _union_segments(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs).drop(_BUCKET)
