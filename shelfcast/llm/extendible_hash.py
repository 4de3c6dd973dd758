"""One partition of an extendible hash index of texts (Fagin et al., 1979), kept in shared storage.

Keys are ``KEY_BITS``-bit hashes. Each partition owns the keys prefixed by its id, and has a directory
that maps the following bits to a bucket. A bucket is one immutable Parquet row group. Updates are
copy-on-write: a task writes the buckets it modifies to a new file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

KEY_BITS = 62

ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "n_rows": pa.int64(),
    }
)
BUCKET_SCHEMA = pa.schema(
    {
        "first_key": pa.int64(),
        "depth": pa.int32(),
        "file": pa.string(),
        "page": pa.int32(),
    }
)

# Limit on directory doublings per partition. Beyond it, an oversized bucket grows instead of splitting.
_MAX_DOUBLINGS = 20


@dataclass(frozen=True)
class Bucket:
    """The range of keys sharing a ``depth``-bit prefix with ``first_key``, and the location of its entries."""

    first_key: int
    depth: int
    file: str | None = None
    page: int | None = None

    @property
    def end_key(self) -> int:
        """The exclusive upper bound of the bucket's key range."""
        return self.first_key + (1 << KEY_BITS - self.depth)

    def halves(self) -> tuple[Bucket, Bucket]:
        """Return the two buckets produced by splitting on the next key bit."""
        lower = Bucket(self.first_key, self.depth + 1)
        return lower, Bucket(lower.end_key, lower.depth)

    def own(self, entries: pa.Table) -> pa.Table:
        """Return the entries in this bucket's key range. ``entries`` must be sorted by key."""
        start, stop = np.searchsorted(
            entries["key"].to_numpy(), [self.first_key, self.end_key]
        )
        return entries[start:stop]


def merge_duplicate_entries(entries: pa.Table) -> pa.Table:
    """Return one entry per distinct text, sorted by key, with the largest ``keep_id`` and summed ``n_rows``.

    Entries with the same key form a collision chain. Each is compared byte for byte with the chain's
    head, and mismatches carry over to the next pass, so a hash collision never merges different texts.
    """
    keys = entries["key"].to_numpy()
    group_ids = np.arange(len(keys))
    pending = np.argsort(keys, kind="stable")
    while len(pending):
        is_head = np.diff(keys[pending], prepend=-1) != 0
        candidates = pending[~is_head]
        heads = pending[is_head][np.cumsum(is_head) - 1][~is_head]
        is_equal = pc.equal(
            entries["text"].take(candidates), entries["text"].take(heads)
        ).to_numpy()
        group_ids[candidates[is_equal]] = heads[is_equal]
        pending = candidates[~is_equal]
    with_group_ids = entries.drop_columns("text").append_column(
        "home", pa.array(group_ids)
    )
    groups = with_group_ids.group_by(["key", "home"], use_threads=False)
    stats = groups.aggregate([("keep_id", "max"), ("n_rows", "sum")]).sort_by("key")
    columns = [
        stats["key"],
        entries["text"].take(stats["home"]),
        stats["keep_id_max"],
        stats["n_rows_sum"],
    ]
    return pa.table(columns, ENTRY_SCHEMA)


class PageStore(ExitStack):
    """Reads buckets from Parquet files in a shared folder and writes new buckets to its own file.

    Each task attempt writes to a unique file name, so failed or retried attempts are safe.
    """

    def __init__(self, folder_uri: str) -> None:
        super().__init__()
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._name = f"{uuid.uuid4().hex}.parquet"
        self._n_written = 0
        self._reading = self.enter_context(ExitStack())
        self._opened = (None, None)

    def read(
        self, bucket: Bucket, columns: Sequence[str] = tuple(ENTRY_SCHEMA.names)
    ) -> pa.Table:
        """Read a bucket's entries, sorted by key."""
        if bucket.file is None:
            return ENTRY_SCHEMA.empty_table().select(columns)
        if self._opened[0] != bucket.file:
            self._reading.close()
            source = self._reading.enter_context(
                self._files.open_input_file(f"{self._folder}/{bucket.file}")
            )
            self._opened = bucket.file, pq.ParquetFile(source)
        return self._opened[1].read_row_group(
            bucket.page, list(columns), use_threads=False
        )

    def write(self, bucket: Bucket, entries: pa.Table) -> Bucket:
        """Write a bucket's entries and return the bucket with its new ``file`` and ``page``."""
        if not len(entries):
            return replace(bucket, file=None, page=None)
        self._writer.write_table(entries, row_group_size=len(entries))
        self._n_written += 1
        return replace(bucket, file=self._name, page=self._n_written - 1)

    @cached_property
    def _writer(self) -> pq.ParquetWriter:
        options = {
            "compression": "zstd",
            "use_dictionary": False,
            "write_statistics": False,
        }
        path = f"{self._folder}/{self._name}"
        return self.enter_context(
            pq.ParquetWriter(path, ENTRY_SCHEMA, self._files, **options)
        )


class KeyRangeWriter:
    """Upserts key-sorted entries into the buckets of one key range.

    A bucket is flushed as soon as the input moves past its key range, so few are in memory at a time.
    """

    def __init__(
        self,
        key_range: Bucket,
        existing_buckets: Iterable[Bucket],
        pages: PageStore,
        bucket_bytes: int,
    ) -> None:
        self._range = key_range
        self._pages = pages
        self._bucket_bytes = bucket_bytes
        self._depth = key_range.depth
        self.directory = [key_range]
        self._open: dict[Bucket, pa.Table] = {}
        for bucket in existing_buckets:
            if bucket.depth < key_range.depth:
                self._open[key_range] = key_range.own(pages.read(bucket))
            else:
                self._point_to(bucket)

    def insert(self, entries: pa.Table) -> None:
        """Upsert entries. Keys must be non-decreasing, both within and across calls."""
        while len(entries):
            key = entries["key"][0].as_py()
            self._write_below(key)
            bucket = self.directory[self._slot(key)]
            existing = (
                self._open.pop(bucket)
                if bucket in self._open
                else self._pages.read(bucket)
            )
            incoming = bucket.own(entries)
            self._settle(
                bucket,
                merge_duplicate_entries(
                    pa.concat_tables([existing, incoming]).combine_chunks()
                ),
            )
            entries = entries[len(incoming) :]

    def finish(self) -> Iterator[Bucket]:
        """Flush the remaining buffered buckets and return all non-empty buckets in the range."""
        self._write_below(self._range.end_key)
        return (bucket for bucket in dict.fromkeys(self.directory) if bucket.file)

    def _settle(self, bucket: Bucket, entries: pa.Table) -> None:
        """Buffer a bucket, splitting it recursively while oversized. A collision chain is never split."""
        needs_split = (
            entries.nbytes > self._bucket_bytes
            and entries["key"][0] != entries["key"][-1]
        )
        if needs_split and bucket.depth < self._range.depth + _MAX_DOUBLINGS:
            for half in bucket.halves():
                self._point_to(half)
                self._settle(half, half.own(entries))
        else:
            self._open[bucket] = entries

    def _point_to(self, bucket: Bucket) -> None:
        while self._depth < bucket.depth:
            self.directory = [target for target in self.directory for _ in range(2)]
            self._depth += 1
        start = self._slot(bucket.first_key)
        stop = self._slot(bucket.end_key)
        self.directory[start:stop] = [bucket] * (stop - start)

    def _slot(self, key: int) -> int:
        return key - self._range.first_key >> KEY_BITS - self._depth

    def _write_below(self, key: int) -> None:
        for bucket in [bucket for bucket in self._open if bucket.end_key <= key]:
            self._point_to(self._pages.write(bucket, self._open.pop(bucket)))
