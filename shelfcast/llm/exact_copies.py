"""Exact deduplication using a persistent, incrementally updated index of distinct texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.extendible_hash import (
    BUCKET_SCHEMA,
    ENTRY_SCHEMA,
    KEY_BITS,
    Bucket,
    KeyRangeWriter,
    PageStore,
    merge_duplicate_entries,
)
from shelfcast.llm.leaders import keep_representatives
from shelfcast.llm.offsets import explode_range
from shelfcast.llm.texts import or_empty
from shelfcast.operators.joins import ROWS_PER_SALT, HotKeys, balanced_join
from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize, scratch_folder

# Per-task buffer for duplicated texts, so that even a very frequent text is shuffled once per task.
_MAX_BUFFER_BYTES = 8 << 20

# Approximate limit on existing buckets per partition, however small the incoming batch is.
_BUCKETS_PER_RANGE = 1 << 14

# Per-entry overhead, excluding the text.
_ENTRY_BYTES = 32

_ENTRY_ROWS = from_arrow_schema(ENTRY_SCHEMA)
_BUCKET_ROWS = from_arrow_schema(BUCKET_SCHEMA)


def hash_key(text: Column) -> Column:
    """Hash a text to its index key."""
    return shiftrightunsigned(xxhash64(text), 64 - KEY_BITS)


@dataclass(frozen=True)
class TextIndex:
    """An index of distinct texts with their row count and largest ``doc_id``, stored in a shared folder.

    Texts are compared byte for byte after ``normalize``, which by default only maps null to the empty
    string. An index must always be opened with the same ``normalize`` and ``key``. Buckets are split above
    ``bucket_bytes``, and ``owner_bytes`` is the target input size per task; neither affects results.
    """

    folder: SharedPath
    normalize: Callable[[Column], Column] = or_empty
    key: Callable[[Column], Column] = hash_key
    bucket_bytes: int = 2 << 20
    owner_bytes: int = 32 << 20

    def add(self, docs: DataFrame, batch_id: str) -> TextIndex:
        """Index a batch of documents. Idempotent: a ``batch_id`` that is already indexed is skipped.

        Only buckets that receive rows are rewritten. The new directory is committed with a single
        rename, so an interrupted run leaves the index unchanged.
        """
        versions = (self.folder / "directories").children()
        encoded_id = quote(batch_id, safe="")
        if any(version.name.partition("-")[2] == encoded_id for version in versions):
            return self
        rows = self._keyed(docs).selectExpr(
            "key", "text", "bigint(doc_id) AS keep_id", "1L AS n_rows"
        )
        n_bytes = (
            rows.agg(F.sum(octet_length("text").cast("long") + _ENTRY_BYTES)).first()[0]
            or 0
        )
        n_cores = min(
            docs.sparkSession.sparkContext.defaultParallelism,
            n_bytes // self.bucket_bytes,
        )
        n_partitions = max(
            -(-n_bytes // self.owner_bytes),
            n_cores,
            self.buckets().count() // _BUCKETS_PER_RANGE,
            1,
        )
        depth = (n_partitions - 1).bit_length()

        def get_partition_id(key: Column) -> Column:
            return shiftright(key, KEY_BITS - depth).cast("int")

        entries = rows.mapInArrow(_combine_local_duplicates, _ENTRY_ROWS).withColumn(
            "owner", get_partition_id(col("key"))
        )
        last_key = expr(f"first_key + shiftleft(1L, {KEY_BITS} - depth) - 1")
        partition_ids = explode(
            sequence(get_partition_id(col("first_key")), get_partition_id(last_key))
        )
        combined = entries.unionByName(
            self.buckets().withColumn("owner", partition_ids), allowMissingColumns=True
        )
        # Existing buckets have a null key, so they sort before the entries in each partition.
        partitioned = combined.repartitionById(
            1 << depth, "owner"
        ).sortWithinPartitions("key")
        upsert = partial(_upsert_key_range, self._pages_uri(), depth, self.bucket_bytes)
        with (
            self.folder / "directories" / f"{len(versions):06d}-{encoded_id}"
        ).staged() as staging_path:
            write_table(partitioned.mapInArrow(upsert, _BUCKET_ROWS), staging_path)
        return self

    def buckets(self) -> DataFrame:
        """Return the current directory: each bucket's ``first_key``, ``depth``, ``file`` and ``page``."""
        versions = (self.folder / "directories").children()
        return (
            read_table(versions[-1])
            if versions
            else create_literal_df(self.folder.spark, [], _BUCKET_ROWS)
        )

    def texts(self) -> DataFrame:
        """Return the deduplicated corpus: each distinct ``text`` with its ``keep_id`` and ``group_size``."""
        entries = self._entries(self.buckets(), all_texts=True)
        return entries.selectExpr(
            "keep_id", "n_rows AS group_size", "string(text) AS text"
        )

    def match(self, docs: DataFrame) -> DataFrame:
        """Return the duplicate group of each already indexed row, as described in ``find_exact_duplicates``.

        Only the buckets covering the documents' keys are read. Texts were compared byte for byte during
        indexing, so a key with a single text is sufficient as the join key. Texts are compared again
        only for keys with hash collisions.
        """
        keyed = self._keyed(docs).withColumn("text_sha256", sha2("text", 256))
        hashed = materialize(keyed.drop("text"))
        entries = materialize(self._entries(self._buckets_of(hashed), all_texts=False))
        key_counts = (
            entries.where(col("n_rows") > ROWS_PER_SALT)
            .groupBy("key")
            .agg(F.sum("n_rows").alias("n"))
        )
        hot_keys = HotKeys.counted(key_counts, ["key"], ceil(col("n") / ROWS_PER_SALT))

        def join_groups(df: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
            distinct = df.groupBy("doc_id", "text_sha256", *on).count()
            joined = hot_keys.join(
                distinct, groups.withColumnRenamed("text", "stored_text").hint("merge")
            )
            verified = joined.where("text = stored_text") if "text" in on else joined
            return verified.drop(*on, "stored_text")

        matches = join_groups(hashed, entries.where(isnull("text")), ["key"])
        if not (collisions := entries.where(isnotnull("text"))).isEmpty():
            candidates = balanced_join(
                keyed, materialize(collisions.select("key")), ["key"], "left_semi"
            )
            matches = matches.unionByName(
                join_groups(candidates, collisions, ["key", "text"])
            )
        matches = materialize(matches.withColumn("n_repeats", col("count") - 1))

        def select_output(df: DataFrame, kept_expr: str) -> DataFrame:
            group_columns = ["keep_id", "n_rows AS group_size"]
            return df.selectExpr(
                "doc_id", *group_columns, f"{kept_expr} AS kept", "text_sha256"
            )

        repeated_rows = explode_range(matches, "n_repeats", "repeat")
        return select_output(matches, "doc_id <=> keep_id").union(
            select_output(repeated_rows, "false")
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Look up documents by text without modifying the index. They need not have been indexed.

        Returns each row's ``doc_id`` with the ``keep_id`` and ``group_size`` of the indexed rows with
        identical text, or null and 0 if there is no match. Only the buckets covering the documents' keys
        are read. Edge cases are handled as in ``find_exact_duplicates``.
        """
        keyed = self._keyed(docs)
        keys = materialize(keyed.select("key"))
        entries = self._entries(self._buckets_of(keys), all_texts=True)
        candidates = entries.join(
            broadcast_if_small(materialize(keys.distinct())), "key", "left_semi"
        )
        # A collision chain never spans buckets, so each collected list is bounded by one bucket's size.
        chains = candidates.groupBy("key").agg(
            collect_list(struct(ENTRY_SCHEMA.names[1:])).alias("chain")
        )
        matching_entry = get(
            F.filter("chain", lambda entry: entry.text == col("text")), 0
        )
        joined = (
            HotKeys.of(keys, ["key"])
            .join(keyed, chains.hint("merge"), "left")
            .withColumn("same", matching_entry)
        )
        return joined.selectExpr(
            "doc_id", "same.keep_id", "zeroifnull(same.n_rows) AS group_size"
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            "doc_id", or_empty(self.normalize(col("text"))).cast("binary").alias("text")
        )
        return texts.withColumn("key", self.key(col("text")).cast("long"))

    def _buckets_of(self, keyed: DataFrame) -> DataFrame:
        """Return the buckets covering the given keys. Each task shuffles a key prefix only once."""
        buckets = self.buckets()
        suffix_bits = f"{KEY_BITS} - depth"
        # Safe to collect: there is at most one distinct depth per key bit.
        depths = lit(buckets.agg(collect_set("depth")).first()[0]).cast("array<int>")
        probes = keyed.select("key", explode(depths).alias("depth"))
        prefixes = probes.selectExpr(
            f"shiftleft(shiftright(key, {suffix_bits}), {suffix_bits}) AS first_key",
            "depth",
        )
        return materialize(
            buckets.join(prefixes.distinct(), prefixes.columns, "left_semi")
        )

    def _entries(self, buckets: DataFrame, all_texts: bool) -> DataFrame:
        n_tasks = buckets.count() * self.bucket_bytes // self.owner_bytes + 1
        by_file = buckets.repartition(n_tasks, "file").sortWithinPartitions(
            "file", "page"
        )
        return by_file.mapInArrow(
            partial(_read_entries, self._pages_uri(), all_texts), _ENTRY_ROWS
        )

    def _pages_uri(self) -> str:
        if not (layout_path := self.folder / "pages" / "_layout.json").exists():
            layout_path.write_json(
                {"key_bits": KEY_BITS, "columns": ENTRY_SCHEMA.names}
            )
        return (self.folder / "pages").uri


def find_exact_duplicates(
    docs: DataFrame, index: TextIndex | None = None, batch_id: str = "corpus"
) -> DataFrame:
    """Group documents with identical text, optionally adding them to an existing ``index`` as ``batch_id``.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size`` (the group's row count), a ``kept`` flag and ``text_sha256``.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort lowest.
    Duplicate rows are all counted, and exactly one of the rows tied for the largest id is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    index = index or TextIndex(scratch_folder(docs.sparkSession))
    return index.add(docs, batch_id).match(docs)


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = or_empty
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged.

    Texts are compared after ``normalize``. Rows with the same id and text are deduplicated to one.
    """
    matches = find_exact_duplicates(
        docs, TextIndex(scratch_folder(docs.sparkSession), normalize)
    )
    duplicates = matches.where("NOT kept")
    duplicate_keys = duplicates.selectExpr(
        "struct(doc_id, text_sha256) AS own", "doc_id <=> keep_id AS is_leader"
    )
    digest = sha2(or_empty(normalize(col("text"))), 256).alias("text_sha256")
    return keep_representatives(
        docs, struct("doc_id", digest), materialize(duplicate_keys.distinct())
    )


def _combine_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within a partition before the shuffle (map-side combine)."""
    buffered = ENTRY_SCHEMA.empty_table()
    for batch in batches:
        merged = merge_duplicate_entries(
            pa.concat_tables(
                [buffered, pa.table(batch).cast(ENTRY_SCHEMA)]
            ).combine_chunks()
        )
        n_rows = merged["n_rows"].to_numpy()
        sizes = pc.binary_length(merged["text"]).to_numpy() + _ENTRY_BYTES
        most_frequent = np.argsort(-n_rows)[: np.count_nonzero(n_rows > 1)]
        is_buffered = np.zeros(len(merged), bool)
        is_buffered[most_frequent] = (
            np.cumsum(sizes[most_frequent]) - sizes[most_frequent] < _MAX_BUFFER_BYTES
        )
        buffered = merged.filter(is_buffered)
        yield from merged.filter(~is_buffered).to_batches()
    yield from buffered.to_batches()


def _upsert_key_range(
    pages_uri: str, depth: int, bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Upsert one partition's entries into its existing buckets and yield the updated bucket list."""
    existing_buckets, batch = [], None
    for batch in batches:
        n_existing = batch["key"].null_count
        existing_buckets += [
            Bucket(**row)
            for row in batch[:n_existing].select(BUCKET_SCHEMA.names).to_pylist()
        ]
        if n_existing < len(batch):
            break
    if batch is None:
        return
    key_range = Bucket(batch["owner"][0].as_py() << KEY_BITS - depth, depth)
    with PageStore(pages_uri) as pages:
        writer = KeyRangeWriter(key_range, existing_buckets, pages, bucket_bytes)
        for entries in chain([batch[n_existing:]], batches):
            writer.insert(
                pa.table(entries.select(ENTRY_SCHEMA.names)).cast(ENTRY_SCHEMA)
            )
        buckets = list(map(asdict, writer.finish()))
    yield pa.RecordBatch.from_pylist(buckets, BUCKET_SCHEMA)


def _read_entries(
    pages_uri: str, all_texts: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the given buckets' entries. Unless ``all_texts`` is set, ``text`` is null except for colliding keys."""
    with PageStore(pages_uri) as pages:
        for bucket in (Bucket(**row) for batch in batches for row in batch.to_pylist()):
            entries = pages.read(bucket, ["key", "keep_id", "n_rows"])
            keys, texts = entries["key"].to_numpy(), pa.nulls(len(entries), pa.binary())
            needs_text = np.isin(keys, keys[1:][np.diff(keys) == 0]) | all_texts
            if needs_text.any():
                texts = pc.if_else(
                    needs_text, pages.read(bucket, ["text"])["text"], texts
                )
            yield from entries.add_column(1, "text", texts).to_batches()
