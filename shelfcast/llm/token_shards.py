"""Write and read binary shards of token ids, stored in training order for sequential reads.

Documents are tokenized, concatenated and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a global slot, and each range of slots is written as one file of
fixed-stride records. Resuming from any slot takes only a division and a seek.

The output directory contains ``manifest.json``, ``shard-<number>.bin`` files and the ``index`` table.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from shelfcast.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    ranges,
)
from shelfcast.llm.offsets import (
    assign_bucket,
    compute_bucket_offsets,
    exclusive_running_sum,
    with_duplicate_salt,
)
from shelfcast.llm.permutations import feistel_permute
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.operators.sizing import (
    broadcast_if_small,
    get_shuffle_partitions,
    repartition_if_small,
)
from shelfcast.session import configured
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize, short_lived_scratch

_MANIFEST, _INDEX = "manifest.json", "index"

# Token ids dominate disk usage, so compress them with zstd and clean up shuffle files early.
_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Approximate amount of input text per task when computing token offsets.
_TEXT_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class ShardingConfig:
    """Output layout, and the ``key`` that seeds the training order.

    Shards are written in ``waves`` passes, so only about ``1 / waves`` of the tokens are shuffled
    at a time. The number of waves does not affect the output files.
    """

    sequence_length: int = 2048
    shard_sequences: int = 4096
    key: str = "epoch-0"
    waves: int = 3

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.shard_sequences, self.waves) < 1:
            raise ValueError("sequences, shards and waves need a size of at least 1")


@dataclass(frozen=True)
class ShardManifest:
    """Metadata a reader needs to locate any slot."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def n_sequences(self) -> int:
        """Total number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """Number of shard files. All but the last contain ``shard_sequences`` records."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    settings: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Atomically write ``docs`` (``doc_id``, ``text``) to a new directory and return the shard index.

    Every row, including duplicates, is a document terminated by the end-of-text id. A null or empty
    text encodes to just that id, which also pads the one partial sequence. Long texts span multiple
    sequences, and empty input produces no shards. The output is deterministic for the given rows
    and settings, regardless of row order, partitioning or other columns.
    """
    spark = docs.sparkSession
    target = SharedPath(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already and is not replaced")
    with configured(spark, _LOW_DISK_CONF), short_lived_scratch(
        spark
    ), target.staged() as staging_dir:
        tokenized = materialize(_tokenize_into_buckets(docs, tokenizer, settings.key))
        n_tokens = tokenized.agg(F.sum("size")).first()[0] or 0
        layout = settings.sequence_length, settings.shard_sequences
        manifest = ShardManifest(
            n_tokens, *layout, tokenizer.dtype.str, tokenizer.end_of_text, settings.key
        )
        (staging_dir / _MANIFEST).write_json(asdict(manifest))
        with_offsets = tokenized.join(
            broadcast_if_small(materialize(compute_bucket_offsets(tokenized))), "lane"
        )
        with_offsets = with_offsets.selectExpr(
            "doc_id", "lane_start + offset AS start", "tokens"
        )
        shards_per_wave = math.ceil(manifest.n_shards / settings.waves) or 1
        for first_shard in range(0, manifest.n_shards or 1, shards_per_wave):
            _write_wave(
                with_offsets,
                range(first_shard, first_shard + shards_per_wave),
                manifest,
                staging_dir,
            )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard index, which has one row per ``slot`` with its ``shard`` and ``byte_offset``.

    Each row also has the ``sequence`` number before permutation, ``n_tokens`` excluding padding,
    the record's ``crc32``, and the ``doc_ids`` it contains with their token offsets in ``doc_starts``.
    """
    return spark.read.parquet(str(SharedPath(spark, folder) / _INDEX))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. No Spark session is required."""
    if first_slot < 0:
        raise ValueError("slots start at 0")
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{_MANIFEST}") as file:
        manifest = ShardManifest(**json.loads(file.read()))
    remaining_slots = range(first_slot, manifest.n_sequences)
    for shard, slots in groupby(
        remaining_slots, lambda slot: slot // manifest.shard_sequences
    ):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            for slot in slots:
                record = file.read_at(
                    manifest.stride, slot % manifest.shard_sequences * manifest.stride
                )
                yield np.frombuffer(record, manifest.dtype)


def _tokenize_into_buckets(
    docs: DataFrame, tokenizer: Tokenizer, key: str
) -> DataFrame:
    """Return each document's ``tokens``, token count (``size``), bucket (``lane``) and ``offset`` in the bucket."""
    tokens = tokenizer.encode(docs.sparkSession, "text").alias("tokens")
    digest = xxhash64(lit(key), "doc_id", "text", "repeat").alias("digest")
    salted = with_duplicate_salt(docs.select("doc_id", "text"), "doc_id")
    encoded = repartition_if_small(salted).select("doc_id", tokens, digest)
    n_rows, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    n_partitions = max(
        get_shuffle_partitions(docs), (n_bytes or 0) // _TEXT_BYTES_PER_TASK
    )
    bucketed = encoded.withColumn(
        "lane", assign_bucket(col("digest"), n_rows)
    ).repartition(n_partitions, "lane")
    # Some duplicates still share a digest. Numbering them spreads them across the bucket's sequences.
    numbered = bucketed.withColumn(
        "copy", exclusive_running_sum(lit(1), ["lane", "digest"], ["digest"])
    )
    size = (octet_length("tokens") / tokenizer.dtype.itemsize).cast("long")
    offset = exclusive_running_sum(size, ["lane"], [xxhash64("digest", "copy")])
    return numbered.select(
        "lane", "doc_id", size.alias("size"), offset.alias("offset"), "tokens"
    )


def _write_wave(
    docs: DataFrame, shards: range, manifest: ShardManifest, folder: SharedPath
) -> None:
    """Write a contiguous range of shards, one per task, and append their entries to the index."""
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    numeric_fields = dict.fromkeys(
        ["slot", "shard", "byte_offset", "sequence", "n_tokens", "crc32"], pa.int64()
    )
    index_schema = pa.schema(
        numeric_fields
        | {"doc_ids": pa.list_(id_type), "doc_starts": pa.list_(pa.int32())}
    )
    position_fields = dict.fromkeys(["shard", "slot", "sequence", "place"], pa.int64())
    piece_schema = pa.schema(
        position_fields | {"doc_id": id_type, "tokens": pa.binary()}
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pieces(batch, shards, manifest).cast(piece_schema) for batch in batches
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            entries = _write_shard(shard_rows, shard, manifest, *uris)
            yield pa.record_batch(list(map(list, zip(*entries))), index_schema)

    pieces = docs.mapInArrow(split_documents, from_arrow_schema(piece_schema))
    partitioned = pieces.repartitionById(
        len(shards), (col("shard") - shards.start).cast("int")
    )
    with (folder / "attempts").workspace() as attempts:
        uris = attempts.uri, folder.uri
        index = partitioned.sortWithinPartitions("slot", "place").mapInArrow(
            write_partition, from_arrow_schema(index_schema)
        )
        index.write.mode("append").parquet(str(folder / _INDEX))


def _pieces(
    docs: pa.RecordBatch, shards: range, manifest: ShardManifest
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and return the pieces that belong to ``shards``."""
    seq_len = manifest.sequence_length
    itemsize = np.dtype(manifest.dtype).itemsize
    data, offsets = flatten_to_bytes(docs["tokens"])
    starts = docs["start"].to_numpy()
    ends = starts + np.diff(offsets) // itemsize
    n_pieces = (ends - 1) // seq_len - starts // seq_len + 1
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    sequences = ranges(starts // seq_len, n_pieces)
    piece_starts = np.maximum(sequences * seq_len, starts[doc_indices])
    sizes = np.minimum((sequences + 1) * seq_len, ends[doc_indices]) - piece_starts
    slots = feistel_permute(sequences, manifest.n_sequences, manifest.key)
    shard = slots // manifest.shard_sequences
    pieces = {
        "shard": shard,
        "slot": slots,
        "sequence": sequences,
        "place": piece_starts % seq_len,
        "doc_id": docs["doc_id"].take(doc_indices),
        "tokens": binary_array(data, sizes_to_offsets(sizes * itemsize)),
    }
    return pa.record_batch(pieces).filter(
        (shards.start <= shard) & (shard < shards.stop)
    )


def _write_shard(
    pieces: Iterator[tuple],
    shard: int,
    manifest: ShardManifest,
    attempts: str,
    folder: str,
) -> list[tuple]:
    """Stream sorted pieces into one shard file and return its index entries.

    The write is idempotent, so a task can safely run twice: every attempt writes the same bytes to
    a temporary file and commits it with a rename.
    """
    (fs, root), (_, temp_dir) = _resolve_filesystem(folder), _resolve_filesystem(
        attempts
    )
    fs.create_dir(temp_dir)
    temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
    entries = []
    pad_token = np.array(manifest.end_of_text, manifest.dtype).tobytes()
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for (slot, sequence), slot_pieces in groupby(pieces, itemgetter(1, 2)):
            *_, doc_starts, doc_ids, tokens = zip(*slot_pieces)
            n_tokens = sum(map(len, tokens)) // len(pad_token)
            record = b"".join(tokens) + pad_token * (
                manifest.sequence_length - n_tokens
            )
            metadata = sequence, n_tokens, zlib.crc32(record), doc_ids, doc_starts
            entries.append((slot, shard, file.tell(), *metadata))
            file.write(record)
    fs.move(temp_path, _shard_path(root, shard))
    return entries


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.bin"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
