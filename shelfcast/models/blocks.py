"""Cached blocks of training examples, and map-reduce passes over them.

Blocks are built with a DataFrame shuffle and then cached as an RDD. Training makes hundreds of short
passes, and planning each as a separate query would take longer than running it.
"""

from __future__ import annotations

import io
import math
import pickle
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import groupby
from types import FunctionType
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.numbers import hash_uniform

T = TypeVar("T")
ExtraColumns = dict[str, np.ndarray]

# The block count is a multiple of this once there are enough rows to fill that many blocks.
_TARGET_BLOCK_COUNT = 8
# Assign multiple blocks per task to keep the number of tasks in a pass from far exceeding _MANY_TASKS.
_MANY_TASKS, _MAX_BLOCKS_PER_TASK = 8192, 32
# Maximum number of partial results combined by one task.
_FAN_IN = 16
# Above this block count, results are tree-reduced to one or two partial results before being collected.
_MAX_COLLECTED = 8
# Smaller block counts also use tree reduction once the driver has collected this many bytes across passes.
_MAX_UNCOMBINED_BYTES = 32 << 20


@dataclass(frozen=True)
class Block:
    """A batch of examples: a matrix with one row per feature, the labels and any extra named columns.

    Binned features are also grouped into ``bundles``, which are used to compute their histograms.
    """

    number: int
    features: np.ndarray | list[np.ndarray]
    labels: np.ndarray
    extras: ExtraColumns
    bundles: Sequence[tuple] = ()


def choose_block_count(n_rows: int, min_block_rows: int, max_block_rows: int) -> int:
    """Return a block count that gives roughly ``min_block_rows`` to ``max_block_rows`` rows per block.

    The count depends only on the data, so the trained model is independent of cluster size.
    """
    if n_rows < _TARGET_BLOCK_COUNT * min_block_rows:
        return max(n_rows // min_block_rows, 1)
    return _TARGET_BLOCK_COUNT * math.ceil(
        n_rows / (_TARGET_BLOCK_COUNT * max_block_rows)
    )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one column per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a matrix and the inverse indices that map each column to one of them."""
    rows = np.ascontiguousarray(matrix.T)
    as_bytes = rows.view(f"V{len(matrix) * matrix.itemsize}").ravel()
    _, first_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return matrix.take(first_indices, axis=1), inverse


def add_each(first: list, second: list) -> list:
    """Add two lists of partial sums element-wise."""
    return [left + right for left, right in zip(first, second, strict=True)]


@dataclass
class _Collected:
    """Tracks the bytes collected to the driver from a set of blocks and all blocks derived from them."""

    n_bytes: int = 0


class Blocks:
    """Blocks cached on the executors. Use as a context manager to unpersist them on exit.

    A hash of each example's key determines its block and its position within it. Blocks are therefore
    balanced regardless of skew, and are recomputed deterministically after executor loss. Passes never
    mutate a block, so the lineage does not grow during training.
    """

    def __init__(
        self,
        pickled: RDD[bytes],
        count: int,
        per_task: int,
        per_result: int,
        collected: _Collected,
    ) -> None:
        self._pickled = pickled.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.count = count
        self.per_task = per_task
        self._per_result = per_result
        self._collected = collected

    @classmethod
    def pack(
        cls,
        examples: DataFrame,
        keys: Sequence[str],
        count: int,
        any_order: bool = False,
        **columns: Column,
    ) -> Blocks:
        """Shuffle examples into ``count`` blocks of ``features``, ``labels`` and any extra columns.

        Task startup is a significant part of each pass, so there is about one task per core. If ``any_order``
        is set, each task combines the results of all its blocks. Otherwise the reduction order depends only
        on ``count``, so floating-point rounding is independent of cluster size.
        """
        cores = examples.sparkSession.sparkContext.defaultParallelism
        per_result = (
            _blocks_per_core(count, cores) if any_order else _blocks_per_task(count)
        )
        per_task = per_result * max(_blocks_per_core(count, cores) // per_result, 1)
        with_block_id = examples.select(
            hash_uniform(keys, "block").alias("draw"),
            *(column.alias(name) for name, column in columns.items()),
        ).withColumn("number", (col("draw") * count).cast("int"))
        with_task_id = with_block_id.withColumn(
            "task", (col("number") / per_task).cast("int")
        )
        partitioned = with_task_id.repartitionById(math.ceil(count / per_task), "task")
        # Each task sorts its rows by the grouping keys, which is faster with the more selective key first.
        packed = partitioned.groupBy("number", "task").applyInArrow(
            _pack, "payload binary"
        )
        return cls(
            packed.rdd.map(lambda row: bytes(row.payload)),
            count,
            per_task,
            per_result,
            _Collected(),
        )

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pickled.unpersist()

    def map(self, transform: Callable[[Block], Block]) -> Blocks:
        """Eagerly transform every block and cache the results as new blocks."""
        transformed = self._converted(transform)
        transformed._pickled.count()
        return transformed

    def save_extras(
        self, compute: Callable[[Block], ExtraColumns], folder_uri: str
    ) -> None:
        """Compute extra columns for every block and write only those columns to a new shared folder."""
        pickled_save_fn = _PassPickler.dumps(partial(_save_extras, compute, folder_uri))
        self._pickled.foreach(
            lambda payload: pickle.loads(pickled_save_fn)(pickle.loads(payload))
        )

    def with_extras(self, folder_uri: str) -> Blocks:
        """Return new blocks that include the extra columns saved in ``folder_uri``.

        A lost block is recomputed from its saved file and its parent block, so repeatedly replacing
        the columns does not grow the lineage.
        """
        return self._converted(partial(_load_extras, folder_uri))

    def reduce(
        self, map_fn: Callable[[Block], T], combine_fn: Callable[[T, T], T]
    ) -> T | None:
        """Apply ``map_fn`` to every block and combine the results. Return ``None`` if there are no rows.

        Results are tree-reduced on the executors, always in block order. With only a few blocks, an extra stage
        is not worth its overhead, so results are collected directly until the total collected size reaches
        ``_MAX_UNCOMBINED_BYTES``. The reduction order is the same in both cases.
        """
        pickled_fns = _PassPickler.dumps((map_fn, combine_fn))
        per_result = self._per_result

        def reduce_partition(payloads: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
            (map_fn, combine_fn), blocks = pickle.loads(pickled_fns), map(
                pickle.loads, payloads
            )
            for group_index, group in groupby(
                blocks, lambda block: block.number // per_result
            ):
                yield group_index * per_result, _compress(
                    reduce(combine_fn, map(map_fn, group))
                )

        def reduce_group(partials: Iterable[tuple[int, bytes]]) -> tuple[int, bytes]:
            return min(partials)[0], _compress(_reduce_partials(partials, combine_fn))

        partials, span = self._pickled.mapPartitions(reduce_partition), per_result
        max_uncombined = (
            _MAX_COLLECTED if self._collected.n_bytes < _MAX_UNCOMBINED_BYTES else 0
        )
        while self.count > max(2 * span, max_uncombined):
            span *= _FAN_IN
            groups = partials.groupBy(
                lambda pair, span=span: pair[0] // span, math.ceil(self.count / span)
            )
            partials = groups.values().map(reduce_group)
        results = partials.collect()
        self._collected.n_bytes += sum(len(payload) for _, payload in results)
        return _reduce_partials(results, combine_fn) if results else None

    def run(self, algorithm: Callable[[Callable], T]) -> T | None:
        """Run a multi-pass algorithm, passing it the ``reduce`` function to call for each pass.

        A single block has no partial results to exchange, so all passes run inside one task
        to avoid scheduling a task per pass.
        """
        if self.count > 1:
            return algorithm(self.reduce)
        return self.reduce(
            lambda block: algorithm(lambda map_fn, _: map_fn(block)),
            lambda result, _: result,
        )

    def _converted(self, transform: Callable[[Block], Block]) -> Blocks:
        pickled = self._pickled.map(
            lambda payload: cloudpickle.dumps(transform(cloudpickle.loads(payload)))
        )
        return Blocks(
            pickled, self.count, self.per_task, self._per_result, self._collected
        )


class _PassPickler(cloudpickle.CloudPickler):
    """Caches this package's pickled functions and classes, since pickling them takes longer than a short pass."""

    @classmethod
    def dumps(cls, value: object) -> bytes:
        cls(buffer := io.BytesIO()).dump(value)
        return buffer.getvalue()

    def reducer_override(self, value: object) -> Any:
        is_in_package = isinstance(
            value, type | FunctionType
        ) and f"{value.__module__}".startswith(__package__)
        if (
            is_in_package
            and vars(sys.modules[value.__module__]).get(value.__name__) is value
        ):
            return pickle.loads, (_cached_dumps(value),)
        return super().reducer_override(value)


_cached_dumps = cache(cloudpickle.dumps)


def _blocks_per_task(count: int) -> int:
    return min(math.ceil(count / _MANY_TASKS), _MAX_BLOCKS_PER_TASK)


def _blocks_per_core(count: int, cores: int) -> int:
    """Return the number of blocks per task that minimizes the number of task waves."""
    n_waves = math.ceil(count / (cores * _MAX_BLOCKS_PER_TASK))
    return math.ceil(count / (cores * n_waves))


@dataclass(frozen=True)
class _CompressedBlock:
    """A wrapper that is compressed when pickled and unpickles to the underlying block.

    Most features are small integers stored as floats. Without compression, transferring a new block from
    Spark to Python takes as long as building it, and the cached blocks spill to disk.
    """

    block: Block

    def __reduce__(self) -> tuple:
        return _decompress, (_compress(self.block),)


def _pack(rows: pa.Table) -> pa.Table:
    sorted_rows = rows.sort_by("draw").drop_columns(["draw", "task"])
    columns = {
        name: sorted_rows[name].combine_chunks() for name in sorted_rows.column_names
    }
    block_id = columns.pop("number")[0].as_py()
    features = np.ascontiguousarray(as_matrix(columns.pop("features")))
    extras = {
        name: values.to_numpy(zero_copy_only=False) for name, values in columns.items()
    }
    block = Block(block_id, features, extras.pop("labels"), extras)
    return pa.table({"payload": [cloudpickle.dumps(_CompressedBlock(block))]})


def _save_extras(
    compute: Callable[[Block], ExtraColumns], folder_uri: str, block: Block
) -> None:
    """Write to a temporary file per task attempt and then rename it, so the final file is never partial."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
    target_path = f"{folder}/{block.number}"
    with fs.open_output_stream(temp_path) as stream:
        pickle.dump(compute(block), stream)
    if not fs.get_file_info(target_path).is_file:
        fs.move(temp_path, target_path)


def _load_extras(folder_uri: str, block: Block) -> Block:
    fs, folder = FileSystem.from_uri(folder_uri)
    with fs.open_input_stream(f"{folder}/{block.number}") as stream:
        return replace(block, extras=block.extras | pickle.loads(stream.read()))


def _compress(value: object) -> bytes:
    """Pickle and compress a value. Histograms are mostly zeros and small integers, so they compress well."""
    pickled = cloudpickle.dumps(value)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _decompress(payload: bytes) -> Any:
    return cloudpickle.loads(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd")
    )


def _reduce_partials(
    partials: Iterable[tuple[int, bytes]], combine_fn: Callable[[T, T], T]
) -> T:
    return reduce(combine_fn, (_decompress(payload) for _, payload in sorted(partials)))
