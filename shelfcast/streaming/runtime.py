"""Helpers for reading input tables as streams and running queries over all available data."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.sizing import count_files
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.deliveries import write_deliveries
from shelfcast.sources.keyed_tables import KeyedTables
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.outputs import publish
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import INPUTS
from shelfcast.sources.scratch import short_lived_scratch
from shelfcast.sources.tables import Tables, is_csv

MAX_FILES_PER_BATCH = 2000

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def read_stream(
    tables: Tables, name: str, folder: SharedPath, n_batches: int
) -> DataFrame:
    """Read an input table with its declared schema as a stream of about ``n_batches`` micro-batches.

    A folder of Parquet or CSV files is read in place, and files that land in it later are picked up
    by the next run. A single-file table is first split into batch files under the job's ``folder``.
    """
    if n_batches < 1:
        raise ValueError(f"at least one batch is needed, got {n_batches}")
    source = tables.path(name)
    df = tables[name]
    schema = INPUTS[name]
    if not source.is_folder():

        def split_input(staging_path: SharedPath) -> None:
            write_deliveries(tables[name], staging_path / name, n_batches)

        source = publish(folder / "deliveries", split_input, tables) / name
        df = read_table(source)
    files_per_batch = min(math.ceil(count_files(df) / n_batches), MAX_FILES_PER_BATCH)
    reader = tables.spark.readStream.option("maxFilesPerTrigger", files_per_batch or 1)
    if is_csv(source):
        return read_csv(source, schema, reader).select(schema.names)
    return reader.schema(schema).parquet(str(source)).select(schema.names)


def for_each_batch(
    stream: DataFrame, process: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process`` with each batch and its ID, then deletes its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run_available_now(folder: SharedPath, **writers: DataStreamWriter) -> None:
    """Run queries concurrently over all available data, each resuming from its checkpoint in ``folder``."""
    queries = []
    try:
        with _state_store_settings(folder.spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", str(folder / "checkpoints" / name)
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_to_table(
    folder: SharedPath,
    name: str,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Transform each micro-batch, append it to a Parquet table exactly once, and return the table.

    Each batch is a static DataFrame, so its joins can be planned for its own size and key skew. It is
    committed as the partition ``batch=<batch_id>``, and a replay is skipped if that partition exists.
    """
    table_path = folder / name

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (partition_path := table_path / f"batch={batch_id}").exists():
            with partition_path.staged() as staging_path:
                write_table(transform(batch_df), staging_path, partition_by)

    run_available_now(folder, **{name: for_each_batch(stream, append_batch)})
    empty_df = transform(create_literal_df(folder.spark, [], stream.schema))
    if not table_path.children():
        return empty_df
    return (
        folder.spark.read.schema(empty_df.schema).parquet(str(table_path)).drop("batch")
    )


def upsert_to_table(
    folder: SharedPath, name: str, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the rows of a streaming aggregation updated by each micro-batch, and return the table.

    The rows hold totals rather than deltas, so replaying a batch after a restart is idempotent.
    """
    store = KeyedTables(folder, {name: keys})
    writer = aggregated_df.writeStream.outputMode("update")
    run_available_now(
        folder, **{name: writer.foreachBatch(lambda df, _: store.upsert(**{name: df}))}
    )
    return store.get(name, aggregated_df.schema)


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
