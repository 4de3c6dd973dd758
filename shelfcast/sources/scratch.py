"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.parquet import write_table
from shelfcast.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


def scratch_folder(spark: SparkSession) -> SharedPath:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a local session may leave the setting out; it then uses the machine's temporary folder.
    """
    return _scratch_root(spark).session_folder()


def _scratch_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = (
        _scoped_scratch_root.get()
        or spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return SharedPath(spark, root)


def temporary_scratch_path(spark: SparkSession) -> AbstractContextManager[SharedPath]:
    """Lend a new path under ``spark.checkpoint.dir``, and remove what is left there afterwards."""
    return (_scratch_root(spark) / "shelfcast").workspace(hidden=False)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this block when it exits, rather than at application exit."""
    with temporary_scratch_path(spark) as root:
        token = _scoped_scratch_root.set(str(root))
        try:
            yield
        finally:
            _scoped_scratch_root.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once for reuse by downstream steps.

    The result is backed by a scratch table, which truncates the lineage, survives executor loss
    and gives the optimizer accurate size statistics.
    """
    return write_table(rows, scratch_folder(rows.sparkSession) / "rows")
