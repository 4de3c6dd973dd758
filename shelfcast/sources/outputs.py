"""Atomic, idempotent job outputs: a rerun never duplicates or overwrites them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import FORECAST
from shelfcast.sources.scratch import scratch_folder
from shelfcast.sources.tables import Tables

_RUN_FILE = "_run.json"

log = logging.getLogger(__name__)


def job_folder(spark: SparkSession, output: str | None, job: str) -> SharedPath:
    """Return the job's folder under ``output``, or under an application-scoped scratch folder if unset."""
    return (SharedPath(spark, output) if output else scratch_folder(spark)) / job


def publish(
    folder: SharedPath,
    write: Callable[[SharedPath], object],
    tables: Tables,
    **settings: object,
) -> SharedPath:
    """Call ``write`` on a hidden staging folder, rename it to ``folder`` and return ``folder``.

    Input fingerprints and settings are recorded with the output. A rerun is a no-op if they match
    and raises ``FileExistsError`` otherwise, because existing outputs are never deleted.
    """
    if not folder.exists():
        with folder.staged() as staging_path:
            write(staging_path)
            (staging_path / _RUN_FILE).write_json(
                _describe_run(tables, tables.opened, settings)
            )
        return folder
    if not _is_same_run(folder, tables, settings):
        raise FileExistsError(
            f"{folder} comes from other inputs or settings; use a new output"
        )
    log.info("%s is complete already", folder)
    return folder


def publish_version(
    folder: SharedPath,
    write: Callable[[SharedPath], object],
    tables: Tables,
    **settings: object,
) -> SharedPath:
    """Like ``publish``, but add a numbered version under ``folder`` when the inputs or settings change.

    ``latest_version`` keeps returning the previous version until the new one is complete.
    """
    versions = folder.children()
    if versions and _is_same_run(versions[-1], tables, settings):
        return versions[-1]
    next_version = int(versions[-1].name) + 1 if versions else 1
    return publish(folder / f"{next_version:06d}", write, tables, **settings)


def latest_version(folder: SharedPath) -> SharedPath:
    """Return the latest complete version in ``folder``, or ``folder`` itself if it is a version."""
    if (folder / _RUN_FILE).exists():
        return folder
    if not (versions := folder.children()):
        raise FileNotFoundError(f"nothing is stored in {folder}")
    return versions[-1]


def _is_same_run(
    folder: SharedPath, tables: Tables, settings: Mapping[str, object]
) -> bool:
    previous_run = (
        (folder / _RUN_FILE).read_json() if (folder / _RUN_FILE).exists() else None
    )
    return previous_run is not None and previous_run == _describe_run(
        tables, previous_run["inputs"], settings
    )


def _describe_run(
    tables: Tables, inputs: Iterable[str], settings: Mapping[str, object]
) -> dict:
    return {
        "inputs": {name: tables.path(name).fingerprint() for name in inputs},
        "settings": {name: repr(value) for name, value in settings.items()},
    }


def write_forecast(forecast: DataFrame, folder: SharedPath) -> None:
    """Store a forecast as a table, and as CSV with the header ``ID,item_cnt_month``."""
    stored_df = write_table(forecast, folder / "forecast")
    write_csv(stored_df.select(FORECAST.names), folder / "forecast.csv")


def read_forecast(folder: SharedPath) -> DataFrame:
    """Read the table that ``write_forecast`` wrote to ``folder``."""
    return read_table(folder / "forecast")


def report_rmse(rmse_by_model: Mapping[str, float | None], folder: SharedPath) -> None:
    """Log each model's holdout RMSE, in units sold, and write the values to ``rmse.json``."""
    for model, rmse in rmse_by_model.items():
        log.info("holdout RMSE of %s: %s", model, rmse)
    (folder / "rmse.json").write_json(dict(rmse_by_model))
