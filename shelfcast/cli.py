"""Command-line interface: ``python -m shelfcast <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.jobs import Job, discover_jobs
from shelfcast.months import Month
from shelfcast.session import build_session
from shelfcast.sources.outputs import job_folder
from shelfcast.sources.parquet import write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import INPUTS
from shelfcast.sources.tables import find_table

# Fields of these settings are exposed as unprefixed options, e.g. ``--epochs``. Fields of other
# settings are prefixed with the setting name, e.g. ``--forest-n-trees``.
_UNPREFIXED_SETTINGS = ("scope", "lstm")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its results to ``--output`` if given and showing a few rows otherwise."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    spark = build_session(args.master)
    table_paths = _resolve_table_paths(spark, args)
    settings = _settings(job, args)
    if not args.output:
        job(spark, table_paths, **settings).show()
    elif "output" in inspect.signature(job).parameters:
        job(spark, table_paths, args.output, **settings)
    else:
        with job_folder(spark, args.output, args.job).staged() as staging_dir:
            write_table(job(spark, table_paths, **settings), staging_dir / "result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", help="folder that holds the input tables under their names"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="an input table that lies elsewhere or has another file name",
        )
        subparser.add_argument(
            "--output", help="folder in which the job makes a folder of its name"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for option, default in _iter_job_options(job):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_get_argparse_kwargs(default),
            )
    return parser


def _defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _get_field_options(name: str, default: Any) -> dict[str, str]:
    """Map each field of a dataclass setting, such as ``Scope``, to its CLI option name.

    Scalar settings, including ``Month``, return an empty dict.
    """
    if not is_dataclass(default) or isinstance(default, Month):
        return {}
    return {
        field: field if name in _UNPREFIXED_SETTINGS else f"{name}_{field}"
        for field in vars(default)
    }


def _iter_job_options(job: Job) -> Iterator[tuple[str, Any]]:
    for name, default in _defaults(job).items():
        if field_options := _get_field_options(name, default):
            yield from (
                (option, getattr(default, field))
                for field, option in field_options.items()
            )
        else:
            yield name, default


def _settings(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_setting(name: str, default: Any) -> Any:
        field_options = _get_field_options(name, default)
        overrides = {
            field: getattr(args, option) for field, option in field_options.items()
        }
        return replace(default, **overrides) if field_options else getattr(args, name)

    return {
        name: resolve_setting(name, default) for name, default in _defaults(job).items()
    }


def _get_argparse_kwargs(default: Any) -> dict[str, Any]:
    """Infer the ``add_argument`` keyword arguments from the type of ``default``."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, Month):
        return {"type": Month.parse}
    if isinstance(default, Mapping):
        return {
            "type": lambda text: {
                int(key): ids for key, ids in json.loads(text).items()
            }
        }
    if isinstance(default, tuple):
        return {"type": type(default[0]) if default else str, "nargs": "+"}
    return {"type": int if default is None else type(default)}


def _resolve_table_paths(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, str]:
    overrides = dict(args.table)
    if unknown := sorted(overrides.keys() - INPUTS.keys()):
        raise SystemExit(f"unknown tables {unknown}; the inputs are {list(INPUTS)}")
    table_names = INPUTS if args.data else []
    discovered_paths = {
        name: find_table(SharedPath(spark, args.data), name) for name in table_names
    }
    return {
        name: str(path) for name, path in discovered_paths.items() if path
    } | overrides
