"""Command-line interface: ``python -m shelfcast.llm <query> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.sources.outputs import job_folder
from shelfcast.sources.parquet import write_table

QUERIES = [
    queries.contamination_report,
    queries.dataset_manifest,
    queries.exact_copy_groups,
    queries.language_predictions,
    queries.near_copy_groups,
    queries.personal_data_report,
    queries.phrase_collocations,
    queries.preference_pairs,
    queries.repetition_quality,
    queries.source_mix,
    queries.toxicity_scores,
    queries.training_shards,
    queries.url_verdicts,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, writing its result to ``--output`` if given and showing a few rows otherwise."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument(
        "--output", help="folder in which the query makes a folder of its name"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    query = queries_by_name[args.query]
    spark = build_session(args.master)
    if not args.output:
        query(spark, args.data).show()
    elif "output" in inspect.signature(query).parameters:
        query(spark, args.data, args.output)
    else:
        with job_folder(spark, args.output, args.query).staged() as staging_dir:
            write_table(query(spark, args.data), staging_dir / "result")


if __name__ == "__main__":
    main()
