"""Small corpora for tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.definitions import build_sql_definition
from shelfcast.sources.literals import create_literal_df
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row own size offset lane identity stream words tokens digest score spans found findings fingerprint "
    "leader label quality kept n_words count best host path rule verdict part side toxic excerpt copy a.b"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate random pronounceable words. Repeated word sequences are unlikely."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return edge-case texts: null, blank, very short, non-ASCII, whitespace-free and very long."""
    return [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "Two\u00a0WORDS here\x1cthere",
        "ÉCOLE İstanbul straße 東京 😀 e\u0301 \u2003 it's\n\nit's  \n ",
        "\x00nul\x00 <|endoftext|>",
        "x" * 200_000,
        " " * 100_000 + "far",
        generate_text(99, 30_000),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    nulls = [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(len(texts)),
        texts,
        columns.get("lang", nulls),
        columns.get("source", nulls),
        lengths,
    )
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        assert_same_rows(
            query(spark, data_dir), pa.table(conn.sql(build_sql_definition(query)))
        )
