"""Term frequency tables and bag-of-words features for free-text names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    nullifzero,
    struct,
    upper,
)

from shelfcast.functions.keys import column_names
from shelfcast.functions.text import location_name, occurrences, terms_of

TOP_TERMS = 10


def explode_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenize ``text_col`` and return one ``term`` row per occurrence."""
    return df.select(explode(terms_of(col(text_col))).alias("term"))


def term_frequency(df: DataFrame, text_col: str) -> DataFrame:
    """Count the total ``occurrences`` of each term, including repeats within a row."""
    return (
        explode_terms(df, text_col).groupBy("term").agg(count("*").alias("occurrences"))
    )


def top_terms(df: DataFrame, text_col: str, k: int = TOP_TERMS) -> DataFrame:
    """Return the ``k`` most frequent terms, breaking ties by term in descending order."""
    return (
        term_frequency(df, text_col).orderBy(desc("occurrences"), desc("term")).limit(k)
    )


def drop_location_terms(terms_df: DataFrame, shops_df: DataFrame) -> DataFrame:
    """Remove terms that match a shop's location name."""
    locations_df = shops_df.select(location_name(col("shop_name")).alias("loc_name"))
    return terms_df.join(locations_df, upper("term") == col("loc_name"), "left_anti")


@dataclass(frozen=True)
class Vocabulary:
    """A small set of selected terms and their total counts, in descending order of frequency."""

    totals: dict[str, int]

    @classmethod
    def collect(cls, top_terms_df: DataFrame) -> Vocabulary:
        """Collect the result of ``top_terms`` so that every DataFrame gets the same count columns."""
        sorted_rows = sorted(
            top_terms_df.collect(),
            key=lambda row: (row.occurrences, row.term),
            reverse=True,
        )
        return cls({row.term: row.occurrences for row in sorted_rows})

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each term to the name of its count column."""
        return dict(zip(self.totals, column_names("term_", self.totals)))

    def add_counts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Append one column per term with its number of occurrences in ``text_col``."""
        tokens = col("found_terms")
        count_cols = [
            occurrences(tokens, term).alias(name) for term, name in self.columns.items()
        ]
        tokenized_df = df.withColumn("found_terms", terms_of(col(text_col)))
        return tokenized_df.select(*df.columns, *count_cols)

    def summary(self) -> Column:
        """Format the nonzero term counts as a single string, such as ``mall=1,mega=2``."""
        sorted_cols = sorted(self.columns.items())
        return concat_ws(
            ",",
            *(concat(lit(f"{term}="), nullifzero(name)) for term, name in sorted_cols),
        )

    def entries(self) -> Column:
        """Return the count columns as an array of structs, one per term, for use with ``inline``."""
        structs = [
            struct(lit(term), lit(rank), lit(self.totals[term]), col(name).alias("n"))
            for rank, (term, name) in enumerate(self.columns.items(), start=1)
        ]
        fields = "term: string, term_rank: int, occurrences: bigint, term_count: bigint"
        return array(*structs).cast(f"array<struct<{fields}>>")
