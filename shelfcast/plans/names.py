"""Attributes and text features extracted from shop, item and category names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, get, inline, inline_outer

from shelfcast.functions.text import strip_punctuation, tokenize
from shelfcast.operators.terms import TOP_TERMS, Vocabulary, term_frequency, top_terms
from shelfcast.plans.run import RunContext
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths, Tables


def shop_features(
    spark: SparkSession, data: DataPaths, output: str | None = None
) -> DataFrame:
    """Return each shop's location and the count of each shop-type term in its name.

    If there are no such terms, a shop gets one row with a null term. Writes ``features``, with one
    row per shop and one count column per term, and the terms as ``vocabulary.json``.
    """
    run = RunContext(spark, data)

    def write(output_dir: SharedPath) -> None:
        _save_features(
            run.shops.attributes.drop("shop_terms"), run.shops.vocabulary, output_dir
        )

    features_df, vocabulary = _load_features(
        run.publish(output, "shop_features", write)
    )
    long_df = features_df.select(
        "shop_id", "loc_name", inline_outer(vocabulary.entries())
    )
    return long_df.drop("term_rank", "occurrences")


def item_top_term_features(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    n_terms: int = TOP_TERMS,
) -> DataFrame:
    """Count occurrences of the ``n_terms`` most frequent terms in each item name.

    Writes ``features``, with one row per item and one count column per term, and the terms as
    ``vocabulary.json``.
    """
    run = RunContext(spark, data)

    def write(output_dir: SharedPath) -> None:
        names_df = run["products"].select("item_id", "item_name")
        top_vocabulary = Vocabulary.collect(top_terms(names_df, "item_name", n_terms))
        _save_features(
            top_vocabulary.add_counts(names_df, "item_name").drop("item_name"),
            top_vocabulary,
            output_dir,
        )

    output_dir = run.publish(output, "item_top_term_features", write, n_terms=n_terms)
    features_df, vocabulary = _load_features(output_dir)
    return features_df.select("item_id", inline(vocabulary.entries()))


def _save_features(
    features_df: DataFrame, vocabulary: Vocabulary, output_dir: SharedPath
) -> None:
    write_table(features_df, output_dir / "features")
    (output_dir / "vocabulary.json").write_json(vocabulary.totals)


def _load_features(output_dir: SharedPath) -> tuple[DataFrame, Vocabulary]:
    return read_table(output_dir / "features"), Vocabulary(
        (output_dir / "vocabulary.json").read_json()
    )


def item_catalog(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return all items with a known category, with the category name and major category."""
    return RunContext(spark, data).catalog.items


def item_name_cleaning(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each item name after each cleaning step, with its first token and token count."""
    return (
        Tables(spark, data)["products"]
        .withColumn("stripped_name", strip_punctuation(col("item_name")))
        .withColumn("tokens", tokenize(col("stripped_name")))
        .select(
            "item_id",
            "stripped_name",
            array_join("tokens", " ").alias("clean_name"),
            get("tokens", 0).alias("first_token"),
            array_size("tokens").alias("n_tokens"),
        )
    )


def item_term_frequency(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute term frequencies across item names, to identify candidate category keywords."""
    return term_frequency(Tables(spark, data)["products"], "item_name")


def item_top_terms(
    spark: SparkSession, data: DataPaths, *, n_terms: int = TOP_TERMS
) -> DataFrame:
    """Return the top ``n_terms`` terms in item names, in descending order of frequency."""
    return top_terms(Tables(spark, data)["products"], "item_name", n_terms)
