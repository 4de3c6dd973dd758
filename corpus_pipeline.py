"""Pipeline that turns raw documents into token shards in training order.

Each stage consumes the full output of the previous one. Intermediate results are materialized as
Parquet, so losing an executor never triggers recomputation of an earlier stage.

Every stage processes texts without truncation and returns empty output for empty input. All but the
last preserve their input columns, including extra columns with any name. Only source mixing modifies
values: it updates ``text`` and ``n_chars`` for the documents it truncates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import DatasetMix
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from shelfcast.llm.simhash import SimHashConfig, drop_near_duplicates
from shelfcast.llm.token_shards import write_token_shards
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.operators.sizing import repartition_if_small
from shelfcast.sources.outputs import job_folder
from shelfcast.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules: too short, repetitive or symbol-heavy.

    Null and empty texts count as too short. Duplicate rows get the same result, and nulls in other
    columns have no effect.
    """
    return drop_low_quality(repartition_if_small(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null and empty texts are duplicates of each other, null ids sort last, and identical rows
    collapse to one.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts never match. Duplicate rows get the same result, and nulls in other
    columns have no effect.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate and drop documents so that each source's share of words matches its weight.

    Repeated documents keep their id, and ``n_chars`` is the length of the output text. A null source
    is treated as a separate source, duplicate rows count separately, and texts with no words are dropped.
    """
    mixed = DatasetMix.plan(docs, SOURCE_WEIGHTS).documents()
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token shards to ``<output>/training_shards`` and return their index.

    Every row is written, including duplicates. A null or empty text produces only the end-of-text token.
    """
    return write_token_shards(
        docs, str(job_folder(spark, output, "training_shards")), Tokenizer.load(spark)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard index.

    If ``output`` is omitted, shards are stored under ``spark.checkpoint.dir`` until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output)
