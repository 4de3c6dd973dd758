"""Queries that run each operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from shelfcast.llm.collocations import find_collocations
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.exact_copies import find_exact_duplicates
from shelfcast.llm.language import LanguageModel
from shelfcast.llm.manifest import Manifest, proof_digest
from shelfcast.llm.mixing import DatasetMix, cycling_weights
from shelfcast.llm.personal_data import DISCOVERED_KIND, PII_KINDS, PiiFindings
from shelfcast.llm.preferences import SIDES, format_preferences
from shelfcast.llm.quality import measure_quality
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.texts import format_spans
from shelfcast.llm.token_shards import write_token_shards
from shelfcast.llm.tokenizer import Tokenizer
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.llm.urls import ALLOW, BLOCK, classify_urls
from shelfcast.operators.sizing import repartition_if_small
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.outputs import job_folder

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])
TOXICITY_THRESHOLD = 0.3
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_corpus_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``data`` directory."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def preference_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Format each pair in the ``preferences`` table as one prompt and two completions."""
    return format_preference_report(read_corpus_table(spark, data, "preferences"))


def format_preference_report(turns: DataFrame) -> DataFrame:
    """Format conversation turns as preference pairs, with masks serialized as ``start:end`` spans."""
    masks = {
        f"{side}_mask": format_spans(f"{side}_mask", "start", "end") for side in SIDES
    }
    return format_preferences(turns).withColumns(masks)


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, including repeats."""
    return DatasetMix.plan(
        read_corpus_table(spark, data, "documents"), SOURCE_WEIGHTS
    ).usage()


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document for toxicity. Labels in the ``held_out`` fold (25%) are excluded from training."""
    docs = _read_documents(spark, data)
    held_out = _is_in_fold(2, n_folds=4)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "evidence",
        "n_clauses",
    )


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each page's host, path, matched rule and verdict. Unmatched pages are allowed."""
    rules = create_literal_df(spark, URL_RULES.items(), "rule string, verdict string")
    return classify_urls(read_corpus_table(spark, data, "pages"), rules)


def training_shards(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order, and return the shard index.

    Files are written to ``<output>/training_shards``. ``output`` defaults to the session's shared directory.
    """
    output_dir = job_folder(spark, output, "training_shards")
    return write_token_shards(
        read_corpus_table(spark, data, "documents"),
        str(output_dir),
        Tokenizer.load(spark),
    )


def repetition_quality(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_quality(_read_documents(spark, data))


def language_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` fold (20%) is excluded from training."""
    docs = _read_documents(spark, data)
    held_out = _is_in_fold(0, n_folds=5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate cluster."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(_read_documents(spark, data)).withColumn(
        "fingerprint", hex_fingerprint
    )


def personal_data_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's validated PII counts by kind, a digest of those spans, and all spans as text."""

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return (
        PiiFindings.find(_read_documents(spark, data))
        .spans()
        .select(
            "doc_id",
            *(count_matches(kind) for kind in PII_KINDS if kind != DISCOVERED_KIND),
            sha2(format_spans(validated_spans, "kind", "start", "end"), 256).alias(
                "base_sha256"
            ),
            format_spans("spans", "kind", "start", "end").alias("spans"),
        )
    )


def contamination_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's benchmark overlap in words, a digest of matched item ids, and the spans to remove."""
    contamination = find_contamination(
        _read_documents(spark, data), read_corpus_table(spark, data, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        format_spans("spans", "start", "end").alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data: str) -> DataFrame:
    """Return the top collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    weakest split, and ``n`` is the total word count.
    """
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "corpus_words": "n",
    }
    return find_collocations(_read_documents(spark, data)).withColumnsRenamed(
        short_names
    )


def dataset_manifest(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Save the Merkle manifest, and return each document's hashes and a digest of its inclusion proof.

    The manifest is written to ``<output>/dataset_manifest``. ``output`` defaults to the session's shared directory.
    """
    manifest = Manifest.build(read_corpus_table(spark, data, "documents"))
    proofs = manifest.save(job_folder(spark, output, "dataset_manifest")).proofs()
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256")
    )


def exact_copy_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document with the size and retained representative of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data, "documents"))


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data, "documents"))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
