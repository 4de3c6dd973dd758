"""Collocation extraction: find phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.phrase_counts import MemoryConfig, count_phrases
from shelfcast.operators.joins import HotKeys
from shelfcast.operators.sizing import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

SCORE_SCALE = 1_000_000

# Fan-in of the top-k reduction: each ranking task merges the results of at most this many others.
_FAN_IN = 256


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for selecting collocations.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped
    as a fragment if a longer candidate containing it accounts for at least ``nested_percent`` percent of
    its occurrences. The ``top`` highest-scoring phrases are returned for each language.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.top) < 1:
            raise ValueError(
                f"a collocation has two words or more and occurs at least once, got {self}"
            )


def find_collocations(
    docs: DataFrame,
    settings: CollocationConfig = CollocationConfig(),
    memory: MemoryConfig = MemoryConfig(),
) -> DataFrame:
    """Return the top collocations for each ``lang``, based on n-gram counts over ``text``.

    A ``phrase`` that occurs ``count`` times is split in two at every word boundary. A split whose parts
    occur ``left_count`` and ``right_count`` times scores ``count ** 2 / (left_count * right_count)`` in
    integer millionths, with no floating-point error. The phrase's ``score`` is the minimum over its splits,
    with ties going to the earliest split. ``rank`` starts at 1 and orders by descending score, then by
    descending count, then by phrase in byte order. ``corpus_words`` is the language's total word count.

    A null language maps to ``und``, and null or empty texts have no words. Texts are never truncated,
    duplicate rows are counted separately, other columns are ignored and empty input gives empty output.
    """
    return _rank_collocations(
        count_phrases(docs, settings.max_words, settings.min_count, memory), settings
    )


def find_collocations_from_counts(
    partial_counts: Sequence[DataFrame],
    settings: CollocationConfig = CollocationConfig(),
) -> DataFrame:
    """Like ``find_collocations``, but merge precomputed counts for parts of a corpus instead of reading text.

    ``partial_counts`` must hold at least one ``count_phrases`` result. Each must use a ``min_count`` of 1,
    since a phrase can be rare in every part but frequent overall, and a ``max_words`` of at least
    ``settings.max_words``.
    """
    all_counts = reduce(DataFrame.unionByName, partial_counts).filter(
        col("n_words") <= settings.max_words
    )
    merged_counts = all_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return _rank_collocations(
        merged_counts.filter(col("count") >= settings.min_count), settings
    )


def _rank_collocations(counts: DataFrame, settings: CollocationConfig) -> DataFrame:
    counts = materialize(counts)
    ranked = _top_k_per_language(score_phrases(counts, settings), settings.top)
    totals = (
        counts.filter("n_words = 0")
        .groupBy("lang")
        .agg(F.sum("count").alias("corpus_words"))
    )
    return ranked.join(totals, "lang").select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "corpus_words",
        "score",
    )


def score_phrases(
    counts: DataFrame, settings: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Score the candidates in a materialized ``count_phrases`` result, dropping fragments of longer phrases."""
    candidates = counts.filter("n_words > 1")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    parts = {
        "left": _words(1, col("cut")),
        "right": _words(col("cut") + 1, settings.max_words),
    }
    subphrase_counts = counts.filter(col("n_words") < settings.max_words)
    unjoined_splits = splits
    for side, part in parts.items():
        part_counts = subphrase_counts.selectExpr(
            "lang", "phrase AS part", f"count AS {side}_count"
        )
        hot_keys = HotKeys.of(
            unjoined_splits.withColumn("part", part), ["lang", "part"]
        )
        splits = hot_keys.join(splits.withColumn("part", part), part_counts).drop(
            "part"
        )
    count, left, right = (
        f"CAST({name} AS DECIMAL(19))"
        for name in ("count", "left_count", "right_count")
    )
    score = expr(f"{count} * {count} * {SCORE_SCALE} DIV ({left} * {right}) AS score")
    split_struct = struct(score, "cut", "left_count", "right_count").alias("cut")
    scored = splits.select("lang", "phrase", "count", split_struct)

    subphrases = [
        when(
            (col("n_words") > size) & (col("n_words") >= start + size - 1),
            _words(start, size),
        )
        for size in range(2, settings.max_words)
        for start in range(1, settings.max_words - size + 2)
    ]
    fragments = explode(array_compact(array(*subphrases).cast("array<string>")))
    enclosing_counts = candidates.select(
        "lang", fragments.alias("phrase"), col("count").alias("around")
    )
    phrases = (
        scored.unionByName(enclosing_counts, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.max("count").alias("count"),
            F.min("cut").alias("cut"),
            F.max("around").alias("around"),
        )
    )
    is_fragment = 100 * col("around") >= settings.nested_percent * col("count")
    non_fragments = phrases.filter(~is_fragment.eqNullSafe(True))
    return non_fragments.select(
        "lang", "phrase", "count", "cut.left_count", "cut.right_count", "cut.score"
    )


def _words(start: Column | int, size: Column | int) -> Column:
    return array_join(F.slice(split("phrase", " "), start, size), " ")


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the top phrases over progressively fewer hash buckets, so no task sorts an entire language."""
    sort_order = [desc("score"), desc("count"), "phrase"]
    n_buckets = get_shuffle_partitions(scored)
    while True:
        window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        ).orderBy(*sort_order)
        scored = scored.withColumn(
            "rank", row_number().over(window).cast("long")
        ).filter(col("rank") <= top)
        if n_buckets == 1:
            return scored
        n_buckets = -(-n_buckets // _FAN_IN)
