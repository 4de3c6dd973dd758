"""Mix sources to target weights in fixed-size word blocks, using only DataFrame operations.

1. Concatenate each source's documents and split them into blocks with a fixed number of words.
2. For each output shard, sample the number of slots that each source fills.
3. Number each source's slots across shards and map them to block indexes with a keyed permutation.
   The key changes every epoch, and no block repeats until all of the source's blocks have been used.
4. Join slots to blocks on the block index.

Only ids and sizes are shuffled until texts are requested. Tokens are words split on ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.offsets import (
    explode_range,
    exclusive_running_sum,
    with_offsets,
    with_duplicate_salt,
)
from shelfcast.llm.permutations import swap_or_not_permute
from shelfcast.llm.texts import BLANK, NOT_BLANK, count_words
from shelfcast.operators.joins import ROWS_PER_SALT, HotKeys, balanced_join
from shelfcast.operators.numbering import with_row_number
from shelfcast.operators.sizing import (
    broadcast_if_small,
    get_shuffle_partitions,
    repartition_if_small,
)
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Sources missing from ``weights`` are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted in code-point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")], "rank")
        weight = get(
            lit([float(value) for value in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a ``share`` of all words, the epoch limit, and block and shard sizes."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the share cannot be negative, and epochs, blocks and shards need a size"
            )


@dataclass(frozen=True)
class DatasetMix:
    """A mixing plan for ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

    Each source contributes its target, rounded to whole words. Null counts as a separate source.
    Null and blank texts have size 0 and are never sampled. Duplicate rows are separate documents.
    Long texts are counted in full and span as many blocks as needed. Rows with the same id are
    distinguished by a hash of their text.
    The mix is empty if there are no rows, words or positive weights. The plan depends only on the rows
    and settings, not on row order, partitioning or other columns.
    """

    docs: DataFrame
    packed: DataFrame
    sources: DataFrame
    slots: DataFrame
    settings: MixConfig

    @classmethod
    def plan(
        cls, docs: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
    ) -> DatasetMix:
        """Count words, pack the documents, compute source targets and assign blocks to shard slots."""
        columns = (
            _document_key().alias("identity"),
            _source_key().alias("stream"),
            count_words("text").alias("size"),
        )
        doc_sizes = materialize(repartition_if_small(docs).select(*columns))
        salted = with_duplicate_salt(doc_sizes, "identity")
        sort_key = xxhash64(lit(config.seed), "identity", "repeat")
        packed = materialize(with_offsets(salted, sort_key, ["stream"]).drop("repeat"))
        source_sizes = doc_sizes.groupBy("stream").agg(
            F.sum("size").alias("source_size")
        )
        weighted = materialize(
            weight_fn(source_sizes.withColumn("source", col("stream.source")))
        )
        sources = materialize(_with_quotas(_with_targets(weighted, config), config))
        return cls(docs, packed, sources, _assign_slots(sources, config), config)

    def pieces(self) -> DataFrame:
        """Return the document and word range at each ``shard``, ``slot`` and block offset (``place``)."""
        return self._pieces().select(
            "shard",
            "slot",
            "place",
            "stream.source",
            "epoch",
            "identity.doc_id",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and words sampled (``taken``), with its source's size and ``target``."""
        join_keys = ["stream", "offset", "size"]
        sampled_counts = (
            self._pieces().groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
        )
        rows = balanced_join(
            self.packed,
            self.sources.select("stream", "source_size", "target"),
            ["stream"],
        )
        return rows.join(sampled_counts, join_keys, "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "stream.source",
        )

    def documents(self) -> DataFrame:
        """Return the mix in the schema of ``docs``, with one row each time a document or span is sampled.

        Whole documents are unchanged. For a partial span, ``text`` is cut to its words and their
        trailing whitespace, and all other columns are unchanged.
        """
        group_keys = ["identity", "offset", "size", "epoch"]
        skipped = col("first_word") - exclusive_running_sum(
            col("n_words"), group_keys, ["first_word"]
        )
        spans = (
            self._pieces()
            .withColumn("skipped", skipped)
            .groupBy(*group_keys, "skipped")
        )
        spans = spans.agg(
            F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
        )
        return self._with_excerpts(spans).select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its ``source``, ``doc_ids`` and ``texts``."""
        parts = sort_array(collect_list(struct("place", "row.doc_id", "row.text")))
        excerpts = self._with_excerpts(self._pieces(), "shard", "slot", "place")
        by_slot = excerpts.groupBy("shard", "slot", "row.source")
        return by_slot.agg(
            parts["doc_id"].alias("doc_ids"), parts["text"].alias("texts")
        )

    def _pieces(self) -> DataFrame:
        block_words = self.settings.block_words
        start = col("offset")
        end = col("offset") + col("size")
        block_ids = sequence(
            _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
        )
        doc_blocks = self.packed.filter("size > 0").withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * block_words
        low = greatest(start, block_start)
        high = least(end, block_start + col("block_size"))
        bounds = {
            "first_word": low - start,
            "n_words": high - low,
            "place": low - block_start,
        }
        return (
            doc_blocks.join(self.slots, ["stream", "block"])
            .withColumns(bounds)
            .filter("n_words > 0")
        )

    def _with_excerpts(self, spans: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each span with its ``extra_cols`` and its document's ``row``, with the text cut to the span."""
        spans_by_doc = spans.groupBy("identity", "offset", "size").agg(
            collect_list(struct("first_word", "n_words", *extra_cols)).alias(
                "stretches"
            )
        )
        rows = self.docs.select(
            _document_key().alias("identity"), struct("*").alias("row")
        )
        duplicates = self.packed.groupBy("identity").count().filter("count > 1")
        if duplicates.isEmpty():
            joined = spans_by_doc.join(rows, "identity")
        else:
            hot_keys = HotKeys.counted(
                duplicates, ["identity"], ceil(col("count") / ROWS_PER_SALT)
            )
            joined = hot_keys.join(spans_by_doc, rows.dropDuplicates(["identity"]))

        def is_partial(span: Column) -> Column:
            return span.n_words < col("size")

        def with_excerpt(span: Column) -> Column:
            words = F.slice(
                "words", (span.first_word + 1).cast("int"), span.n_words.cast("int")
            )
            excerpt = when(is_partial(span), array_join(words, "")).otherwise(
                col("row.text")
            )
            return span.withField("row", col("row").withField("text", excerpt))

        words = regexp_extract_all("row.text", lit(f"{NOT_BLANK}+{BLANK}*"), 0)
        # Explode a single-element array so that each text is tokenized once rather than once per span.
        words = explode(array(when(exists("stretches", is_partial), words)))
        return joined.withColumn("words", words).select(
            inline(transform("stretches", with_excerpt))
        )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join and grouping key."""
    return struct(col("source").cast("string").alias("source"))


def _document_key() -> Column:
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("digest")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the shortfall of capped sources by weight."""
    weight = coalesce("weight", lit(0.0))
    capacity = col("source_size") * config.max_epochs
    n_words, min_weight, max_weight = sources.agg(
        F.sum("source_size"), F.min(weight), F.max(weight)
    ).first()
    if min_weight is not None and not 0 <= min_weight <= max_weight < math.inf:
        raise ValueError("weights must be finite and not negative")
    # Cast to decimal so that sums do not depend on row order.
    weight = (weight / (max_weight or 1.0)).cast("decimal(28, 27)")
    scale = 0.0
    while True:
        is_capped = weight * scale > capacity
        totals = F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*totals).first()
        next_scale = (
            (config.share * n_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(weight * scale, capacity.cast("double"))
            )
        scale = next_scale


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's word ``quota``, block draw count (``n_draws``) and draw offset (``first_ticket``)."""

    def count_blocks(n_words: Column) -> Column:
        return _integer_divide(n_words + config.block_words - 1, config.block_words)

    quota = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    n_draws = _integer_divide(quota, source_size) * count_blocks(
        source_size
    ) + count_blocks(quota % source_size)
    quotas = sources.withColumns(
        {"quota": quota, "n_blocks": count_blocks(source_size), "size": n_draws}
    )
    offsets = with_offsets(quotas, xxhash64(isnull("source"), "source"))
    return offsets.withColumnsRenamed({"size": "n_draws", "offset": "first_ticket"})


def _sample_slot_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the ``count`` of slots that each ``stream`` fills in each ``shard``.

    Each block draw gets a global index (``ticket``), and a keyed permutation assigns the indexes to shards.
    This is a multinomial draw per shard, conditioned on every source meeting its overall target.
    """
    total_draws = sources.agg(F.sum("n_draws")).first()[0] or 0
    draws = explode_range(
        sources.select("stream", "first_ticket", "n_draws"), "n_draws", "draw"
    )
    indexed_draws = draws.withColumn("ticket", col("first_ticket") + col("draw"))
    permuted_index = swap_or_not_permute(
        col("ticket"), lit(total_draws), lit(config.seed)
    )
    return indexed_draws.groupBy(
        "stream", _integer_divide(permuted_index, config.shard_blocks).alias("shard")
    ).count()


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``stream``, ``epoch``, ``block`` and ``block_size`` to each ``shard`` and ``slot``.

    Only a source's last block, which ends each epoch, and its final draw can be partial.
    """
    counts = materialize(
        _sample_slot_counts(sources, config).withColumnRenamed("count", "size")
    )
    counts = with_offsets(counts, col("shard"), ["stream"]).join(
        broadcast_if_small(sources), "stream"
    )
    # Repartition before exploding: the counts are far fewer than the slots and would otherwise get too few tasks.
    counts = counts.repartition(get_shuffle_partitions(counts), "shard")
    draws = counts.withColumn(
        "draw", explode(sequence("offset", col("offset") + col("size") - 1))
    )

    block_words = config.block_words
    source_size = col("source_size")
    epoch = _integer_divide(col("draw"), col("n_blocks"))
    epoch_index = col("draw") % col("n_blocks")
    n_full_blocks = _integer_divide(source_size, block_words)
    permuted_block = swap_or_not_permute(
        epoch_index, n_full_blocks, xxhash64(lit(config.seed), "stream", epoch)
    )
    remaining_words = (
        least(source_size, col("quota") - epoch * source_size)
        - epoch_index * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(col("first_ticket") + col("draw"))
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        epoch.alias("epoch"),
        when(epoch_index < n_full_blocks, permuted_block)
        .otherwise(epoch_index)
        .alias("block"),
        least(remaining_words, lit(block_words)).alias("block_size"),
    )
