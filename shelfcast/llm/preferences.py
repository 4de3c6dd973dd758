"""Format preference pairs as a shared prompt and two completions with loss masks, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.offsets import compute_bucket_offsets, exclusive_running_sum
from shelfcast.llm.texts import or_empty, running_sums
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.numbering import with_row_number
from shelfcast.sources.scratch import materialize

SIDES = ["chosen", "rejected"]

# Pairs above this size (about a million tokens) are split across multiple rows.
MAX_ROW_BYTES = 4 << 20

# Per-turn overhead in bytes on top of role and text, and the number of turns per running-sum bucket.
_TURN_BYTES, _LANE_TURNS = 64, 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered turns: spans covering each ``trained_role`` text and its ``closing``.

        Spans are computed from lengths rather than by searching, so special tokens in the text cannot shift them.
        """
        end_offsets = running_sums(
            transform(turns, lambda turn: length(self._render_turn(turn)))
        )

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - len(self.closing) - length(turn.text)
            return when(
                turn.role == self.trained_role,
                struct(start.alias("start"), end.alias("end")),
            )

        return array_compact(zip_with(turns, end_offsets, build_span))

    def _render_turn(self, turn: Column) -> Column:
        suffix = lit(self.closing + self.separator)
        return concat(
            lit(self.opening), turn.role, lit(self.after_role), turn.text, suffix
        )


def union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the chosen and rejected turns, adding the ``side`` column that ``format_preferences`` expects."""
    columns = ["conv_id", "turn", "role", "text"]
    side_dfs = (
        df.select(*columns, lit(side).alias("side"))
        for side, df in zip(SIDES, (chosen, rejected))
    )
    return DataFrame.union(*side_dfs)


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Build a preference pair per ``conv_id`` from rows with ``side``, ``turn``, ``role`` and ``text``.

    Turn numbers are only used to order turns within a side. The longest common prefix of turns, compared
    by role and text, is rendered once as ``prompt`` and is never trained on. The remaining turns are rendered
    as ``chosen`` and ``rejected``, with loss masks ``chosen_mask`` and ``rejected_mask`` given as
    end-exclusive code point spans. The output also has ``n_prompt_turns`` and a ``status``: ``paired``,
    ``one_sided`` (one completion is empty) or ``identical`` (both are empty).

    Each pair is one row with ``first_turn`` 0, unless it exceeds ``row_bytes``. Larger pairs are split
    at turn boundaries, with ``is_continued`` set on all rows but the last; concatenating a column in
    ``first_turn`` order reconstructs its full text.

    Null text is treated as empty, a null role becomes the template's ``unknown_role``, and a null turn number
    sorts first. Ties on turn number are broken by role and text, and exact duplicates are removed. Rows with
    a null ``conv_id``, or whose side is neither chosen nor rejected, are dropped. Text is never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    role = coalesce("role", lit(template.unknown_role)).alias("role")
    message = struct(role, or_empty("text").alias("text")).alias("said")
    valid_df = turns_df.filter(isnotnull("conv_id") & col("side").isin(SIDES))
    messages_df = valid_df.select("conv_id", "side", col("turn").cast("long"), message)
    sizes_df = messages_df.groupBy("conv_id").agg(
        F.sum(_turn_size_bytes(col("said"))).alias("size")
    )
    oversized_ids_df = materialize(
        sizes_df.filter(col("size") > row_bytes).select("conv_id")
    )
    if oversized_ids_df.isEmpty():
        pairs_df = _build_pairs(messages_df)
    else:
        regular_df, oversized_df = (
            balanced_join(messages_df, oversized_ids_df, ["conv_id"], how)
            for how in ("anti", "semi")
        )
        pairs_df = _build_pairs(regular_df).unionByName(
            _build_chunked_pairs(oversized_df, row_bytes)
        )

    n_shared = expr("int(greatest(least(fork - first_turn, size(chosen)), 0))")
    turn_slices = {
        f"{side}_turns": F.slice(side, n_shared + 1, size(side)) for side in SIDES
    }
    turn_slices["prompt_turns"] = F.slice("chosen", 1, n_shared)
    n_completions = sum((col(f"n_{side}") > col("fork")).cast("int") for side in SIDES)
    return pairs_df.withColumns(turn_slices).select(
        "conv_id",
        "first_turn",
        "is_continued",
        lit(["identical", "one_sided", "paired"])[n_completions].alias("status"),
        size("prompt_turns").alias("n_prompt_turns"),
        *(
            template.render(col(f"{part}_turns")).alias(part)
            for part in ["prompt", *SIDES]
        ),
        *(template.mask(col(f"{side}_turns")).alias(f"{side}_mask") for side in SIDES),
    )


def _turn_size_bytes(message: Column) -> Column:
    return (
        octet_length(message.text).cast("long")
        + octet_length(message.role)
        + _TURN_BYTES
    )


def _build_pairs(messages_df: DataFrame) -> DataFrame:
    """Return one row per pair with both turn arrays, their lengths and ``fork``, the first index where they differ.

    Each side references its turns by digest, so a turn shared by both sides is shuffled only once.
    """
    digest = xxhash64(isnull("turn"), "turn", "said").alias("digest")
    conversations_df = messages_df.groupBy("conv_id").agg(
        sort_array(
            collect_set(struct(digest, struct("turn", "said").alias("own")))
        ).alias("turns"),
        sort_array(collect_set(struct(digest, "side"))).alias("uses"),
    )

    # Both arrays are sorted by digest, so a running count of digest changes gives each reference's index in turns.
    def is_new_digest(ref: Column, index: Column) -> Column:
        return (~ref.digest.eqNullSafe(get("uses", index - 1).digest)).cast("int")

    def get_side_turns(side: str) -> Column:
        def resolve_turn(ref: Column, turn_index: Column) -> Column:
            return when(ref.side == side, element_at("turns", turn_index).own)

        return sort_array(array_compact(zip_with("uses", "numbers", resolve_turn)))[
            "said"
        ].alias(side)

    indexed_df = conversations_df.withColumn(
        "numbers", running_sums(transform("uses", is_new_digest))
    )
    turn_matches = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    return indexed_df.select("conv_id", *map(get_side_turns, SIDES)).withColumns(
        {
            "first_turn": lit(0).cast("long"),
            "is_continued": lit(False),
            "fork": array_position(array_append(turn_matches, False), False) - 1,
            **{f"n_{side}": size(side) for side in SIDES},
        }
    )


def _build_chunked_pairs(messages_df: DataFrame, row_bytes: int) -> DataFrame:
    """Chunked variant of ``_build_pairs``. Turns are ranked by a distributed sort, so no task holds a whole pair."""
    ranked_df = with_row_number(
        materialize(messages_df.distinct()), messages_df.columns, "rank"
    )
    min_ranks_df = materialize(
        ranked_df.groupBy("conv_id", "side").agg(F.min("rank").alias("first"))
    )
    indexed_df = balanced_join(ranked_df, min_ranks_df, ["conv_id", "side"]).withColumn(
        "place", expr("rank - first")
    )
    pivot_cols = (
        F.max(when(col("side") == side, col("said"))).alias(side) for side in SIDES
    )
    aligned_df = indexed_df.groupBy("conv_id", "place").agg(
        *pivot_cols, F.sum(_turn_size_bytes(col("said"))).alias("size")
    )
    aligned_df = materialize(
        aligned_df.withColumn("lane", expr(f"place DIV {_LANE_TURNS}"))
    )

    mismatch_index = when(~col("chosen").eqNullSafe(col("rejected")), col("place"))
    turn_counts = [count(side).alias(f"n_{side}") for side in SIDES]
    divergence_df = aligned_df.groupBy("conv_id").agg(
        coalesce(F.min(mismatch_index), count("*")).alias("fork"), *turn_counts
    )
    bucket_offsets_df = materialize(
        compute_bucket_offsets(aligned_df, ["conv_id"]).join(divergence_df, "conv_id")
    )
    offset = col("lane_start") + exclusive_running_sum(
        col("size"), ["conv_id", "lane"], ["place"]
    )
    assigned_df = aligned_df.join(bucket_offsets_df, ["conv_id", "lane"]).withColumn(
        "part", floor(offset / row_bytes)
    )
    chunks_df = assigned_df.groupBy(*divergence_df.columns, "part").agg(
        sort_array(collect_list(struct("place", *SIDES))).alias("turns"),
        F.min("place").alias("first_turn"),
    )
    return chunks_df.select(
        *divergence_df.columns,
        "first_turn",
        expr(
            "first_turn + size(turns) < greatest(n_chosen, n_rejected) AS is_continued"
        ),
        *(array_compact(f"turns.{side}").alias(side) for side in SIDES),
    )
