"""Test preference formatting against a turn-by-turn reference renderer. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from shelfcast.llm import preferences
from shelfcast.llm.preferences import (
    MAX_ROW_BYTES,
    ChatTemplate,
    union_sides,
    format_preferences,
)
from shelfcast.llm.queries import preference_pairs
from shelfcast.sources.literals import create_literal_df
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import rows_per_partition, collect_sorted


def turns(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def get_ordered_messages(rows, conv_id):
    unique_turns = {
        (-1 if turn is None else turn, role or "unknown", text or "")
        for key, turn, role, text in rows
        if key == conv_id
    }
    return [message for _, *message in sorted(unique_turns)]


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_formats_prompt_completions_and_loss_masks(spark):
    prompt = [(1, 0, "user", "Hi"), (1, 1, "bot", "Yes?"), (1, 2, "user", "2+2")]
    chosen = turns(
        spark, [*prompt, (1, 3, "bot", "4"), (1, 4, "user", "Ta"), (1, 5, "bot", "😀]")]
    )
    rejected = turns(spark, [*prompt, (1, 3, "bot", "5"), (1, 4, "user", "Ta")])
    pair = format_preferences(
        union_sides(chosen, rejected),
        ChatTemplate("[", ":", "]", "", trained_role="bot"),
    ).first()
    assert pair[:6] == (1, 0, False, "paired", 3, "[user:Hi][bot:Yes?][user:2+2]")
    assert (pair.chosen, pair.chosen_mask) == (
        "[bot:4][user:Ta][bot:😀]]",
        [(5, 7), (21, 24)],
    )
    assert (pair.rejected, pair.rejected_mask) == ("[bot:5][user:Ta]", [(5, 7)])


def test_turn_numbers_only_affect_order_within_each_side(spark):
    chosen = [
        (1, 1000, "user", "Hi"),
        (1, 2000, "bot", "Yes"),
        (2, 0, "user", "Hi"),
        (2, 1, "bot", "Yes"),
    ]
    rejected = [(1, 1, "user", "Hi"), (1, 2, "bot", "No"), (2, 5, "user", "Hi")]
    sides_df = union_sides(turns(spark, chosen), turns(spark, rejected))
    pairs_df = format_preferences(sides_df, ChatTemplate("[", ":", "]", ""))
    assert collect_sorted(
        pairs_df, "conv_id", "status", "prompt", "chosen", "rejected"
    ) == [
        (1, "paired", "[user:Hi]", "[bot:Yes]", "[bot:No]"),
        (2, "one_sided", "[user:Hi]", "[bot:Yes]", ""),
    ]


def edge_case_conversations():
    rng = random.Random(6)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "b é", "", None, "<|im_end|>\n"]
    chosen = [
        (
            rng.randrange(60),
            rng.choice([None, *range(10)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(400)
    ]
    chosen += [(70, turn, roles[turn % 2], "long") for turn in range(200)] + [
        (None, 0, "user", "lost")
    ]
    rejected = [
        (*row[:3], "other") if rng.random() < 0.1 else row
        for row in chosen
        if rng.random() < 0.95
    ]
    return [*chosen, (80, 0, "assistant", "x" * 300_000), *chosen[:30]], rejected


def assert_split_at_longest_common_prefix(result, chosen, rejected, parse_spans=list):
    assert {row.conv_id for row in result} == {row[0] for row in chosen} - {None}
    for conv_id in {row.conv_id for row in result}:
        parts = sorted(row for row in result if row.conv_id == conv_id)
        sides = {
            "chosen": get_ordered_messages(chosen, conv_id),
            "rejected": get_ordered_messages(rejected, conv_id),
        }
        prefix = commonprefix(list(sides.values()))
        status = ["identical", "one_sided", "paired"][
            sum(messages != prefix for messages in sides.values())
        ]
        assert {row.status for row in parts} == {status}
        assert [row.is_continued for row in parts] == [True] * (len(parts) - 1) + [
            False
        ]
        assert sum(row.n_prompt_turns for row in parts) == len(prefix)
        assert "".join(row.prompt for row in parts) == render_chatml(prefix)
        for side, messages in sides.items():
            completion = messages[len(prefix) :]
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            targets = [
                row[side][start:end]
                for row in parts
                for start, end in parse_spans(row[f"{side}_mask"])
            ]
            assert targets == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


@pytest.mark.parametrize("row_bytes", [MAX_ROW_BYTES, 700])
def test_rows_concatenate_to_longest_common_prefix_and_completions(
    spark, row_bytes, monkeypatch
):
    monkeypatch.setattr(preferences, "_LANE_TURNS", 7)
    side_dfs = (
        with_conflicting_columns(turns(spark, rows))
        for rows in edge_case_conversations()
    )
    null_side_df = turns(spark, [(90, 0, "user", "lost")]).selectExpr(
        "*", "NULL AS side"
    )
    input_df = with_conflicting_columns(union_sides(*side_dfs).union(null_side_df))
    result = format_preferences(input_df, row_bytes=row_bytes).collect()
    assert_split_at_longest_common_prefix(result, *edge_case_conversations())
    assert any(row.is_continued for row in result) == (row_bytes < MAX_ROW_BYTES)


def test_skewed_conversation_with_tied_turns_spreads_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    side_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS conv_id",
        "bigint(NULL) AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    hot_key_df = format_preferences(
        union_sides(side_df, side_df), row_bytes=50_000
    ).filter("conv_id = -1")
    sizes = rows_per_partition(
        hot_key_df.selectExpr("explode(sequence(1, n_prompt_turns))")
    )
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / 3


def test_query_matches_reference_and_sql(spark, tmp_path):
    def parse_spans(mask):
        return [map(int, span.split(":")) for span in mask.split(",") if span]

    union_sides(
        *(turns(spark, rows) for rows in edge_case_conversations())
    ).write.parquet(f"{tmp_path}/preferences.parquet")
    assert_split_at_longest_common_prefix(
        preference_pairs(spark, str(tmp_path)).collect(),
        *edge_case_conversations(),
        parse_spans,
    )
    assert_matches_sql(spark, preference_pairs, str(tmp_path))


def test_empty_input_returns_no_pairs(spark):
    assert (
        collect_sorted(
            format_preferences(union_sides(turns(spark, []), turns(spark, [])))
        )
        == []
    )
