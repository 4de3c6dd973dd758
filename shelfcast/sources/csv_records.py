"""Parse multiline CSV files in parallel, with one task per file split.

Whether a newline ends a record depends on the parity of all preceding field quotes, which a task that
starts mid-file cannot know. Each split is therefore scanned speculatively from both start states: 0 (outside
a quoted field) and 1 (inside). A prefix scan over the per-split results then resolves the actual start states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.sources.scratch import materialize

_STATES = (0, 1)
_SPLIT = ["file_name", "split_start"]

# A quote is only special when it opens a field or closes a quoted one, so ``5" disk`` is plain text.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"


def join_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records, returning ``file_name``, a zero-based ``record_no`` and ``record``.

    ``lines`` must hold ``raw_line``, split on LF only, with its file name and position. Only multiline
    records are grouped by record number. Raises ``ValueError`` if a file ends inside a quoted field.
    """
    line = col("raw_line")
    split_window = _cumulative_window(_SPLIT, "scan_order")
    ends_in_quotes = [
        line.rlike(_UNCLOSED_QUOTE_PATTERN),
        concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
    ]
    transitions = {
        f"after_{s}": when(line.contains('"'), ends_in_quotes[s].cast("int")).otherwise(
            s
        )
        for s in _STATES
    }
    record_counts = {
        f"n_ended_{s}": F.sum(1 - col(f"after_{s}")).over(split_window) for s in _STATES
    }
    start_states = {f"before_{s}": _lag(f"after_{s}", s, split_window) for s in _STATES}
    scanned_df = materialize(
        _compose_transitions(lines.withColumns(transitions), split_window).withColumns(
            record_counts | start_states
        )
    )

    resolved_df = scanned_df.join(
        broadcast_if_small(_resolve_split_states(scanned_df)), _SPLIT
    )
    record_no = (
        col("n_earlier") + _select_by_state("n_ended") - (1 - _select_by_state("after"))
    )
    is_single_line = _select_by_state("before") + _select_by_state("after") == 0
    numbered_df = resolved_df.withColumn("record_no", record_no)
    sorted_lines = sort_array(collect_list(struct("split_start", "scan_order", line)))[
        "raw_line"
    ]
    multiline_df = (
        numbered_df.filter(~is_single_line)
        .groupBy("file_name", "record_no")
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        numbered_df.filter(is_single_line)
        .select("file_name", "record_no", line)
        .union(multiline_df)
    )
    without_trailing_cr = when(
        line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    return records_df.select(
        "file_name", "record_no", without_trailing_cr.alias("record")
    )


def parse_record_fields(record: Column) -> Column:
    """Split a record into an array of strings. An unquoted empty field is null; ``""`` is an empty string."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_quoted = field.startswith('"') & field.rlike(rf'\A{_OPEN_FIELD_PATTERN}"\z')
        return when(is_quoted, unescaped).when(field != "", field)

    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(
        when(record.contains('"'), quote_aware_fields).otherwise(split(record, ",")),
        unquote_field,
    )


def _resolve_split_states(scanned_df: DataFrame) -> DataFrame:
    """Return each split's actual start ``state`` and the number of records that end before it."""
    scan_result = struct(
        *(f"{name}_{s}" for name in ("after", "n_ended") for s in _STATES)
    )
    splits_df = scanned_df.groupBy(_SPLIT).agg(
        max_by(scan_result, "scan_order").alias("last")
    )
    file_window = _cumulative_window(["file_name"], "split_start")
    states_df = _compose_transitions(splits_df.select(*_SPLIT, "last.*"), file_window)
    states_df = states_df.withColumn("state", _lag("after_0", 0, file_window))
    record_offset = F.sum(_select_by_state("n_ended")).over(
        file_window
    ) - _select_by_state("n_ended")
    states_df = materialize(
        states_df.select(*_SPLIT, "state", "after_0", record_offset.alias("n_earlier"))
    )
    final_states_df = states_df.groupBy("file_name").agg(
        max_by("after_0", "split_start").alias("state")
    )
    if unclosed := final_states_df.filter("state = 1").first():
        raise ValueError(f"{unclosed.file_name} ends inside a quoted field")
    return states_df.drop("after_0")


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``after_*`` state transition with the cumulative transition over ``window``.

    A transition preserves the state, flips it or, on a stray quote, resets it to a constant. The result is
    the state at the last reset (or the start state if there was none) plus the flips since, modulo 2.
    """
    from_outside, from_inside = (col(f"after_{s}") for s in _STATES)
    with_flips_df = transitions_df.withColumn(
        "n_flips", count_if(from_outside > from_inside).over(window)
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("n_flips")), True
    ).over(window)
    end_states = {
        f"after_{s}": (coalesce(last_reset, lit(s)) + col("n_flips")) % 2
        for s in _STATES
    }
    return with_flips_df.withColumns(end_states).drop("n_flips")


def _cumulative_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _lag(col_name: str, default: int, window: WindowSpec) -> Column:
    return lag(col_name, default=default).over(window.rowsBetween(-1, -1))


def _select_by_state(prefix: str) -> Column:
    """Select ``<prefix>_0`` or ``<prefix>_1`` according to the split's actual start ``state``."""
    return when(col("state") == 0, col(f"{prefix}_0")).otherwise(col(f"{prefix}_1"))
