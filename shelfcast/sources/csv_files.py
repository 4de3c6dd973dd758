"""Read and write CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.sources.csv_records import join_records, parse_record_fields
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import SchemaError, csv_name
from shelfcast.sources.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sorting by these columns restores a file's original row order.
FILE_POSITION_COLUMNS = ["split_start", "scan_order"]


def read_csv(
    path: SharedPath, schema: StructType, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, matching columns by name.

    Columns in ``schema`` get their declared type and the rest are strings. ``*_name`` values may span
    lines, and large files are still split across tasks. Fails on a missing column, a mismatched header
    or an unparseable value, so use the ingest jobs for files that may be malformed. With a
    ``stream_reader``, the directory is read as a stream and multiline records are not supported.
    """
    header = path.spark.read.csv(str(path), header=True, **_CSV_OPTIONS).columns
    declared_fields = {csv_name(field.name): field for field in schema}
    if missing := [name for name in declared_fields if name not in header]:
        raise SchemaError(f"the header of {path} lacks {', '.join(missing)}")
    fields = [
        declared_fields.get(name, StructField(name, StringType())) for name in header
    ]
    column_names = [field.name for field in fields]
    if not stream_reader and any(name.endswith("_name") for name in schema.names):
        non_string_fields = [
            field for field in fields if field.dataType != StringType()
        ]
        casts = {
            field.name: nullif(field.name, lit("")).cast(field.dataType)
            for field in non_string_fields
        }
        return materialize(
            _read_by_splits(path, header).toDF(*column_names).withColumns(casts)
        )
    file_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header, fields)]
    )
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        **_CSV_OPTIONS,
    }
    return (
        (stream_reader or path.spark.read)
        .csv(str(path), file_schema, **options)
        .toDF(*column_names)
    )


def _read_by_splits(path: SharedPath, header: list[str]) -> DataFrame:
    """Parse records into string columns, skipping each file's header and blank lines."""
    lines_df = with_file_position(path.spark.read.text(str(path), lineSep="\n"))
    records_df = join_records(lines_df.withColumnRenamed("value", "raw_line")).filter(
        col("record") != ""
    )
    fields = col("fields")
    is_header = col("record_no") == 0
    parsed_df = records_df.withColumn(
        "fields", explode(array(parse_record_fields(col("record"))))
    )
    matches_header = when(is_header, fields == lit(header)).otherwise(
        size(fields) == len(header)
    )
    error_message = format_string(
        "record %d of %s does not fit the header", "record_no", "file_name"
    )
    validated_df = parsed_df.filter(
        when(matches_header, ~is_header).otherwise(raise_error(error_message))
    )
    return validated_df.select(*(fields[i] for i in range(len(header))))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``FILE_POSITION_COLUMNS``. Must be applied directly to a file scan."""
    metadata_cols = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return df.withColumns(
        dict(zip(["file_name", *FILE_POSITION_COLUMNS], metadata_cols))
    )


def read_lines(path: SharedPath) -> DataFrame:
    """Read each line of a directory's files as an unparsed ``raw_line``, with its file name and position."""
    return with_file_position(path.spark.read.text(str(path))).withColumnRenamed(
        "value", "raw_line"
    )


def write_csv(df: DataFrame, path: SharedPath) -> None:
    """Write a new directory of CSV files in parallel, each with a header."""
    df.toDF(*map(csv_name, df.columns)).write.csv(
        str(path), header=True, **_CSV_OPTIONS
    )


def write_single_csv(df: DataFrame, path: SharedPath, order_by: str) -> None:
    """Write a single new CSV file with one header, sorted ascending by ``order_by``.

    Executors write sorted, range-partitioned part files, which are then concatenated in order.
    """
    with path.workspace() as parts_dir, path.staged() as staging_path:
        df.orderBy(order_by).write.csv(str(parts_dir), **_CSV_OPTIONS)
        part_files = sorted(parts_dir.children(), key=_parse_part_number)
        (parts_dir / "header").write_bytes(
            ",".join(map(csv_name, df.columns)).encode() + b"\n"
        )
        staging_path.write_joined([parts_dir / "header", *part_files])


def _parse_part_number(part: SharedPath) -> int:
    return int(part.name.split("-")[1])
