"""Input readers and crash-safe, idempotent output writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast import Month, Scope
from shelfcast.operators.audit import accepted_sales, rejected_sales
from shelfcast.plans.ingest import csv_export, sales_csv_ingest
from shelfcast.plans.preparation import enriched_daily_sales
from shelfcast.plans.requests import forecast_file_export
from shelfcast.plans.trends import trend_forecast, trend_forecast_backfill
from shelfcast.sources import keyed_tables
from shelfcast.sources.csv_files import write_single_csv
from shelfcast.sources.keyed_tables import KeyedTables
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.scratch import materialize, scratch_folder
from shelfcast.sources.tables import Tables
from tests.inputs import SALES, SALES_FILES, edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_before_writing,
    collect_sorted,
    write_inputs,
)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_csv_reader_resolves_columns_by_name_and_preserves_text(spark, tmp_path):
    text = 'shop_name,note,shop_id\n"ТЦ ""Заря"", 5",x,2\n a\\b ,,3\n'
    (tmp_path / "shops.csv").write_text(text, encoding="utf-8-sig")
    assert collect_sorted(Tables(spark, str(tmp_path))["shops"]) == [
        (2, 'ТЦ "Заря", 5'),
        (3, " a\\b "),
    ]


def test_missing_input_column_or_table_raises(spark, odd, tmp_path):
    (tmp_path / "shops.csv").write_text("shop_id\n1\n")
    with pytest.raises(SchemaError, match="shop_name"):
        Tables(spark, str(tmp_path))["shops"]
    with pytest.raises(SchemaError, match="shop_id, shop_name"):
        Tables(spark, {"shops": f"{odd}/products.parquet"})["shops"]
    with pytest.raises(FileNotFoundError, match="products"):
        Tables(spark, str(tmp_path))["products"]


def test_csv_and_parquet_inputs_produce_same_result(spark, odd, tmp_path):
    csv_export(spark, odd, str(tmp_path))
    from_csv_df = enriched_daily_sales(spark, f"{tmp_path}/csv_export")
    assert_same_rows(from_csv_df, enriched_daily_sales(spark, odd))


def test_csv_round_trip_preserves_product_names(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        "two\nlines",
        "two\r\nlines\r",
        '"',
        '""',
        "a,b\\",
        "null",
        "#1",
    ]
    products = [(item_id, name, item_id or None) for item_id, name in enumerate(names)]
    csv_export(spark, write_inputs(tmp_path / "in", products=products), str(tmp_path))
    assert (
        collect_sorted(Tables(spark, f"{tmp_path}/csv_export")["products"]) == products
    )


def test_every_raw_row_is_either_accepted_or_rejected(spark, odd, tmp_path):
    enriched_daily_sales(spark, odd, str(tmp_path))
    routed_df = spark.read.parquet(f"{tmp_path}/enriched_daily_sales/sales")
    accepted_df = accepted_sales(routed_df)
    rejected_df = rejected_sales(routed_df)
    assert "term_мега" in accepted_df.columns
    assert accepted_df.count() + rejected_df.count() == len(
        edge_case_tables()["daily_sales"]
    )
    assert ("31.04.2014", "bad_date") in collect_sorted(
        rejected_df, "sale_date", "reason"
    )


def test_ingest_from_files_matches_ingest_from_lines_table(
    spark, odd, tmp_path, configure
):
    (tmp_path / "in").mkdir()
    for name, lines in SALES_FILES.items():
        (tmp_path / "in" / name).write_text("\r\n".join(lines), encoding="utf-8")
    sales_csv_ingest(spark, odd, f"{tmp_path}/lines")
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    sales_csv_ingest(spark, {}, f"{tmp_path}/files", files=f"{tmp_path}/in")
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    from_lines_df, from_files_df = (
        spark.read.parquet(f"{tmp_path}/{output}/sales_csv_ingest/lines").drop(
            "line_id", "file_name"
        )
        for output in ("lines", "files")
    )
    assert_same_rows(from_files_df, from_lines_df)
    quarantined_df = from_files_df.filter("outcome = 'quarantined'")
    assert (7, "30.02.2013,0,2,10,1,1", "bad_date") in collect_sorted(
        quarantined_df, "line_no", "raw_line", "status"
    )


def test_single_csv_concatenates_range_partitions_in_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).repartition(4).selectExpr("id", "id / 7 AS value")
    write_single_csv(df, SharedPath(spark, f"{tmp_path}/all.csv"), order_by="id")
    header, *lines = (tmp_path / "all.csv").read_text().splitlines()
    assert header == "ID,value"
    assert [tuple(map(float, line.split(","))) for line in lines] == [
        (n, n / 7) for n in range(500)
    ]


def test_part_files_are_merged_with_native_concat_when_supported(spark, tmp_path):
    parts = [SharedPath(spark, f"{tmp_path}/{name}") for name in "abcd"]
    for part, content in zip(parts, [b"one ", b"", b"two ", b"three"]):
        part.write_bytes(content)
    target = SharedPath(spark, f"{tmp_path}/joined")
    target._fs = target._fs.getRawFileSystem()
    assert target._can_splice()
    target.write_joined(parts)
    assert (tmp_path / "joined").read_bytes() == b"one two three"


def test_export_without_requests_writes_header_only(spark, tmp_path):
    assert forecast_file_export(
        spark, write_inputs(tmp_path / "in"), str(tmp_path)
    ).isEmpty()
    assert (
        tmp_path / "forecast_file_export/forecast.csv"
    ).read_text() == "ID,item_cnt_month\n"


def test_rerun_after_crash_writes_complete_output_once(spark, odd, tmp_path):
    with crash_before_writing("_run.json"), pytest.raises(SimulatedCrash):
        trend_forecast(spark, odd, str(tmp_path))
    assert not list(tmp_path.iterdir())
    forecast_df = trend_forecast(spark, odd, str(tmp_path))
    exported_df = spark.read.csv(
        f"{tmp_path}/trend_forecast/forecast.csv", header=True, inferSchema=True
    )
    assert exported_df.columns == ["ID", "item_cnt_month"]
    assert collect_sorted(exported_df) == collect_sorted(
        forecast_df, "id", "item_cnt_month"
    )
    mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(trend_forecast(spark, odd, str(tmp_path)), forecast_df)
    assert get_file_mtimes(tmp_path) == mtimes


def test_output_from_different_run_is_not_reused_or_overwritten(spark, tmp_path):
    data = write_inputs(tmp_path / "in", daily_sales=SALES)
    output = tmp_path / "out"
    trend_forecast(spark, data, str(output))
    mtimes = get_file_mtimes(output)
    with pytest.raises(FileExistsError):
        trend_forecast(spark, data, str(output), scope=Scope(threshold=5))
    write_inputs(tmp_path / "in", daily_sales=SALES[:3])
    with pytest.raises(FileExistsError):
        trend_forecast(spark, data, str(output))
    assert get_file_mtimes(output) == mtimes


def test_resumed_backfill_skips_completed_months(spark, odd, tmp_path):
    backfill_dir = tmp_path / "trend_forecast_backfill"
    with crash_before_writing("201511"), pytest.raises(SimulatedCrash):
        trend_forecast_backfill(spark, odd, str(tmp_path), first_target=Month(2015, 10))
    assert [month_dir.name for month_dir in backfill_dir.iterdir()] == ["201510"]
    mtimes = get_file_mtimes(backfill_dir)
    resumed_df = trend_forecast_backfill(spark, odd, str(tmp_path))
    assert get_file_mtimes(backfill_dir / "201510") == mtimes
    assert_same_rows(resumed_df, trend_forecast_backfill(spark, odd))


@pytest.mark.parametrize("base_rows", [3, 20_000])
def test_upsert_keeps_latest_value_per_key_across_compaction(
    spark, tmp_path, monkeypatch, base_rows
):
    monkeypatch.setattr(keyed_tables, "MAX_CHANGE_FOLDERS", 2)
    table_dir = SharedPath(spark, str(tmp_path))
    expected = {}
    for step, keys in enumerate(
        [range(base_rows), [1, None], [-1], [1, 2], [None], [-1, 0]]
    ):
        updates = dict.fromkeys(keys, step)
        updates_df = create_literal_df(spark, updates.items(), "key int, value int")
        KeyedTables(table_dir, {"values": ["key"]}).upsert(values=updates_df)
        expected |= updates
    actual = KeyedTables(table_dir)["values"].collect()
    assert len(actual) == len(expected) and dict(actual) == expected


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
