"""Tests that clustered table lookups match a full scan while reading a fraction of the data."""

import pytest
from pyspark.sql.functions import input_file_name

from shelfcast import Scope
from shelfcast.plans.lookups import series_store
from shelfcast.plans.series import series_lookup
from shelfcast.plans.trends import pair_drilldown
from shelfcast.sources import clustered
from shelfcast.sources.clustered import ClusteredTable
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.paths import SharedPath
from tests.inputs import edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_before_writing,
    collect_sorted,
    write_inputs,
    write_rows,
)

KEYS = ["shop_id", "item_id"]


@pytest.fixture(scope="module")
def sales(spark):
    """Return skewed sales where a third of the rows have the key (0, 0)."""
    return spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 50) AS shop_id",
        "if(id % 3 = 0, 0, nullif(id % 199, 9)) AS item_id",
        "id",
    )


@pytest.fixture(scope="module")
def table(spark, sales, tmp_path_factory):
    table_path = SharedPath(spark, str(tmp_path_factory.mktemp("clustered")))
    return ClusteredTable(table_path, KEYS).add(sales, "all", order=["id"])


def get_scan_metrics(df):
    """Execute the query and return the file, byte and row counts of its single file scan."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return [
        metrics.apply(name).value()
        for name in ("numFiles", "filesSize", "numOutputRows")
    ]


def test_point_lookup_reads_small_fraction_of_files_bytes_and_rows(table, sales):
    assert (
        collect_sorted(table.one(7, 11))
        == collect_sorted(sales.filter("shop_id = 7 AND item_id = 11"))
        != []
    )
    for scanned, total in zip(
        get_scan_metrics(table.one(7, 11)), get_scan_metrics(table.scan())
    ):
        assert 0 < scanned < total / 20


def test_hot_key_is_split_across_files_and_lookup_returns_all_rows(table):
    file_counts_df = table.one(0, 0).groupBy(input_file_name()).count()
    assert (
        sum(sizes := [count for _, count in file_counts_df.collect()]) == 30_000
        and max(sizes) < 16_000
    )


@pytest.mark.parametrize("max_named_keys", [4096, 2])
def test_batch_lookup_matches_semi_join_with_mixed_key_types(
    spark, table, sales, monkeypatch, max_named_keys
):
    monkeypatch.setattr(clustered, "MAX_NAMED_KEYS", max_named_keys)
    pairs = [(7, 11), (7, 11), (8, 12), (1, None), (-1, 5)]
    keys_df = create_literal_df(spark, pairs, "shop_id int, item_id smallint")
    assert collect_sorted(table.many(keys_df)) == collect_sorted(
        sales.join(keys_df, KEYS, "left_semi")
    )
    assert (len(table.many(keys_df).inputFiles()) < 12) == (max_named_keys > len(pairs))


def test_batch_lookup_above_key_limit_still_prunes_buckets(
    spark, table, monkeypatch, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    keys_df = create_literal_df(
        spark, [(7, 11), (8, 12), (9, 13)], "shop_id long, item_id long"
    )
    baseline_metrics = get_scan_metrics(table.many(keys_df))
    monkeypatch.setattr(clustered, "MAX_NAMED_KEYS", 2)
    assert (
        get_scan_metrics(table.many(keys_df)) == baseline_metrics
        and 0 < baseline_metrics[0] < get_scan_metrics(table.scan())[0] / 5
    )


def test_compaction_merges_small_segments_and_skips_large_segment(
    spark, sales, tmp_path
):
    table = ClusteredTable(SharedPath(spark, str(tmp_path)), KEYS).add(
        sales.filter("id < 9000"), "large"
    )
    batches = [sales.filter(f"id DIV 100 = {90 + i}") for i in range(6)]
    sizes = []
    for i, batch_df in enumerate(batches):
        sizes.append(
            sorted(
                segment.n_rows
                for segment in table.add(batch_df, str(i)).compact().segments()
            )
        )
    assert sizes == [
        [*small, 9000]
        for small in ([100], [200], [100, 200], [400], [100, 400], [200, 400])
    ]
    active_segments = {segment.folder.name for segment in table.segments()}
    # Corrupt the superseded segments so that any lookup that opens them fails.
    for file in tmp_path.rglob("*.parquet"):
        if file.parents[1].name not in active_segments:
            file.write_bytes(b"damaged")
    table.add(batches[0], "0")
    assert "delivery-large" in active_segments and collect_sorted(
        table.scan()
    ) == collect_sorted(sales.filter("id < 9600"))
    assert collect_sorted(table.one(0, 0), "id") == [(i,) for i in range(0, 9600, 3)]


def test_interrupted_compaction_leaves_table_unchanged(spark, sales, tmp_path):
    table = ClusteredTable(SharedPath(spark, str(tmp_path)), KEYS)
    table.add(sales.filter("id < 30"), "first").add(sales.filter("id < 30"), "second")
    with crash_before_writing("_layout"), pytest.raises(SimulatedCrash):
        table.compact()
    before_df = table.scan()
    assert len(table.segments()) == 2 and len(table.compact().segments()) == 1
    assert (
        collect_sorted(table.scan()) == collect_sorted(before_df)
        and before_df.count() == 60
    )


def test_incrementally_loaded_store_matches_full_scan(spark, odd, tmp_path):
    tables = edge_case_tables()
    output = str(tmp_path / "out")
    initial_data = write_inputs(
        tmp_path / "in", **tables | {"daily_sales": tables["daily_sales"][::3]}
    )
    paths = [tmp_path / str(i) / "sales.parquet" for i in (1, 2)]
    for i, path in enumerate(paths, start=1):
        write_rows(path, "daily_sales", tables["daily_sales"][i::3])
        result_df = series_store(
            spark, initial_data, output, deliveries=list(map(str, paths[:i]))
        )
    assert_same_rows(result_df, series_store(spark, odd))
    requests = {"forecast_requests": f"{odd}/forecast_requests.parquet"}
    lookup_df = series_lookup(spark, requests, store=f"{output}/series_store")
    assert_same_rows(lookup_df, series_lookup(spark, odd))


def test_appends_are_atomic_and_idempotent(spark, sales, tmp_path):
    table = ClusteredTable(SharedPath(spark, str(tmp_path)), KEYS).add(
        sales.filter("id < 9000"), "first"
    )
    batch_df = sales.filter("id BETWEEN 9000 AND 9008")
    with crash_before_writing("_layout"), pytest.raises(SimulatedCrash):
        table.add(batch_df, "second")
    assert table.one(0, 0).count() == 3000
    assert (
        table.add(batch_df, "second").add(batch_df, "second").one(0, 0).count() == 3003
    )
    assert table.one(None, 0).isEmpty() and table.scan().count() == 9009
    with pytest.raises(ValueError, match="other columns"):
        table.add(batch_df.drop("id"), "third")


def test_store_is_reused_for_lookups_and_drilldowns_with_any_threshold(
    spark, odd, tmp_path
):
    series_store(spark, odd, str(tmp_path))
    result_df = series_store(
        spark, odd, str(tmp_path), scope=Scope(threshold=501), shop_id=2, item_id=10
    )
    assert all("series_store" in path for path in result_df.inputFiles())
    assert (500,) in collect_sorted(result_df, "item_cnt_day")
    for pair in ({}, {"shop_id": 31, "item_id": 11}):
        drilldown_df = pair_drilldown(
            spark, {}, store=f"{tmp_path}/series_store", **pair
        )
        assert_same_rows(drilldown_df, pair_drilldown(spark, odd, **pair))
