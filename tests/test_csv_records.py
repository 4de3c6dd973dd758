"""Tests for reading multiline CSV records across input splits, using synthetic names and corruption."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from shelfcast.plans.ingest import catalog_file_export
from shelfcast.sources import csv_files
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.schemas import PRODUCTS
from tests.support import (
    get_physical_plan,
    rows_per_partition,
    collect_sorted,
    write_inputs,
)

HEADER = "item_id,item_name,item_category_id"


def make_edge_case_products(count):
    rng = random.Random(0)
    parts = [
        "kit",
        "чай",
        "😀",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\0",
        "￿",
        '\n1,"x",2\n',
    ]
    names = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]
    names += [None, HEADER, "a line without any quote\n" * 2000, "x" * 20_000]
    rng.shuffle(names)
    return [(item, name, item % 7 or None) for item, name in enumerate(names)]


def read_by_splits(spark, path):
    return read_csv(SharedPath(spark, str(path)), PRODUCTS)


def test_large_file_is_read_in_parallel_and_round_trips_exactly(
    spark, tmp_path, configure, monkeypatch
):
    products = make_edge_case_products(8000)
    join_records = csv_files.join_records
    scans = []
    data = write_inputs(tmp_path / "in", products=products)
    catalog_file_export(spark, data, str(tmp_path))
    monkeypatch.setattr(
        csv_files,
        "join_records",
        lambda lines: scans.append(lines) or join_records(lines),
    )
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    result_df = catalog_file_export(spark, data, str(tmp_path))
    assert (tmp_path / "catalog_file_export/products.csv").is_file() and len(
        rows_per_partition(scans[0])
    ) > 30
    assert collect_sorted(result_df) == products and "Python" not in get_physical_plan(
        result_df
    )


@pytest.mark.parametrize(
    "quoting, ending", [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_parsing_external_files_matches_python_csv_reader(
    spark, tmp_path, configure, quoting, ending
):
    for name, encoding in (("first.csv", "utf-8-sig"), ("second.csv", "utf-8")):
        with open(tmp_path / name, "w", newline="", encoding=encoding) as file:
            file.write(
                f'item_name,item_id,item_category_id{ending}5" disk,-1,{ending}{ending}'
            )
            rows = (
                (text, item, category)
                for item, text, category in make_edge_case_products(150)
            )
            csv.writer(file, quoting=quoting, lineterminator=ending).writerows(rows)
            file.write('last "word,-2,3')
    with open(tmp_path / "second.csv", newline="", encoding="utf-8") as file:
        _, *expected = filter(None, csv.reader(file))
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    result_df = read_by_splits(spark, tmp_path)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    actual = [
        ["" if value is None else str(value) for value in row]
        for row in result_df.collect()
    ]
    assert sorted(actual) == sorted(2 * expected) and len(expected) == 156


@pytest.mark.parametrize(
    "text, complaint",
    [
        (f'{HEADER}\n1,"never closed,2\n2,b,3\n', "ends inside"),
        (f"{HEADER}\n1,a\n", "record 1 of"),
        ("item_name,item_id,item_category_id\na,1,2\n", "record 0 of"),
    ],
)
def test_malformed_file_fails_job(spark, tmp_path, text, complaint):
    (tmp_path / "sound.csv").write_text(f"{HEADER}\n" + "5,five,6\n" * 20)
    (tmp_path / "damaged.csv").write_text(text)
    with pytest.raises((ValueError, PySparkException), match=complaint):
        read_by_splits(spark, tmp_path).count()
