"""Small input tables for tests. All names, sales and malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan

import numpy as np

SHOPS = [
    (2, '!Тверь ТЦ "Заря", 5'),
    (31, "Тверь  ТРЦ (Мега) мега"),
    (5, 'Н.Тагил ТЦ "Мега"'),
    (11, "Тверь ТЦ Мега"),
    (55, "Интернет-склад"),
]

SALES = [
    ("02.01.2013", 0, 2, 10, 100.0, 1.0),
    ("5.1.2013", 0, 2, 10, 200.0, 3.0),
    ("05.01.2013", 0, 2, 10, 300.0, -1.0),
    ("20.01.2013", 0, 2, 10, 50.0, 500.0),
    ("01.03.2013", 2, 2, 10, 100.0, 499.0),
    ("15.11.2013", 10, 2, 10, 100.0, 4.0),
    ("15.12.2013", 11, 2, 10, 100.0, 9.0),
    ("15.11.2014", 22, 31, 10, 100.0, 6.0),
    ("10.09.2015", 32, 31, 11, 10.0, 2.0),
    ("10.10.2015", 33, 31, 11, 10.0, 5.0),
    ("11.10.2015", 33, 99, 12, 10.0, 7.0),
    ("12.10.2015", 33, 31, 11, 10.0, None),
]

_BAD_DATES = [
    None,
    "",
    "31.04.2014",
    "29.02.2015",
    "2014-05-06",
    "1.2.14",
    " 1.02.2014",
    "1 .02.2014",
]
_SALES_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"


def version(record_id: int, hour: int, *sale: object) -> tuple:
    """Build a sales feed row with ``sent_at`` set to the given hour."""
    return record_id, datetime(2015, 11, 1, hour), *sale


FEED = [
    version(1, 1, "03.01.2013", 0, 2, 10, 400.0, 2.0),
    version(1, 1, "03.01.2013", 0, 2, 10, 400.0, 2.0),
    version(2, 5, "10.08.2015", 31, 31, 11, nan, 1.0),
    version(2, 2, "10.06.2015", 29, 31, 12, 10.0, 8.0),
    version(3, 1, "01.10.2015", 33, 5, 13, 20.0, 3.0),
    version(3, 9, None, 33, 5, 13, None, 3.0),
    version(4, 1, "01.10.2015", 33, 11, 12, 20.0, 900.0),
    version(4, 2, "01.10.2015", 33, 11, 12, 20.0, -1.0),
    version(5, 1, "02.11.2015", 34, 55, 10, 20.0, 1.0),
    version(6, 1, "02.10.2015", 33, None, 10, inf, nan),
]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, unknown IDs, non-finite numbers and hard-to-parse names."""
    sales = [
        *SALES,
        *[(date, 13, 2, 10, 5.0, 1.0) for date in _BAD_DATES],
        *[
            ("07.02.2014", 13, 5, 11, 5.0, units)
            for units in (nan, inf, -inf, 0.0, 300.0, 0.5)
        ],
        *[
            ("09.02.2014", 13, 5, 11, price, 1.0)
            for price in (None, nan, inf, 0.0, -3.0, 8.0, 8.0)
        ],
        ("01.02.2014", 13, 5, 11, None, 2.0),
        ("12.02.2014", 15, 5, 11, None, 4.0),
        ("03.03.2014", 14, 5, 11, 9.0, 2.0),
        ("31.12.2012", 0, 11, 13, 7.0, 2.0),
        ("01.11.2015", 33, 55, 13, 7.0, 2.0),
        ("01.10.2015", 33, 60, 13, 7.0, 0.0),
        ("01.05.2015", 28, 61, 14, 7.0, -2.0),
        ("01.05.2015", 28, 62, 17, 7.0, 1.0),
        *[("01.05.2014", 16, shop, 12, 7.0, 1.0) for shop in (63, 64, 65)],
        *[("01.05.2015", 28, 2, item, 7.0, 1.0) for item in (None, 15, 16, 2**40)],
        ("01.05.2015", 28, None, 10, 7.0, 1.0),
    ]
    pairs = [
        (2, 10),
        (2, 10),
        (31, 11),
        (99, 12),
        (5, 11),
        (11, 13),
        (55, 13),
        (60, 13),
        (11, 12),
    ]
    pairs += [(5, 13), (2, 14), (2, 77), (99, 77), (404, 77), (62, 10), (63, 10)]
    return {
        "daily_sales": sales,
        "shops": [
            *SHOPS,
            *[(60, None), (61, '"..."'), (62, "weiß\xa0month\tmonth")],
            *[(63, "x`y мега"), (64, "Name count count"), (65, "A")],
        ],
        "products": [
            (10, 'Maßstab 1:72, "Kit" (new)!', 1),
            (11, "MASSSTAB kit kit a\\b", 2),
            (12, None, 3),
            (13, " \t", 4),
            (14, "чай-кофе\xa0№7 ч.2 🎁", 5),
            (15, "", None),
            (16, "word " * 5000, 99),
            (17, "kit", 6),
        ],
        "item_categories": [
            (1, "Games - Board - Kids"),
            (2, "games - board - kids"),
            (3, "Books (audio) - v1.0"),
            (4, None),
            (5, "Cards (Film, Music)"),
            (6, "Hi-Fi `x`.y"),
        ],
        "forecast_requests": [(100 - 3 * i, *pair) for i, pair in enumerate(pairs)],
        "sales_feed": FEED,
        "sales_csv_lines": to_line_rows(SALES_FILES),
        "product_csv_lines": to_line_rows(PRODUCT_FILES),
    }


SALES_FILES = {
    "plain": [
        _SALES_HEADER,
        "02.01.2013,0,2,10,99.5,-1",
        "2.1.2013,,,,,",
        '"02.01.2013","0","","10","1","2"',
        "",
        _SALES_HEADER,
        "30.02.2013,0,2,10,1,1",
        ",0,2,10,1,1",
        "02.01.2013,0,2,10,1",
        "02.01.2013,0,2,10,1,1,",
        '"02.01.2013,0,2,10,1,1',
        *[
            f"02.01.2013,0,2,{item},1,1"
            for item in (" 1", "+1", "1.0", 2**63, -(2**63))
        ],
        *[f"02.01.2013,0,2,1,{price},1" for price in ("1e3", ".5", "5.", "NaN")],
    ],
    "reordered": [
        "\N{BOM}item_cnt_day,item_price,item_id,shop_id,date_block_num,date",
        "1,2,3,4,5,6.7.2014",
    ],
    "upper_case": [_SALES_HEADER.upper(), "02.01.2013,0,2,10,1,1"],
    "extra_column": [_SALES_HEADER + ",date", "02.01.2013,0,2,10,1,1"],
    "no_header": ["02.01.2013,0,2,10,1,1", "02.01.2013,0,2,10,1,1"],
}
PRODUCT_FILES = {
    "plain": [
        '"item_name",item_id,item_category_id',
        '"Kit ""A"", boxed",1,2',
        " back\\slash ,2,",
        '"""",3,4',
        '"' + 'long, ""name"" ' * 2000 + '",4,5',
        'stray"quote,5,6',
        '"closed" early,5,6',
        "no id,,6",
        "bad id,x,",
    ],
    "broken_header": ['"item_name,item_id,item_category_id', "Kit,1,2"],
}


def to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert file contents to ``(line_id, file_name, line_no, raw_line)`` rows."""
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def stationary_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build tables with constant mean sales per shop-item pair, so past months predict the next."""
    rng = np.random.default_rng(seed)
    items = range(100, 140)
    rates = {(shop, item): rng.gamma(1, 3) for shop, _ in SHOPS for item in items}
    sales = [
        (f"15.{block % 12 + 1}.{2013 + block // 12}", block, *pair, 10.0, float(units))
        for pair, rate in rates.items()
        for block, units in enumerate(rng.poisson(rate, 34))
        if units
    ]
    edge_cases = edge_case_tables()
    pairs = [*rates, (2, 100), (2, 777), (31, 778), (404, 100)]
    return {
        **edge_cases,
        "daily_sales": sales
        + [row for row in edge_cases["daily_sales"] if row[-1] not in (300, 499)],
        "products": edge_cases["products"]
        + [(item, f"Item {item}", item % 6 + 1) for item in items],
        "forecast_requests": [(2 * i, *pair) for i, pair in enumerate(pairs)],
    }
