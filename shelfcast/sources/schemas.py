"""Declared schemas for the jobs' input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DAILY_SALES = _schema(
    sale_date=_TEXT,
    date_block_num=_BIGINT,
    shop_id=_BIGINT,
    item_id=_BIGINT,
    item_price=_DOUBLE,
    item_cnt_day=_DOUBLE,
)
SALES_FEED = StructType(
    [*_schema(record_id=_BIGINT, sent_at=TimestampNTZType()), *DAILY_SALES]
)
SHOPS = _schema(shop_id=_BIGINT, shop_name=_TEXT)
PRODUCTS = _schema(item_id=_BIGINT, item_name=_TEXT, item_category_id=_BIGINT)
ITEM_CATEGORIES = _schema(item_category_id=_BIGINT, item_category_name=_TEXT)
FORECAST_REQUESTS = _schema(id=_BIGINT, shop_id=_BIGINT, item_id=_BIGINT)
CSV_LINES = _schema(line_id=_BIGINT, file_name=_TEXT, line_no=_BIGINT, raw_line=_TEXT)
LSTM_WEIGHTS = _schema(
    weight_id=_BIGINT,
    layer=_INT,
    kind=_TEXT,
    gate=_TEXT,
    unit_no=_INT,
    weights=ArrayType(_DOUBLE),
)
FORECAST = _schema(id=_BIGINT, item_cnt_month=_DOUBLE)

INPUTS = {
    "daily_sales": DAILY_SALES,
    "shops": SHOPS,
    "products": PRODUCTS,
    "item_categories": ITEM_CATEGORIES,
    "forecast_requests": FORECAST_REQUESTS,
    "sales_feed": SALES_FEED,
    "sales_csv_lines": CSV_LINES,
    "product_csv_lines": CSV_LINES,
    "lstm_weights": LSTM_WEIGHTS,
}
CORE_INPUTS = [
    "daily_sales",
    "shops",
    "products",
    "item_categories",
    "forecast_requests",
]

# Columns whose CSV header name differs from their schema name.
_CSV_COLUMN_NAMES = {"sale_date": "date", "id": "ID"}


def csv_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return _CSV_COLUMN_NAMES.get(column, column)


class SchemaError(ValueError):
    """Raised when an input is missing a declared column."""
