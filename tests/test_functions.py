"""Tests for column expressions against hand-computed values and plain Python references."""

import csv
import re
from datetime import date
from itertools import product
from math import nan, perm

import numpy as np
import pytest
from pyspark.sql.functions import array, col, transform

from shelfcast import Month, Scope
from shelfcast.functions import text
from shelfcast.functions.csv_fields import field_value, split_fields
from shelfcast.functions.dates import month_start, parse_date, period_of, year_month
from shelfcast.functions.keys import column_names
from shelfcast.functions.numbers import clip_forecast, floor_forecast, rmse
from shelfcast.functions.polynomials import forecast_next_value
from shelfcast.sources.literals import create_literal_df
from tests.support import exact_polynomial_fit


def apply_column_function(spark, function, values, type_name="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {type_name}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def real_date(spelling):
    match = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", spelling)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def test_parse_date_accepts_valid_and_rejects_invalid_dates(spark):
    # Mutate valid dates by deleting, replacing or inserting a character at each position.
    date_strings = [
        valid_date[:position] + replacement + valid_date[position + n_deleted :]
        for valid_date in ("28.02.2016", "9.2.2015", "31.1.1900", "1.12.2000")
        for position in range(len(valid_date) + 1)
        for replacement in ["", *"01239 .-+T\n\tн٣"]
        for n_deleted in (0, 1)
    ]
    assert apply_column_function(spark, parse_date, date_strings) == list(
        map(real_date, date_strings)
    )


def test_period_expressions_match_month_class(spark):
    def format_period(day):
        return array(
            year_month(period_of(day)), month_start(period_of(day)).cast("string")
        )

    days = [date(2013, 1, 31), date(999, 12, 2)]
    assert apply_column_function(spark, period_of, days, "date") == [
        Month(2013, 1).period,
        Month(999, 12).period,
    ]
    assert apply_column_function(spark, format_period, days, "date") == [
        ["201301", "2013-01-01"],
        ["099912", "0999-12-01"],
    ]


def test_months_and_scopes():
    assert Month.parse("2015-01") - 1 == Month.parse("201412")
    scope = Scope(first_month=Month(2012, 12))
    assert (len(scope.history), scope.past_years, scope.complete_years) == (
        35,
        [2013, 2014],
        [2013, 2014],
    )
    with pytest.raises(ValueError):
        Month.parse("2015-13")
    with pytest.raises(ValueError):
        Scope(target_month=Month(2013, 1))


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.clean_name,
            {'!Тверь  ТЦ\xa0"Заря", 5 ': "ТВЕРЬ ТЦ ЗАРЯ 5", "(.)": "", None: None},
        ),
        (
            text.location_name,
            {" Н.Тагил\tТЦ": "НТАГИЛ", "Веб-склад": "ВЕБ-СКЛАД", "!": None},
        ),
        (
            text.terms_of,
            {"Maß a.b x c-dd_1 dd_1": ["mass", "ab", "dd_1", "dd_1"], None: []},
        ),
        (
            text.major_category,
            {
                "A - B - C": "A",
                "A (b, c)": "A",
                "A (b) - C": "A (b)",
                "Hi-Fi": "Hi-Fi",
                None: None,
            },
        ),
    ],
)
def test_name_normalization_and_parsing(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_csv_fields_are_parsed_only_from_well_formed_lines(spark):
    def format_line(fields, quoting):
        return ",".join(
            '"' + f.replace('"', '""') + '"' if q else f
            for f, q in zip(fields, quoting)
        )

    def reference_parse(line):
        fields = next(csv.reader([line]))
        quote_options = [
            (True,) if set(field) & set('",') else (True, False) for field in fields
        ]
        is_well_formed = any(
            format_line(fields, quoting) == line for quoting in product(*quote_options)
        )
        return [field or None for field in fields] if is_well_formed else None

    lines = [
        "".join(line)
        for length in range(1, 8)
        for line in product('a",', repeat=length)
    ]
    actual = apply_column_function(
        spark, lambda line: transform(split_fields(line), field_value), lines
    )
    assert actual == list(map(reference_parse, lines))


def test_forecast_bounds(spark):
    values = [-1.0, 7.5, 25.0, None, nan]
    assert apply_column_function(spark, clip_forecast, values, "double") == [
        0,
        7.5,
        20,
        None,
        None,
    ]
    assert apply_column_function(spark, floor_forecast, values, "double") == [
        0,
        7.5,
        25,
        0,
        0,
    ]


def test_rmse(spark):
    df = create_literal_df(spark, [(1, 1), (2, 2), (3, 5)], "actual int, predicted int")
    assert df.agg(rmse(df.actual, df.predicted)).first()[0] == pytest.approx(1.154701)


@pytest.mark.parametrize("degree", range(7))
def test_polynomial_forecast_equals_exact_least_squares(spark, degree):
    rng = np.random.default_rng(degree)
    all_series = [rng.integers(-3, 400, n).tolist() for n in [*range(1, 12), 34, 120]]
    summaries = [
        [len(series)]
        + [
            float(sum(perm(t, k) * y for t, y in enumerate(series[::-1])))
            for k in range(degree + 1)
        ]
        for series in all_series
    ]

    def forecast(summary):
        return forecast_next_value(
            [summary[k + 1] for k in range(degree + 1)], summary[0], degree
        )

    expected = [exact_polynomial_fit(series, degree)[-1] for series in all_series]
    assert apply_column_function(
        spark, forecast, summaries, "array<double>"
    ) == pytest.approx(expected, 1e-9, 1e-7)


def test_column_names_are_unique_ignoring_case():
    assert column_names("cat_", ["Tea", "tea", "tea#"]) == [
        "cat_Tea",
        "cat_tea#",
        "cat_tea##",
    ]
