"""Tests for value and line parsing against plain Python, using synthetic and malformed input."""

import sys
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from clinifeed import DEFAULT_COUNTRIES, Countries, Country
from clinifeed.functions import dates, fields, text
from clinifeed.operators import cleaning
from clinifeed.operators.routing import country_code
from tests.awkward import BAD_DATES
from tests.support import RUN_DATE, make_df, record, make_feed_records_df, values


def evaluate(spark, expression, inputs, schema="value string"):
    return [
        row[0]
        for row in make_df(spark, zip(inputs), schema).select(expression).collect()
    ]


def try_make_date(year, month, day):
    try:
        return date(year, month, day)
    except ValueError:
        return None


def test_whitespace_matches_python_isspace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_strip_and_has_text_match_python(spark):
    samples = [
        "".join(parts)
        for parts in product(["", " ", "\xa0\t", "é", "\u200b"], repeat=3)
    ]
    assert evaluate(spark, text.strip("value"), samples) == [
        value.strip() for value in samples
    ]
    assert evaluate(spark, text.has_text("value"), samples) == [
        bool(v.strip()) for v in samples
    ]


def test_parses_eight_digit_strings_only_for_valid_calendar_dates(spark):
    date_parts = list(
        product([0, 1, 1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33))
    )
    expected = [try_make_date(*parts) for parts in date_parts]
    year_first = [f"{year:04}{month:02}{day:02}" for year, month, day in date_parts]
    day_first = [
        f"{day:02}{month:02}{year:04} 12:00" for year, month, day in date_parts
    ]
    assert evaluate(spark, dates.parse_date("value"), year_first) == expected
    assert evaluate(spark, dates.parse_birth_date("value"), day_first) == expected


def test_malformed_dates_parse_to_null(spark):
    assert set(evaluate(spark, dates.parse_date("value"), BAD_DATES)) == {None}


def test_age_uses_365_day_years_and_rounds_down(spark):
    birth_dates = [
        date(1990, 1, 2),
        date(2023, 1, 2),
        date(2023, 1, 1),
        date(2024, 1, 2),
        None,
    ]
    age_col = dates.age_in_years("value", RUN_DATE)
    assert evaluate(spark, age_col, birth_dates, "value date") == [34, 0, 1, -1, None]


def test_values_round_trip_through_quoting_and_splitting(spark):
    rng = Random(3)

    def serialize_field(value):
        should_quote = "|" in value or value.startswith('"') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    rows = [
        [
            "".join(rng.choices('|"\\ a😀', k=rng.randrange(5)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 6), k=2_000)
    ]
    rows.append(['"' * 20_000, "x" * 100_000 + "|"])
    lines = ["|".join(map(serialize_field, row)) for row in rows]
    assert evaluate(spark, fields.split_fields("value"), lines) == rows


def test_treats_unclosed_quote_as_literal(spark):
    actual = evaluate(spark, fields.split_fields("value"), ['"a|b', '"a"b|c', '"'])
    assert actual == [['"a', "b"], ['"a"b', "c"], ['"']]


def test_reports_first_rejection_reason_and_keeps_valid_rows(spark):
    cases = [
        ({}, None),
        ({"customer_name": "NA", "customer_id": None}, "missing_name"),
        ({"customer_name": " "}, None),
        ({"customer_id": ""}, "missing_id"),
        ({"open_date": "null", "customer_id": "0" * 19}, "missing_open_date"),
        ({"customer_id": "0" * 18}, None),
        ({"customer_id": "0" * 19, "open_date": "256"}, "id_too_long"),
        ({"open_date": "20230230"}, "bad_open_date"),
        (
            {"dob": "soon", "last_consulted_date": "never", "state": "far too wide"},
            None,
        ),
    ]
    records_df = make_feed_records_df(
        spark, [record(n, **overrides) for n, (overrides, _) in enumerate(cases)]
    )
    reasons_df = records_df.withColumn("reason", cleaning.rejection_reason())
    assert values(reasons_df, "record_id", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases)
    ]
    valid_ids = [
        record_id for record_id, (_, reason) in enumerate(cases) if reason is None
    ]
    assert values(cleaning.clean_records(records_df), "record_id") == valid_ids


def test_country_lookup_trims_whitespace_and_is_case_sensitive(spark):
    codes = ["AU", " AU", "DEU\xa0", "au", "A U", "", None]
    name_col = DEFAULT_COUNTRIES.name_of(country_code(DEFAULT_COUNTRIES))
    expected = ["Australia", "Australia", "Germany", *["Unknown Country"] * 4]
    assert evaluate(spark, name_col, codes, "country string") == expected


def test_table_lookup_is_null_when_configured_code_is_missing_or_padded(spark):
    for countries in (Countries([]), Countries([Country("AU ", "Australia", True)])):
        table_col = countries.table_of(country_code(countries))
        assert evaluate(
            spark, F.isnull(table_col), ["AU ", "AU"], "country string"
        ) == [True, True]


def test_rejects_duplicate_country_codes():
    with pytest.raises(ValueError, match="twice"):
        Countries([Country("AU", "Australia", True), Country("AU", "Austria", True)])
