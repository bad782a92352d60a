"""Tests for parsing raw text into typed values. The malformed records are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from soundmart.functions.csv_text import parse_value, split_fields, validation_error
from soundmart.functions.durations import duration_seconds
from soundmart.quality.records import parse_records
from soundmart.schema import BIGINT, CLOCK, DATE, INT, MONEY, TEXT_50
from soundmart.tables import ARTISTS, CSV_RECORDS
from tests.support.tables import create_dataframe


def evaluate(spark, texts, *expressions):
    df = (
        create_dataframe(spark, [(text,) for text in texts], "text string")
        .repartition(1)
        .select("text", *expressions)
    )
    return {
        text: tuple(values) if len(values) > 1 else values[0]
        for text, *values in df.collect()
    }


def test_splits_csv_records_into_fields(spark):
    long_text = 'a"b,' * 50_000
    expected = {
        "": [None],
        ',"",NULL, a ': [None, "", "NULL", " a "],
        '"a,b","c""d","e\r\nf",g\\': ["a,b", 'c"d', "e\r\nf", "g\\"],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        '1,"open': None,
        '1,a"b': None,
        '1,"a"b': None,
        "1,a\n": None,
    }
    assert evaluate(spark, expected, split_fields(col("text"))) == expected


@pytest.mark.parametrize(
    ("domain", "values", "problems"),
    [
        (
            BIGINT,
            {"+7": 7, "-007": -7, str(-(2**63)): -(2**63), "0" * 40 + "1": 1},
            {
                str(2**63): "range",
                "": "type",
                " 1": "type",
                "1.0": "type",
                "1\n": "type",
                "१": "type",
            },
        ),
        (INT, {str(2**31 - 1): 2**31 - 1}, {str(2**31): "range"}),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99999999.994" + "9" * 40: Decimal("99999999.99"),
            },
            {"99999999.995": "range", "9" * 60: "range", ".5": "type", "1e2": "type"},
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            {
                "2023-02-29": "type",
                "2023-2-1": "type",
                "0000-01-01": "type",
                "2023-01-01T00": "type",
            },
        ),
        (
            CLOCK,
            {"23:59:59.5": "23:59:59.5"},
            {"24:00:00": "type", "1:00:00": "type", "00:00:00.": "type"},
        ),
        (TEXT_50, {"🎧" * 50: "🎧" * 50, "": ""}, {"x" * 50 + " ": "length"}),
    ],
)
def test_parses_values_and_reports_validation_errors(spark, domain, values, problems):
    expected = {
        text: (values.get(text), problems.get(text))
        for text in [*values, *problems, None]
    }
    text = col("text")
    assert (
        evaluate(
            spark, expected, parse_value(text, domain), validation_error(text, domain)
        )
        == expected
    )


def test_converts_durations_to_seconds(spark):
    expected = {
        "00:00:00": 0,
        "1900-01-01 01:02:03.999": 3723,
        "1900-01-02 00:00:01": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, expected, duration_seconds("text")) == expected


def test_maps_fields_to_columns_by_header_name(spark):
    cases = {
        ("GENRE,ArtistId,extra", "pop,1,x"): (True, 1, None, "pop"),
        ("artistid,name,name", "2,first,second"): (True, 2, "first", None),
        ("name,genre", "no key,pop"): (False, None, None, None),
        ("artistid,name", "3,one,too many"): (False, None, None, None),
    }
    records = CSV_RECORDS.of(
        spark,
        [(record_id, "f", "artists", *case) for record_id, case in enumerate(cases)],
    )
    parsed_df = (
        parse_records(records, ARTISTS, by_name=True)
        .orderBy("record_id")
        .select("valid", *ARTISTS.columns)
    )
    assert parsed_df.collect() == list(cases.values())
