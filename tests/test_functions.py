import csv
import io
import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.functions import dates, identifiers, text
from tests.books import INVALID_DATES, valid_id


def apply(spark, column_fn, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def trimmed_csv(line):
    return text.trim_all(text.split_csv(line))


def reference_parse_date(value):
    match = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", value or "")
    try:
        return date(*map(int, reversed(match.groups()))) if match else None
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_first_matches_reference_parser(spark, configure, ansi):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"}
    )
    date_parts = product(
        range(33), range(14), (0, 1, 1582, 1900, 2000, 2011, 2024, 9999)
    )
    values = [
        template.format(*parts)
        for parts in date_parts
        for template in ("{}-{}-{:04}", "{:02}-{:02}-{:04}")
    ]
    values += [
        *INVALID_DATES,
        "001-01-2024",
        "1-1-20245",
        "+1-1-2024",
        "١-١-٢٠٢٤",
        "1T-1-2024",
    ]
    assert apply(spark, dates.parse_day_first, values) == [
        reference_parse_date(value) for value in values
    ]


def test_day_in_month_clamps_to_month_end(spark):
    months = ["15-02-2024", "01-02-2023", "01-04-2023", "01-05-2023"]
    days = apply(
        spark,
        lambda value: dates.day_in_month(dates.parse_day_first(value), F.lit(31)),
        months,
    )
    assert days == [
        date(2024, 2, 29),
        date(2023, 2, 28),
        date(2023, 4, 30),
        date(2023, 5, 31),
    ]


def test_parse_integer_accepts_at_most_nine_digits(spark):
    cases = {
        "00": 0,
        "+7": 7,
        "-999999999": -999999999,
        "1000000000": None,
        "12.5": None,
        "": None,
        "1e3": None,
    }
    assert apply(spark, text.parse_integer, cases) == list(cases.values())


def test_split_csv(spark):
    cases = {
        ' a ,\t" b, c " ,""\r': ["a", "b, c", ""],
        '"say ""hi""",': ['say "hi"', ""],
        'a,"open,b': [],
        'a, "x"",b': [],
        'O""Neil,"O""Neil",q""': ['O""Neil', 'O"Neil', 'q""'],
        'a,5" x,y" z,6"': ["a", '5" x', 'y" z', '6"'],
        '"Al" Reed,p': ['"Al" Reed', "p"],
        "a ,\\": ["a ", "\\"],
        "": [""],
        '"' + '"",' * 20_000 + '",x': ['",' * 20_000, "x"],
    }
    assert apply(spark, trimmed_csv, cases) == list(cases.values())


def test_plain_split_ignores_quotes(spark):
    assert apply(
        spark, lambda line: text.trim_all(text.split_plain(line)), ['"a, b"\t,\v']
    ) == [['"a', 'b"', ""]]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab,"\\ \té', max_size=8), min_size=2, max_size=6),
        min_size=30,
        max_size=40,
    )
)
def test_split_csv_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    expected = [[field.strip(" \t") for field in record] for record in records]
    assert apply(spark, trimmed_csv, buffer.getvalue().splitlines()) == expected


def test_id_check_character_validation(spark):
    assert all(
        apply(
            spark,
            identifiers.is_valid,
            ["000000006X", "0000000019", valid_id(123456789)],
        )
    )
    assert not any(
        apply(
            spark,
            identifiers.is_valid,
            ["000000006x", "0000000060", "X000000001", "000000019"],
        )
    )


def test_single_edits_only_generates_candidates_of_id_length(spark):
    short_id_edits, exact_length_edits, long_id_edits, out_of_range_edits = apply(
        spark, identifiers.single_edits, ["abcdefghi", "abcdefghij", "abcdefghijk", "a"]
    )
    assert (
        len(short_id_edits),
        len(exact_length_edits),
        len(long_id_edits),
        out_of_range_edits,
    ) == (110, 110, 11, None)
    assert {
        len(edit) for edit in short_id_edits + exact_length_edits + long_id_edits
    } == {10}
