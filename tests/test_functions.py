"""Tests for column expressions. The malformed escapes and dates are synthetic."""

import calendar
import math

import pytest
from pyspark.sql.functions import col, struct

from tests.support import ns, rows
from triplemill.functions import dates, geo, terms, text
from triplemill.functions.escapes import decode_literal, decode_title
from triplemill.scale.frames import literal_table


def evaluate(spark, function, values) -> dict:
    df = literal_table(spark, [(value,) for value in values], "value string")
    return dict(rows(df.select("value", function(col("value")))))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            decode_literal,
            {
                "plain": "plain",
                "": "",
                None: None,
                r"a\nb\tc\rd\"e": 'a\nb\tc\rd"e',
                r"\\n": r"\n",
                r"\\\n": "\\\n",
                r"\b\f\é": "bfé",
                "\\\U0001f600": "\U0001f600",
                "\\u00e9\\u00C9": "éÉ",
                "\\u005Cn": r"\n",
                "\\uD83D\\uDE00\\U0001f600": "\U0001f600" * 2,
                "\\uD83D\\uD83D\\uDE00x\\uDE00": "\ufffd\U0001f600x\ufffd",
                "\\u12": "\x0012",
                "\\U12": "\ufffd12",
                "\\U00110000\\UFFFFFFFF\\U0000D800": "\ufffd" * 3,
                "\\U0010FFFF\\U00000000": "\U0010ffff\x00",
                "\\uFEFF\\U0000FEFF\\uFFFE\\U0000FFFE": "\ufeff\ufeff\ufffe\ufffe",
                "end\\": "end\\",
                "a\\\rb\\\u2028c\\\u2029": "a\\\rb\\\u2028c\\\u2029",
                "\\\x85": "\x85",
                "\\n" * 100_000: "\n" * 100_000,
            },
        ),
        (
            decode_title,
            {
                "Zo$00EB_Lane": "Zoë Lane",
                "Port$005FTown": "Port Town",
                "$00240041": "$0041",
                "\\u00240041": "A",
                "$D83D$de00$D83D": "\U0001f600\ufffd",
                "$12$$": "$12$$",
                "": "",
            },
        ),
        (
            terms.short_id,
            {
                ns("m.1"): "m.1",
                ns(""): "",
                ns("")[:-1]: "",
                "<x:y>": "x:y",
                "<cut": "cu",
                "<": "",
                "bare": "bare",
            },
        ),
        (
            terms.object_kind,
            {
                ns("a"): "entity",
                "<a>": "uri",
                '""': "literal",
                '"a"@en': "literal",
                '"': "invalid",
                "": "bare",
            },
        ),
        (
            terms.raw_text,
            {
                '"a "b" c"@en': 'a "b" c',
                '""': "",
                '"\u2028\U0001f600"^^<é>': "\u2028\U0001f600",
            },
        ),
        (
            terms.language,
            {'"a"@en-GB': "en-GB", '"a"@': "", '"a@b"': None, '"a" @en': None},
        ),
        (terms.datatype, {'"1"^^<int>': "<int>", '"1"^': None, '"1"@en': None}),
        (
            text.unix_newlines,
            {"a\r\nb\rc\n": "a\nb\nc\n", "\r\x01\n": "\n", "\r\r\n": "\n\n"},
        ),
        (text.trim_space, {" \t\v\f\ra b\r": "a b", "\u00a0a": "\u00a0a"}),
        (text.fold_name, {" Zoë__\tLANE ": "zoë lane", "_": ""}),
        (
            text.without_qualifier,
            {"A (b) (c)": "A (b)", "A (b (c))": "A (b (c))", "A (b)\n": "A (b)\n"},
        ),
        (
            text.is_data_line,
            {"": False, " \t\r": False, "#x": False, " #x": True, "<a>": True},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_date_validation_matches_gregorian_calendar(spark):
    expected = {}
    for year in (-400, -100, -4, -1, 0, 4, 1900, 1986, 1996, 2000, 2012, 2100):
        for month in range(14):
            days_in_month = (
                calendar.monthrange(2000 + year % 400, month)[1]
                if 1 <= month <= 12
                else 0
            )
            for day in range(33):
                date = f"{'-' * (year < 0)}{abs(year):04d}-{month:02d}-{day:02d}"
                expected[date] = year if 1 <= day <= days_in_month else None
    assert evaluate(spark, dates.valid_year, expected) == expected


def test_parses_mixed_precision_dates(spark):
    valid = {
        "1986": (1986, None, None),
        "-0480-09": (-480, 9, None),
        "0001-02-03Tany\nthing": (1, 2, 3),
    }
    parts = evaluate(
        spark,
        lambda date: struct(
            dates.year_of(date), dates.month_of(date), dates.day_of(date)
        ),
        valid,
    )
    assert parts == valid
    arabic_digits = "\u0661\u0669\u0668\u0666"
    invalid = [
        "86",
        "19860",
        "+1986",
        " 1986",
        "1986\n",
        "1986-3",
        "1986-03T",
        "1986-03-15 08:00",
        arabic_digits,
    ]
    assert not any(evaluate(spark, dates.is_valid_date, invalid).values())


def test_great_circle_distance(spark):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    cases = {
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.5, 0.0, 89.5, 180.0): km_per_degree,
        (0.0, 0.0, 0.0, 180.0): 180 * km_per_degree,
    }
    df = literal_table(spark, cases, "a double, b double, c double, d double")
    distances = rows(df.select(geo.great_circle_km(*map(col, "abcd"))))
    assert [km for (km,) in distances] == pytest.approx(list(cases.values()))
