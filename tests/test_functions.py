from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import create_df
from tillbook import schemas
from tillbook.functions import csv_fields, dates, money, text
from tillbook.session import configured
from tillbook.settings import DateFormat


def assert_expression_results(spark, data_type, expression, cases):
    results = (
        create_df(spark, f"value {data_type}", [(value,) for value in cases])
        .select(expression(F.col("value")))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    zero_width_space = chr(0x200B)
    cases = {f"{space}a{space}b{space}": f"a{space}b" for space in text.WHITE_SPACE}
    assert_expression_results(
        spark,
        "string",
        text.strip,
        cases | {f"{zero_width_space}à": f"{zero_width_space}à", None: None},
    )


def test_patterns_match_whole_ascii_values(spark):
    cases = {
        "000001": True,
        "000001\n": False,
        "0000011": False,
        chr(0xFF11) * 6: False,
        None: False,
    }
    assert_expression_results(
        spark, "string", lambda value: text.full_match(value, r"\d{6}"), cases
    )


def test_trigrams_use_code_points_of_normalized_text(spark):
    emoji = chr(0x1F381)
    cases = {
        "ab": [],
        " a\t é": ["A é"],
        "aaaa": ["AAA"],
        f"{emoji}b{emoji}c": [f"{emoji}B{emoji}", f"B{emoji}C"],
    }
    assert_expression_results(
        spark, "string", lambda value: text.trigrams(text.normalize_text(value)), cases
    )


@pytest.mark.parametrize("zone", ["Europe/London", "America/New_York"])
def test_timestamps_are_independent_of_session_time_zone(spark, zone):
    cases = {
        "2011-03-27 01:30:00": datetime(2011, 3, 27, 1, 30),
        "3/13/2011 2:30": datetime(2011, 3, 13, 2, 30),
        "03/04/2011 09:05": datetime(2011, 3, 4, 9, 5),
        **dict.fromkeys(
            [
                "2/30/2011 9:00",
                "2011-03-04",
                "2011-03-04T09:05:00",
                "2011-03-04 24:00:00",
                "",
                None,
            ]
        ),
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(spark, "string", dates.parse_moment, cases)
        duration_cases = {"2011-03-27 02:10:00.9": 7_800}
        assert_expression_results(
            spark,
            "timestamp_ntz",
            lambda end: dates.seconds_between(
                dates.timestamp_ntz_literal("2011-03-27"), end
            ),
            duration_cases,
        )


def test_parses_custom_date_format(spark):
    day_first = DateFormat(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
    assert_expression_results(
        spark,
        "string",
        lambda value: dates.parse_moment(value, [day_first]),
        {"04.03.2011": datetime(2011, 3, 4)},
    )


def test_line_amounts_round_half_to_even(spark):
    df = create_df(
        spark,
        "quantity long, unit_price decimal(12,4)",
        [(1, "0.125"), (1, "0.135"), (-1, "0.125"), (None, "1")],
    )
    assert [row[0] for row in df.select(money.line_amount()).collect()] == [
        *map(Decimal, ["0.12", "0.14", "-0.12"]),
        None,
    ]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    just_under_half = (49_999_999_999, 10**13)
    df = create_df(
        spark,
        "top long, bottom long",
        [(201, 200), (-201, 200), (201, -200), just_under_half, (1, 0), (1, None)],
    )
    ratios = [
        row[0]
        for row in df.select(money.ratio(F.col("top"), F.col("bottom"))).collect()
    ]
    assert ratios == [*map(Decimal, ["1.01", "-1.01", "-1.01", "0"]), None, None]


def test_only_well_formed_records_are_split(spark):
    long_field = '"' + 'x""' * 50_000 + '"'
    cases = {
        "a,": ["a", ""],
        '"a,""b""",c\\': ['"a,""b"""', "c\\"],
        f"{long_field},": [long_field, ""],
        **dict.fromkeys(["", "a,b,c", 'a"b,c', '"a" ,b', '"a,b', "a,b\n"]),
    }
    assert_expression_results(
        spark, "string", lambda record: csv_fields.split_record(record, 2), cases
    )


def test_numeric_casts_are_lossless_or_return_null(spark):
    integer_cases = {
        "17.00": 17,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "17.5", "1e3", " 1", "1."]),
    }
    assert_expression_results(
        spark,
        "string",
        lambda value: csv_fields.try_cast_lossless(value, LongType()),
        integer_cases,
    )
    price_cases = {
        "1.250000": Decimal("1.25"),
        **dict.fromkeys(["0.00001", "100000000", ".5", "1."]),
    }
    assert_expression_results(
        spark,
        "string",
        lambda value: csv_fields.try_cast_lossless(value, schemas.PRICE),
        price_cases,
    )
