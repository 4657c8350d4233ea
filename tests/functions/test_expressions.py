"""Unit tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, TimestampType

from lakeworks.functions.csv_fields import split_fields
from lakeworks.functions.geo import haversine_metres, grid_index
from lakeworks.functions.integers import floor_divide
from lakeworks.functions.money import format_quotient
from lakeworks.functions.parsing import decode_utf8, parse_as
from lakeworks.functions.times import hour_from_parts, period_start
from lakeworks.session import setting
from tests.support.builders import parse_utc, collect_rows, table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Check an expression against ``(*inputs, expected)`` cases with ANSI mode on and off."""

    def assert_expression(schema, expression, cases):
        input_df = table(spark, schema, [case[:-1] for case in cases]).repartition(1)
        with setting(spark, "spark.sql.ansi.enabled", request.param):
            results = {
                row[:-1]: row[-1]
                for row in collect_rows(input_df.select("*", expression))
            }
        assert results == {case[:-1]: case[-1] for case in cases}

    return assert_expression


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 1", "1\n", "1.0"],
        ),
        (
            DoubleType(),
            {"-.5": -0.5, "1e3": 1000.0, "2.": 2.0},
            ["NaN", "12d", "1e999", "1,5"],
        ),
        (DecimalType(4, 2), {"12.5": Decimal("12.50")}, ["100", "waived", ""]),
        (
            TimestampType(),
            {
                "2023-01-05": parse_utc("2023-01-05"),
                "2023-01-05T17:21:18.5": parse_utc("2023-01-05 17:21:18.5"),
            },
            [
                "2023",
                "05/01/2023",
                "0000-00-00 00:00:00",
                "2023-02-30",
                "2023-01-05 24:00:00",
            ],
        ),
    ],
)
def test_parse_as_is_strict_and_returns_null_for_invalid_input(
    check, data_type, readable, unreadable
):
    cases = [*readable.items(), *((text, None) for text in [*unreadable, None])]
    check("text string", parse_as(col("text"), data_type), cases)


def test_hour_from_parts(check):
    cases = [
        (2024, "February", 29, 23, parse_utc("2024-02-29 23:00")),
        (1, "JANUARY", 1, 0, parse_utc("0001-01-01")),
        (9999, "dec", 31, 23, parse_utc("9999-12-31 23:00")),
        (2023, "Feb", 29, 0, None),
        (2023, "Unknown", 1, 0, None),
        (2023, "Jan", 1, 24, None),
        (2023, "Jan", 2**31 - 1, 0, None),
        (2**31 - 1, "Jan", 1, 0, None),
        (2023, None, 1, 0, None),
    ]
    check("y int, m string, d int, h int", hour_from_parts(*map(col, "ymdh")), cases)


def test_weeks_start_on_monday_across_year_boundary(check):
    cases = [
        (parse_utc("2023-01-01 23:59"), date(2022, 12, 26)),
        (parse_utc("2023-01-02"), date(2023, 1, 2)),
    ]
    check("time timestamp", period_start("time", "week"), cases)


def test_floor_divide_rounds_down_without_precision_loss(check):
    cases = [(n, n // 10) for n in (-11, -10, -1, 0, 9, 2**63 - 1)]
    check("n bigint", floor_divide(col("n"), 10), cases)


def test_split_fields(check):
    cases = [
        ("", []),
        ("   ", []),
        (",", ["", ""]),
        (' a ,"b,c",,"say ""hi""",""', [" a ", "b,c", "", 'say "hi"', ""]),
        ('a,"cut, short', ["a", '"cut, short']),
        ('"' + "x," * 50_000 + '"', ["x," * 50_000]),
    ]
    check("line string", split_fields(col("line")), cases)


def test_format_quotient_rounds_exact_value_half_to_even(check):
    cases = [
        (Decimal("-2469"), 2, "-1,234.50"),
        (Decimal("1"), 8, "0.12"),
        (Decimal("3"), 8, "0.38"),
        (Decimal("-0.001"), 1, "-0.00"),
        (Decimal("125000000000.0001"), 10**12, "0.13"),
        (Decimal("-134999999999.9999"), 10**12, "-0.13"),
        (Decimal("5"), 0, None),
        (None, 0, None),
    ]
    check(
        "total decimal(38,4), n bigint", format_quotient(col("total"), col("n")), cases
    )


def test_decode_utf8_replaces_invalid_bytes(check):
    check(
        "data binary",
        decode_utf8("data"),
        [(b"a\xffb", "a\ufffdb"), (b"", ""), (None, None)],
    )


def test_haversine_handles_antimeridian_and_antipodal_points(check):
    cases = [
        (0, 179.5, 0, -179.5, 111_195),
        (10, 20, -10, -160, 20_015_087),
        (None, 0, 0, 0, None),
    ]
    distance = F.round(haversine_metres(*map(col, "abcd")))
    check("a double, b double, c double, d double", distance, cases)


def test_grid_index_rounds_negative_coordinates_down(check):
    check("lat double", grid_index("lat", 64), [(-0.001, -1), (0.0, 0), (90.0, 5760)])
