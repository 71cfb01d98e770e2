"""Edge-case tests for column expressions."""

from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat_ws, lit

from smeltery.functions.codes import map_codes, coalesce_sources
from smeltery.functions.dates import age_in_years, parse_int_date
from smeltery.functions.measures import Measures
from smeltery.functions.parsing import parse_field
from smeltery.functions.quoting import literal
from smeltery.functions.text import (
    has_outer_space,
    match_key,
    shape,
    split_key,
    strip_prefix,
)
from tests.helpers import as_multiset, create_df, settings

MEASURES = Measures("amount", "quantity", "price")
MEASURES_DDL = "amount int, quantity int, price int"


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(spark, data_type, expression, expected):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert as_multiset(input_df.select("value", expression)) == as_multiset(
        expected.items()
    )


def test_parse_int_date_matches_python_date(spark, either_ansi_mode):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = product(
        [1000, 1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33)
    )
    expected = {
        y * 10000 + m * 100 + d: date_or_none(y, m, d) for y, m, d in date_parts
    }
    expected |= dict.fromkeys(
        [None, 0, -20240101, -2024011, 9990101, 100000101, 2**31 - 1]
    )
    assert_maps(spark, "int", parse_int_date("value"), expected)


@pytest.mark.parametrize("impossible", [20240230, 31122024, -2024011])
def test_strict_parsing_raises_on_invalid_eight_character_dates(spark, impossible):
    with pytest.raises(PySparkException, match=f"value is no real day: {impossible}"):
        assert_maps(
            spark, "int", parse_int_date("value", strict=True), {impossible: None}
        )


def test_strict_parsing_accepts_placeholder_dates(spark):
    expected = {
        0: None,
        1234: None,
        None: None,
        -20240101: None,
        20240229: date(2024, 2, 29),
    }
    assert_maps(spark, "int", parse_int_date("value", strict=True), expected)


def test_amount_and_price_repairs_use_raw_measures(spark, either_ansi_mode):
    cases = [
        (None, 3, 10, 30, 10),
        (999, 2, 50, 100, 50),
        (40, 2, -20, 40, 20),
        (7, 2, None, 7, 3),
        (50, 5, 0, 0, 10),
        (10, 0, None, 10, None),
        (-7, 2, None, None, -3),
        (None, 2, -15, 30, None),
        (8, None, 4, 8, 4),
    ]
    repaired_df = create_df(spark, MEASURES_DDL, cases).select(
        "*", MEASURES.repaired_amount(), MEASURES.repaired_price()
    )
    assert as_multiset(repaired_df) == as_multiset(cases)


@pytest.mark.parametrize("line", [(1, 2, 2**31 - 1), (-(2**31), -1, None)])
def test_repair_raises_on_int32_overflow(spark, either_ansi_mode, line):
    repair_exprs = [MEASURES.repaired_amount(), MEASURES.repaired_price()]
    with pytest.raises(PySparkException, match="overflows 32 bits"):
        create_df(spark, MEASURES_DDL, [line]).select(*repair_exprs).collect()


def test_consistency_check_does_not_overflow(spark):
    cases = [
        (6, 2, 3, None),
        (None, 0, 3, "missing"),
        (6, 0, 3, "not_positive"),
        (1, 2**31 - 1, 2**31 - 1, "mismatch"),
    ]
    measures_df = create_df(spark, MEASURES_DDL, cases)
    assert as_multiset(
        measures_df.select("*", MEASURES.inconsistency())
    ) == as_multiset(cases)
    assert as_multiset(measures_df.filter(~MEASURES.is_consistent())) == as_multiset(
        case[:3] for case in cases[1:]
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {" +7 ": 7, "-007": -7},
            ["", " ", "1e3", "12.50", "\t7", "7\r", "٧", "2147483648"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "- 1"]),
        (
            "date",
            {" 0001-01-01 ": "0001-01-01"},
            ["0000-01-01", "2023-02-29", "2024-1-1", "2024-01-01 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10": "2024-03-10 00:00:00",
                " 2024-03-10 02:30:00 ": "2024-03-10 02:30:00",
            },
            ["2024-03-10 24:00:00", "2024-03-10 02:30:60", "2024-03-10T02:30:00"],
        ),
        ("string", {" a ": " a ", " ": " "}, [""]),
    ],
)
def test_parse_field_accepts_only_declared_format(spark, data_type, accepted, refused):
    assert_maps(
        spark,
        "string",
        parse_field("value", data_type),
        accepted | dict.fromkeys(refused),
    )


def test_keys_match_regardless_of_case_and_trailing_spaces(spark):
    assert_maps(
        spark, "string", match_key("value"), {"ab  ": "AB", " ab": " AB", "a\t": "A\t"}
    )


def test_strip_prefix_removes_one_prefix_case_insensitively(spark):
    expected = {
        "nasX": "X",
        "NASNASX": "NASX",
        " NASX": " NASX",
        "NAS": "",
        "NA": "NA",
        None: None,
    }
    assert_maps(spark, "string", strip_prefix(col("value"), "NAS"), expected)


def test_split_key_handles_short_and_unicode_keys(spark):
    expected = {"AB": "AB|", "AA-BB-P-1": "AA-BB|P-1", "😀😀-😀😀-😀": "😀😀-😀😀|😀"}
    assert_maps(spark, "string", concat_ws("|", *split_key("value", 5)), expected)


def test_has_outer_space_detects_only_ascii_spaces(spark):
    expected = {"x ": True, " x": True, " ": True, "": False, "x\t": False, " x": False}
    assert_maps(spark, "string", has_outer_space(col("value")), expected)


def test_shape_masks_only_ascii_alphanumerics(spark):
    assert_maps(spark, "string", shape("value"), {"cU-01 é": "AA-99 é", None: None})


def test_unmapped_codes_fall_back_to_default(spark):
    expected = {" m ": "it's M", "M\t": "?", None: "?"}
    assert_maps(spark, "string", map_codes("value", {"M": "it's M"}, "?"), expected)


def test_coalesce_sources_returns_first_known_value(spark):
    cases = [("a", "b", "a"), ("?", "b", "b"), (None, "b", "b"), ("?", None, "?")]
    sources_df = create_df(spark, "first string, second string", cases)
    assert as_multiset(
        sources_df.select("*", coalesce_sources("first", "second", unknown="?"))
    ) == as_multiset(cases)


def test_leap_day_birthday_increments_age_on_march_1_in_non_leap_years(spark):
    expected = {"2001-02-28": 0, "2001-03-01": 1, "2004-02-29": 4, "2000-02-28": None}
    assert_maps(spark, "date", age_in_years(lit(date(2000, 2, 29)), "value"), expected)


def test_quoted_literal_round_trips_through_sql(spark):
    text = "a'b\\n\"c\\"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
