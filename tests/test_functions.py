import csv
import datetime as dt
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpanel.functions.cells import (
    null_tokens,
    parse_count,
    parse_decimal,
    parse_integer,
)
from roadpanel.functions.csv_text import BYTE_ORDER_MARK, csv_cells, csv_records
from roadpanel.functions.dates import (
    is_year_month,
    parse_date,
    parse_year_month,
    utc_year,
)
from roadpanel.functions.names import sanitize_column_names
from roadpanel.functions.numeric import bounded_rate, clip, equal_width_bin, finite
from roadpanel.runtime import create_local_dataframe
from tests.brute_force import count_in

MARCH_FIRST = dt.date(2010, 3, 1)


def evaluate_expression(spark, expression, values, data_type="string"):
    rows = (
        create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression("x"))
        .collect()
    )
    return [value for (value,) in rows]


def parse_documents(spark, texts):
    return evaluate_expression(
        spark, lambda text: F.transform(csv_records(text), csv_cells), texts
    )


def test_null_tokens_require_exact_case_sensitive_match(spark):
    cells = ["", " ", "NA", "#N/A", "#", "null", "na", "  ", " NA", "0"]
    assert evaluate_expression(spark, null_tokens, cells) == [None] * 6 + cells[6:]


def test_parse_count_accepts_commas_spaces_minus_and_trailing_point_zero(spark):
    cells = ["1,234", " 1234 ", "1,234.0", "-5", "007", "9223372036854775807"]
    assert evaluate_expression(spark, parse_count, cells) == [
        1234,
        1234,
        1234,
        -5,
        7,
        2**63 - 1,
    ]


def test_parse_count_returns_null_for_invalid_input(spark):
    cells = [
        None,
        "",
        "12.5",
        "12.00",
        "+7",
        "1e3",
        "４２",
        "7\n",
        "\t7",
        "9223372036854775808",
    ]
    assert evaluate_expression(spark, parse_count, cells) == [None] * len(cells)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("0123456789,.- \n", max_size=6), min_size=50, max_size=100))
def test_parse_count_matches_python_reference(spark, cells):
    assert evaluate_expression(spark, parse_count, cells) == list(map(count_in, cells))


def test_parses_integers_and_decimals(spark):
    cells = ["12", "12.0", "-1,200.5", "1.", "x"]
    assert evaluate_expression(spark, parse_integer, cells) == [
        12,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, parse_decimal, cells) == [
        12.0,
        12.0,
        -1200.5,
        None,
        None,
    ]


def test_parses_and_validates_year_month_keys(spark):
    keys = [
        "201003",
        " 201003 ",
        "201013",
        "201000",
        "20103",
        "201003\n",
        "２０１００３",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, parse_year_month, keys)
        == [MARCH_FIRST] * 2 + [None] * 7
    )
    assert evaluate_expression(spark, is_year_month, keys) == [True] * 2 + [False] * 7


def test_parse_date_accepts_only_two_formats(spark):
    valid = ["2010/3/1", "2010/03/01", "2010-03-01"]
    invalid = [
        "2010/2/30",
        "1/3/2010",
        "2010-3-1",
        "2010/3/1 ",
        "2010-03-01T00",
        "201003",
        "",
        None,
    ]
    assert evaluate_expression(spark, parse_date, valid + invalid) == [
        MARCH_FIRST
    ] * 3 + [None] * len(invalid)
    assert evaluate_expression(spark, parse_date, [MARCH_FIRST], "date") == [
        MARCH_FIRST
    ]


def test_utc_year_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    last_hour = dt.datetime(2019, 12, 31, 23, tzinfo=dt.UTC)
    assert evaluate_expression(session, utc_year, [last_hour], "timestamp") == [2019]


def test_rate_is_clamped_and_zero_where_undefined(spark):
    pairs = create_local_dataframe(
        spark, [(1, 4), (5, 2), (-1, 2), (3, 0), (None, 2)], "a int, b int"
    )
    rates = [rate for (rate,) in pairs.select(bounded_rate("a", "b")).collect()]
    assert rates == [0.25, 1, 0, 0, 0]


def test_clip_preserves_null_and_nan(spark):
    *clipped, nan_value = evaluate_expression(
        spark, clip, [-1.0, 0.5, math.inf, None, math.nan], "double"
    )
    assert clipped == [0.0, 0.5, 1.0, None]
    assert math.isnan(nan_value)
    with pytest.raises(ValueError, match="above the upper bound"):
        clip("x", 1, 0)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_only_last_bin_includes_upper_bound(spark):
    def make_binner(upper_bound):
        return lambda x: equal_width_bin(x, F.lit(0), F.lit(upper_bound), 4)

    assert evaluate_expression(spark, make_binner(8), [0, 1, 2, 7, 8], "int") == [
        0,
        0,
        1,
        3,
        3,
    ]
    assert evaluate_expression(spark, make_binner(0), [0], "int") == [0]


def test_sanitized_column_names_are_unique():
    names = sanitize_column_names([" YR MTH", "yr_mth", "é", "Key"], taken=["key"])
    assert list(names.values()) == ["yr_mth", "yr_mth_2", "unnamed", "key_2"]


def test_csv_parser_skips_byte_order_mark_and_empty_lines(spark):
    text = BYTE_ORDER_MARK + '\r\n"A",B\r\n\n"1,2","say ""hi""\nagain"\r\n""\n \n,'
    expected = [["A", "B"], ["1,2", 'say "hi"\nagain'], [""], [" "], ["", ""]]
    assert parse_documents(spark, [text, "", None]) == [expected, [], None]


def test_csv_parser_handles_large_fields_and_malformed_quotes(spark):
    long_cell = 'a""b\n' * 200_000
    (records,) = parse_documents(spark, [f'H\n"{long_cell}"'])
    assert records == [["H"], [long_cell.replace('""', '"')]]
    assert all(parse_documents(spark, ['H\n"never closed\n1', 'H\n"a"b,c"d']))


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\r\né', max_size=5), min_size=1, max_size=4), max_size=6
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_parser_round_trips_stdlib_writer_output(spark, records, line_end, quoting):
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end, quoting=quoting).writerows(records)
    assert parse_documents(spark, [text.getvalue()]) == [records]
