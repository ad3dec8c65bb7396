"""Edge-case tests for the date, text and geo column functions."""

from datetime import date

import pytest

from landfall.functions import dates, geo, text
from tests.made_up import INF, NAN, columns


def assert_function_results(spark, function, cases):
    results = columns(spark, value=list(cases)).select(function("value")).collect()
    assert [result for (result,) in results] == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_date_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    skipped_in_apia = date(2011, 12, 30)
    assert_function_results(spark, dates.sas_days_to_date, {18991.0: skipped_in_apia})
    assert_function_results(spark, dates.year_first_date, {"20111230": skipped_in_apia})
    assert_function_results(
        spark, dates.iso_text, {skipped_in_apia: "2011-12-30", date.min: "0001-01-01"}
    )


def test_sas_days_round_down_and_return_null_when_out_of_range(spark):
    cases = {
        0.0: date(1960, 1, 1),
        59.0: date(1960, 2, 29),
        -0.5: date(1959, 12, 31),
        20566.9: date(2016, 4, 22),
        -715509.0: date.min,
        2936549.9: date.max,
    }
    out_of_range = dict.fromkeys([-715509.1, 2936550.0, 1e12, INF, -INF, NAN, None])
    assert_function_results(spark, dates.sas_days_to_date, cases | out_of_range)


def test_date_parsers_require_exact_format_and_valid_date(spark):
    non_dates = dict.fromkeys(["OPEN", "00000000", "", "٢٠١٦٠٢٢٩", None])
    leap_day = date(2016, 2, 29)
    invalid = dict.fromkeys(
        ["20150229", "00000101", "20160229\n", " 20160229", "2016229"]
    )
    assert_function_results(
        spark, dates.year_first_date, {"20160229": leap_day} | invalid | non_dates
    )
    invalid = dict.fromkeys(["29022016", "01010000", "02291500"])
    assert_function_results(
        spark,
        dates.month_first_date,
        {"10101582": date(1582, 10, 10)} | invalid | non_dates,
    )
    invalid = dict.fromkeys(["2016-2-29", "2016-02-29T00", "2016-02", "0000-01-01"])
    assert_function_results(
        spark, dates.iso_date, {"2016-02-29": leap_day} | invalid | non_dates
    )


def test_number_parsers_accept_only_plain_decimals(spark):
    invalid = dict.fromkeys(
        ["1e5", "+1", "1.", ".5", "12,400", "NaN", "12D", "1" * 16, "", None]
    )
    assert_function_results(
        spark, text.number, {" -1.50\t": -1.5, "007": 7.0, "9" * 15: 1e15 - 1} | invalid
    )
    assert_function_results(
        spark, text.whole_number, {"\r\n-12\t": -12, "1.0": None} | invalid
    )


def test_text_normalization(spark):
    assert_function_results(
        spark, text.folded, {"\t ÎLE\r\n": "île", "\xa0a": "\xa0a", None: None}
    )
    assert_function_results(
        spark, text.strip_quotes, {"\t'' it's '' ": "it's", '"a"': '"a"'}
    )
    assert_function_results(
        spark, text.without_leading_zeros, {" 00120 ": "120", "000": None}
    )
    assert_function_results(
        spark,
        lambda name: text.in_list(name, ("us",)),
        {"us": True, "usa": False, None: False},
    )


def test_split_field_distinguishes_missing_from_empty(spark):
    assert_function_results(
        spark,
        lambda value: text.split_field(value, 1),
        {"A, B, C": "B", "A,": "", "A": None},
    )
    assert_function_results(
        spark, lambda value: text.split_field(value, 1, "|"), {"a|b": "b"}
    )


def test_coordinate_parsers_require_two_numbers_in_range(spark):
    invalid = dict.fromkeys(
        ["41.25, -103.75", "1, 2, 3", "1", "180.01, 0", "a, b", None]
    )
    assert_function_results(
        spark, geo.coordinate_position, {" -180 ,\t90": (-180.0, 90.0)} | invalid
    )

    coordinates_df = columns(
        spark,
        latitude=["41.62N", "3S", "-3S", "91N", "4n", "4E"],
        longitude=["88.47W", "180E", "1E", "1E", "1E", "1N"],
    )
    positions = coordinates_df.select(
        geo.parse_compass_position("latitude", "longitude")
    ).collect()
    assert [position for (position,) in positions] == [
        (-88.47, 41.62),
        (180, -3),
        *[None] * 4,
    ]
