import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from hearthmart.functions import mortgage, places
from hearthmart.functions.casts import to_day, to_integer, to_number
from hearthmart.functions.clock import utc_day, utc_minute
from hearthmart.functions.numeric import is_finite, is_positive_finite, round_scaled
from hearthmart.functions.segments import segment_label, segment_number
from tests.support import assert_same_rows, make_dataframe, collect_rows

NAN, INF = math.nan, math.inf


def assert_maps(spark, data_type, column_fn, cases):
    input_df = make_dataframe(spark, f"n int, x {data_type}", enumerate(cases))
    assert_same_rows(
        input_df.select("n", column_fn(col("x"))), enumerate(cases.values())
    )


def test_to_number_parses_valid_strings_and_nulls_invalid(spark):
    valid = {
        "3": 3.0,
        "3.": 3.0,
        ".25": 0.25,
        " \t1.5\n": 1.5,
        "+7": 7.0,
        "-2.5E+3": -2500.0,
        "007": 7.0,
    }
    special = {"1_000": 1e3, "1_0.0_1e1_0": 10.01e10}
    special |= {"nan": NAN, "-NAN": NAN, "Inf": INF, "-infinity": -INF, "1e999": INF}
    invalid = [
        "",
        " ",
        ".",
        "1.2.3",
        "1,000",
        "1.5d",
        "1.5F",
        "0x1A",
        "0x1p3",
        "_1",
        "1_",
        "1__0",
    ]
    more_invalid = [
        "1_.5",
        "1e",
        "e5",
        "- 1",
        "١٢",
        "\x011",
        "1 ",
        "infinit",
        "$5",
        None,
    ]
    assert_maps(
        spark,
        "string",
        to_number,
        valid | special | dict.fromkeys(invalid + more_invalid),
    )


def test_to_integer_rounds_half_away_from_zero(spark):
    rounding_cases = {
        "3.0": 3,
        "3.7": 4,
        "2.5": 3,
        "3.5": 4,
        ".5": 1,
        "-0.5": -1,
        "0.49999999999999994": 0,
        "1e1": 10,
        "0": 0,
    }
    boundary_cases = {
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "-2147483648.4": -(2**31),
        "-2147483648.5": None,
    }
    assert_maps(
        spark,
        "string",
        to_integer,
        rounding_cases | boundary_cases | dict.fromkeys(["nan", "inf", "3+", None]),
    )


def test_to_day_parses_valid_dates_and_nulls_invalid(spark):
    valid = [
        "2024-01-05",
        "2024-1-5",
        "2024/01/05",
        " 2024-01-05",
        "2024-01-05 10:00:00",
        "2024-01-05\tnoon\n",
    ]
    invalid = [
        "2024",
        "2024-01",
        "20240105",
        "2024-02-30",
        "2024-01-05T10",
        "2024-01/05",
        "24-01-05",
        "0000-01-01",
    ]
    cases = dict.fromkeys(valid, date(2024, 1, 5)) | dict.fromkeys(
        [*invalid, "2024-01-050", "", None]
    )
    assert_maps(spark, "string", to_day, cases | {"2024-02-29": date(2024, 2, 29)})


def test_round_scaled_uses_binary_floating_point(spark):
    cases = {
        1.005: 1.0,
        2.675: 2.68,
        1234567.125: 1234567.13,
        -0.125: -0.13,
        NAN: NAN,
        INF: INF,
        None: None,
    }
    assert_maps(spark, "double", lambda x: round_scaled(x, 2), cases)
    assert_maps(
        spark,
        "double",
        lambda x: round_scaled(x, 0),
        {2.5: 3.0, -2.5: -3.0, 1e300: 1e300},
    )


def test_finite_predicates_reject_nan_and_infinity(spark):
    df = make_dataframe(
        spark,
        "x double",
        [(x,) for x in (-INF, -1.0, 0.0, 5e-324, 1e308, INF, NAN, None)],
    )
    assert collect_rows(df.filter(is_finite("x"))) == [
        (-1.0,),
        (0.0,),
        (5e-324,),
        (1e308,),
    ]
    assert collect_rows(df.filter(is_positive_finite("x"))) == [(5e-324,), (1e308,)]


def test_quoted_payment_matches_known_values(spark):
    payments_by_rate = {6.0: 1199.10, 3.0: 843.21, 0.0: None, None: None}
    assert_maps(
        spark,
        "double",
        lambda rate: mortgage.quoted_payment(lit(250_000.0), rate),
        payments_by_rate,
    )


def test_remaining_balance_matches_amortization_schedule(spark):
    price, rate = lit(250_000.0), lit(6.0)
    schedule_df = spark.range(361).select(
        mortgage.monthly_payment(price, rate),
        mortgage.remaining_balance(price, rate, col("id")),
    )
    expected_balance = 200_000.0
    for payment, balance in collect_rows(schedule_df):
        assert balance == pytest.approx(expected_balance, abs=1e-5)
        expected_balance += expected_balance * 0.005 - payment
    assert balance == 0


def test_affordability_tier_boundaries(spark):
    boundary_cases = {
        999.99: "$",
        1000.0: "$$",
        1999.99: "$$",
        2000.0: "$$$",
        3499.99: "$$$",
        3500.0: "$$$$",
    }
    assert_maps(
        spark,
        "double",
        mortgage.affordability_tier,
        boundary_cases | {-1.0: "$", NAN: "$$$$", None: "$$$$"},
    )


def test_bedroom_segment_labels(spark):
    labels = {
        0: "Studio",
        1: "1-Bed",
        4: "4-Bed",
        5: "5+ Bed",
        6: "5+ Bed",
        -1: "5+ Bed",
        None: "Unknown",
    }
    assert_maps(
        spark, "int", lambda bedrooms: segment_label(segment_number(bedrooms)), labels
    )


def test_zip_code_normalization(spark):
    valid = dict.fromkeys(["601", "601.0", "00601", "00601-0042"], "00601")
    invalid = dict.fromkeys(["", "123456", "601.5", "601-1", "601\n", " 601", None])
    assert_maps(spark, "string", places.zip5, valid | invalid)


def test_street_and_place_name_normalization(spark):
    assert_maps(
        spark,
        "string",
        places.clean_street,
        {" 12  Elm St. , Apt 3 ": "12 elm st apt 3", "1.2": "12"},
    )
    assert_maps(spark, "string", places.house_number, {"012b elm": "012", "elm 12": ""})
    assert_maps(
        spark,
        "string",
        places.place_key,
        {" CAÑADA   Hill ": "cañada hill", "Canada": "canada", "": ""},
    )


def test_time_buckets_are_utc(spark):
    end_of_day = datetime(2025, 3, 13, 23, 59, 59, 999_999, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    assert_maps(
        spark,
        "timestamp",
        utc_day,
        {end_of_day: date(2025, 3, 13), before_epoch: date(1969, 12, 31)},
    )
    assert_maps(
        spark, "timestamp", utc_minute, {end_of_day: datetime(2025, 3, 13, 23, 59)}
    )
