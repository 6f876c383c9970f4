"""Check rounding, number formatting and time arithmetic against the Python standard library."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa

from cotaste.functions.numbers import round_to_hundredths, format_double
from cotaste.functions.times import timestamp_literal, utc_date, utc_month
from cotaste.schemas import enforce_schema


def evaluate_expression(spark, values, expression):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    return zip(*df.selectExpr("x", f"{expression} AS y").toArrow().to_pydict().values())


def count_significant_digits(text):
    return len(Decimal(text).normalize().as_tuple().digits)


def test_round_to_hundredths_matches_documented_cases(spark):
    cases = {
        1.125: 112,
        0.375: 38,
        0.025: 3,
        0.075: 7,
        0.005: 1,
        0.0025: 0,
        1234.5: 123450,
        -0.025: -3,
        -1.125: -112,
    }
    assert (
        dict(evaluate_expression(spark, cases.keys(), round_to_hundredths("x")))
        == cases
    )


def test_round_to_hundredths_rounds_exact_binary_value_half_even(spark):
    rng = random.Random(1)
    terms = [
        half / 2 * count / total
        for half in range(1, 11)
        for count in range(1, 21)
        for total in range(count, 201)
    ]
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 16)
        for _ in range(400)
    ]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    for value, rounded in evaluate_expression(
        spark, terms + ties + near_ties, round_to_hundredths("x")
    ):
        assert (
            rounded == Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_EVEN) * 100
        ), value


def test_format_double_returns_shortest_representation(spark):
    cases = {
        5.0: "5.0",
        4.3: "4.3",
        0.0: "0.0",
        0.001: "0.001",
        0.00099: "9.9E-4",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
        -2e23: "-2.0E23",
        2.82879384806159e17: "2.82879384806159E17",
        1.5499999999999998: "1.5499999999999998",
    }
    assert dict(evaluate_expression(spark, cases.keys(), format_double("x"))) == cases


def test_format_double_round_trips_with_minimal_digits(spark):
    rng = random.Random(2)
    values = [
        float(f"{rng.randrange(1, 10 ** rng.randint(1, 17))}e{rng.randint(-40, 25)}")
        for _ in range(30_000)
    ]
    for value, text in evaluate_expression(spark, values, format_double("x")):
        assert float(text) == value
        assert count_significant_digits(text) == count_significant_digits(repr(value))


def test_dates_are_utc_regardless_of_session_timezone(cramped):
    month_end = timestamp_literal(
        datetime(2024, 2, 1, 5, 0, tzinfo=timezone(timedelta(hours=5, minutes=45)))
    )
    before_epoch = timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999999))
    df = cramped.range(1).selectExpr(
        utc_date(month_end), utc_month(month_end), utc_date(before_epoch)
    )
    assert tuple(df.first()) == (date(2024, 1, 31), "2024-01", date(1969, 12, 31))


def test_timestamp_ntz_is_interpreted_as_utc(cramped):
    ntz_df = cramped.range(1).selectExpr(
        "TIMESTAMP_NTZ'2024-01-01 00:00:00.000001' AS rated_at"
    )
    conformed_df = enforce_schema(ntz_df, {"rated_at": "timestamp"}, "ratings")
    assert (
        conformed_df.selectExpr("unix_micros(rated_at)").first()[0]
        == 1_704_067_200_000_001
    )
