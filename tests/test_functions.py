"""Tests for column expressions. All malformed inputs are synthetic."""

import itertools
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabstand.functions import numbers, statistics, times
from cabstand.functions.csv_text import split_fields, unquote
from cabstand.operators.frames import create_local_df
from cabstand.periods import Period
from cabstand.session import overriding
from tests import by_hand
from tests.comparing import assert_rows, rows


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], {"value": data_type})
    return [result for (result,) in rows(df.select(column_fn(F.col("value"))))]


def make_malformed_timestamps(count: int) -> list[str]:
    rng, mutated = random.Random(1), []
    valid_timestamps = [
        "2023-03-12 02:30:00",
        "2024-02-29 23:59:59",
        "0001-01-01 01:01:01",
    ]
    for _ in range(count):
        chars = list(rng.choice(valid_timestamps))
        for _ in range(rng.randrange(1, 4)):
            del chars[rng.randrange(len(chars))]
            index = rng.choice([0, len(chars), rng.randrange(len(chars))])
            chars.insert(index, rng.choice("0123456789" * 2 + " -:.+TZ\t\n٣"))
        mutated.append("".join(chars))
    return mutated


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_exact_format(spark, ansi):
    inputs = [
        None,
        "",
        "2023-03-12 02:30:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
        "0000-01-01 00:00:00",
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00.0",
        "2023-01-01 10:00:00 ",
        " 2023-01-01 1:00:00",
        "+2023-01-01 1:00:00",
        "2023-01-01 1:1:1.25",
        "2023-01-01 1:1:1+01",
        "2023-01-01 1:1:1UTC",
        "2023-1-01T1:1:1 UTC",
        "12023-1-01 10:00:00",
        *make_malformed_timestamps(20_000),
    ]
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, times.parse_wall_clock, inputs)
    assert dict(zip(inputs, parsed)) == {
        text: by_hand.wall_clock(text) for text in inputs
    }


def test_epoch_seconds_ignore_dst_transitions(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(1500, 3, 1),
    ]
    seconds = evaluate(spark, times.to_seconds, timestamps, "timestamp_ntz")
    assert seconds == [(ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps]
    assert evaluate(spark, times.from_seconds, seconds, "bigint") == timestamps


NUMBER_TEXTS = [
    *(None, "", " 1", "1 ", "1\n"),
    *"0 -0 +7 007 1.0 1. 1.50 .8 . - 1.25E1 2e1 5e-1 1e400 1e-400 0e400 1000e-3".split(),
    *"12,50 $14.20 two NaN Infinity 1d 0x10 1e ٣".split(),
    *"2147483647 2147483648 -2147483648.00 9007199254740993".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808".split(),
]


def test_decimals_parse_strictly(spark):
    expected = [by_hand.parse_decimal(text) for text in NUMBER_TEXTS]
    assert evaluate(spark, numbers.parse_decimal, NUMBER_TEXTS) == expected


@pytest.mark.parametrize(("data_type", "bits"), [("int", 32), ("bigint", 64)])
def test_parse_integer_rejects_fractions_and_overflow(spark, data_type, bits):
    parsed = evaluate(
        spark, lambda text: numbers.parse_integer(text, data_type), NUMBER_TEXTS
    )
    assert parsed == [by_hand.whole(text, bits) for text in NUMBER_TEXTS]


def test_to_integer_does_not_truncate_or_lose_precision(spark):
    inputs = [
        "1.0",
        "1.0E7",
        "9007199254740993",
        "1.5",
        "NaN",
        "Infinity",
        "1e30",
        "two",
        None,
    ]
    result = evaluate(spark, lambda text: numbers.to_integer(text, "bigint"), inputs)
    assert result == [1, 10**7, 2**53 + 1, *[None] * 6]


def test_csv_splitting_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('a,"', repeat=size)
    ]
    lines += [
        '"' + 'long, ""text"" ' * 5000 + '",end',
        "," * 20_000 + '"x"',
        '"' + "open," * 9000,
    ]
    parsed = evaluate(
        spark, lambda line: F.transform(split_fields(line), unquote), lines
    )
    assert parsed == [by_hand.parse_csv_fields(line) for line in lines]


def test_percent_label_rounds_half_to_even(spark):
    labels = evaluate(
        spark, numbers.percent_label, [0.4, 0.5, 1.5, 2.5, 99.51, None], "double"
    )
    assert labels == ["0%", "0%", "2%", "2%", "100%", None]


def test_round_down_rounds_towards_negative_infinity(spark):
    values = [-0.01, 0.0, 0.25, 0.49, 1e300]
    bin_edges = evaluate(
        spark, lambda value: numbers.round_down(value, 0.25), values, "double"
    )
    assert bin_edges == [-0.25, 0.0, 0.25, 0.25, 1e300]


def test_is_non_negative_rejects_negative_and_non_finite_values(spark):
    values = [0.0, -0.0, 1e308, -0.5, math.nan, math.inf]
    assert (
        evaluate(spark, numbers.is_non_negative, values, "double")
        == [True] * 3 + [False] * 3
    )


def test_regression_and_correlation_handle_zero_variance(spark):
    points = [("line", 1.0, 5.0), ("line", 3.0, 9.0), ("single", 1.0, 1.0)]
    points += [("same x", 0.1, float(y)) for y in range(9)]
    points += [("same y", float(x), 0.1) for x in range(9)]
    x, y = F.col("x"), F.col("y")
    fits = (
        create_local_df(spark, points, {"case": "string", "x": "double", "y": "double"})
        .groupBy("case")
        .agg(
            statistics.slope(x, y), statistics.intercept(x, y), statistics.pearson(x, y)
        )
    )
    undefined = [(case, None, None, None) for case in ("single", "same x")]
    assert_rows(fits, [("line", 2.0, 3.0, 1.0), ("same y", 0.0, 0.1, None), *undefined])


def test_period_bounds_are_inclusive():
    june = Period.of("2023-06-01", "2023-06-30")
    assert june.days == 30
    assert june.following(2) == Period(date(2023, 7, 1), date(2023, 7, 2))
    assert june.in_year(2024) == Period.of("2024-06-01", "2024-06-30")
    with pytest.raises(ValueError, match="before it starts"):
        Period.of("2023-06-02", "2023-06-01")
