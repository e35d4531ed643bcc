"""Tests that parsing minute timestamps and speeds without a regex is as strict as regex validation."""

from itertools import combinations, product

from pyspark.sql import functions as F

from lanecast.functions.clock import parse_minute
from lanecast.functions.numeric import finite_or_null
from lanecast.functions.text import parse_decimal
from tests.builders import create_dataframe


def test_parse_minute_matches_reference_without_using_regex(spark):
    # Synthetic malformed input: replace or delete the characters at any two positions of a valid timestamp.
    valid = "2025-10-21 08:30:00"
    replacements = ["", *"01-: T+.Z\t\n\x00٣"]
    candidates = {
        valid[:i] + first_char + valid[i + 1 : j] + second_char + valid[j + 1 :]
        for i, j in combinations(range(len(valid) + 1), 2)
        for first_char, second_char in product(replacements, repeat=2)
    }
    df = create_dataframe(
        spark, "value string", [(text,) for text in (None, *candidates)]
    )
    expected = F.when(
        df.value.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:00\z"),
        df.value.try_cast("timestamp_ntz"),
    )
    assert df.filter(~parse_minute(df.value).eqNullSafe(expected)).collect() == []
    assert "rlike" not in str(parse_minute(df.value)).lower()


def test_parse_decimal_matches_regex_reference(spark):
    # Synthetic input: every string of up to four characters drawn from those a cast recognizes.
    candidates = (
        "".join(chars)
        for length in range(5)
        for chars in product("019.eE+-dfxp \t\n\x00٣", repeat=length)
    )
    df = create_dataframe(
        spark,
        "value string",
        [(text,) for text in (None, "1e999", "0x1p3", "NaN", "Infinity", *candidates)],
    )
    is_decimal = df.value.rlike(r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z")
    expected = F.when(is_decimal, finite_or_null(df.value.try_cast("double")))
    assert df.filter(~parse_decimal(df.value).eqNullSafe(expected)).collect() == []
