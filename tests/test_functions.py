import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablefit.functions.formatting import format_dollars, format_fixed
from tablefit.functions.numbers import (
    WHITESPACE_PATTERN,
    finite_or_null,
    parse_decimal,
    parse_integer,
)
from tablefit.operators.scenarios import with_bad_fields, parse_scenarios
from tablefit.sources.tables import from_records
from tests.support import INF, NAN


def evaluate(spark, values, data_type, *expressions):
    return (
        from_records(spark, zip(values), f"v {data_type}")
        .select(*expressions)
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_formatting_matches_python_exactly(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    rng = np.random.default_rng(1)
    midpoints = np.concatenate(
        [(np.arange(2000) + 0.5) / 100, (np.arange(2000) + 0.5) / 1000]
    )
    values = [
        *(0.0, -0.0, -0.001, 0.125, 2.675, -1234.565, 999.995, 999_999.9996, 5e-324),
        *(2.0**53, 2.0**63, math.nextafter(2.0**63, 0), -1e23, 1.7976931348623157e308),
        *np.concatenate(
            [midpoints, np.nextafter(midpoints, 0), np.nextafter(midpoints, INF)]
        ).tolist(),
        *(rng.normal(size=3000) * 10.0 ** rng.integers(-6, 25, 3000)).tolist(),
    ]
    value_col = col("v")
    result = evaluate(
        spark, values, "double", format_dollars(value_col), format_fixed(value_col, 3)
    )
    assert list(map(tuple, result)) == [(f"${x:,.2f}", f"{x:.3f}") for x in values]


def test_null_and_non_finite_values_format_as_null(spark):
    result = evaluate(spark, [None, NAN, INF, -INF], "double", format_dollars(col("v")))
    assert [text for (text,) in result] == [None] * 4


def test_parse_decimal_enforces_strict_syntax(spark):
    valid = [" 1.5 ", "\t2\n", "\x0b3\x0c", "1e3", "+.5", "3.", "-0.1E-2", "1e-999"]
    valid += ["0" * 5000 + "7"]
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "1,5",
        "$20",
        "3d",
        "3f",
        "0x1A",
        "0x1p3",
        "1_000",
        "nan",
    ]
    invalid += [
        "inf",
        "1e999",
        "1 2",
        "\u00a01",
        "1\x00",
        "1\u2028",
        "٣",
        "−1",
        "1" * 5000 + "x",
    ]
    result = evaluate(
        spark,
        valid + invalid,
        "string",
        finite_or_null(parse_decimal(col("v"), WHITESPACE_PATTERN)),
    )
    assert [number for (number,) in result] == [
        *map(float, valid),
        *[None] * len(invalid),
    ]


def test_parse_integer_accepts_only_64_bit_integers(spark):
    inputs = [
        " +007 ",
        "-9223372036854775808",
        "9223372036854775808",
        "3.0",
        "1e3",
        "\t1",
        "",
    ]
    result = evaluate(spark, inputs, "string", parse_integer(col("v")))
    assert [number for (number,) in result] == [
        7,
        -(2**63),
        None,
        None,
        None,
        None,
        None,
    ]


def test_bad_fields_are_listed_in_feature_order(spark):
    records = [(1, "1", "2"), (2, "x", "2"), (3, None, "1e999")]
    requests_df = from_records(spark, records, "id int, b_text string, a_text string")
    parsed_df = with_bad_fields(
        parse_scenarios(requests_df, ["b", "a"], ["id"]), ["b", "a"]
    )
    assert parsed_df.collect() == [
        (1, 1.0, 2.0, None),
        (2, None, 2.0, "b"),
        (3, None, None, "b,a"),
    ]
