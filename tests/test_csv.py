import datetime as dt
import random

import pytest
from pyspark.sql.types import StructType

from tablefit.sources.csv_files import export_csv, read_csv, read_exported_csv
from tablefit.sources.csv_lines import classify_lines, parse_records, read_csv_lines
from tablefit.sources.tables import from_records
from tests.support import INF, NAN, assert_same_rows, explain_plan

HEADER = ["Row ID", "Unit Price", "cost.usd"]

# Synthetic data: deliberately malformed lines, each mapped to its expected classification.
LINES = {
    "Row ID,Unit Price,cost.usd": "skipped",
    "": "skipped",
    "1,2.5,3": "record",
    " +02 , 1e2 ,NA": "record",
    '3,"4,inf': "record",
    "4,,1e999": "record",
    " ": "rejected",
    "5,1": "rejected",
    "6,1,2,": "rejected",
    "7.0,1,2": "rejected",
    "9223372036854775808,1,2": "rejected",
}


@pytest.fixture
def lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\r\n".join(LINES).encode("utf-8-sig"))
    return read_csv_lines(spark, str(tmp_path))


def test_parses_only_lines_with_expected_field_count_and_integer_key(lines):
    records_df = parse_records(lines, HEADER)
    assert records_df.dtypes == list(zip(HEADER, ["bigint", "double", "double"]))
    assert records_df.collect() == [
        (1, 2.5, 3.0),
        (2, 100.0, None),
        (3, None, None),
        (4, None, None),
    ]
    assert "Exchange" not in explain_plan(records_df)


def test_classifies_every_line_and_preserves_rejected_text(lines):
    actual = (
        classify_lines(lines, HEADER).select("file_name", "kind", "line_text").collect()
    )
    assert actual == [
        ("a.csv", kind, text if kind == "rejected" else None)
        for text, kind in LINES.items()
    ]


def test_schema_inference_handles_null_tokens_and_escaped_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,Unit Price,a.note,ok,blank\n1,1.5,"a ""b"", c",TRUE,\n2,NA,x\\,null,N/A\n3,,y,false,\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
    ]
    assert df.collect() == [
        (1, 1.5, 'a "b", c', True, None),
        (2, None, "x\\", None, None),
        (3, None, "y", False, None),
    ]


def test_column_with_infinities_is_inferred_as_numeric(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\ninf\n-Infinity\n")
    assert read_csv(spark, str(tmp_path)).collect() == [(1.0,), (INF,), (-INF,)]


def test_explicit_schema_overrides_inference_and_supports_multiline_fields(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('code,note\n007,"two\nlines"\n')
    schema = StructType.fromDDL("code string, note string")
    df = read_csv(spark, str(tmp_path), schema)
    assert df.collect() == [("007", "two\nlines")]


def test_infers_dates_and_timestamps_and_preserves_leading_zeros(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "day,time,both,zoned,no_day,code,number\n"
        "2024-01-02,2024-01-02 03:04:05,2024-01-02,2024-01-02T03:04:05Z,2023-02-29,02134,0\n"
        "NA,2024-01-02T03:04:05.5,2024-01-02 03:04:05,2024-01-02 03:04:05+01:00,2024-01-02,7,0.5\n"
    )
    df = read_csv(spark, str(tmp_path))
    timestamp = dt.datetime(2024, 1, 2, 3, 4, 5)
    expected_dtypes = "date timestamp_ntz timestamp_ntz timestamp string string double"
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes.split()
    expected = (
        timestamp.date(),
        timestamp,
        dt.datetime(2024, 1, 2),
        "2023-02-29",
        "02134",
        0.0,
    )
    assert df.drop("zoned").first() == expected


def test_uses_per_file_headers_and_splits_files_where_possible(
    spark, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a [1]+%20.csv").write_text(
        "\n" * 1_500 + "a,b\n" + "10,20\n" * 1_000 + "10\n"
    )
    (tmp_path / "b.csv").write_bytes(
        '\r\nb,a\r\n"two\nlines",30\r\n'.encode("utf-8-sig")
    )
    df = read_csv(spark, str(tmp_path))
    assert_same_rows(
        df.collect(), [(10, "20")] * 1_000 + [(10, None), (30, "two\nlines")]
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("a,b\n3,4,5,6", "more fields than its header's 2: 3,4,5,6"),
        ('a,b\n\n"x\ny",4,,6', "more fields"),
        ("a,c\n3,4", "b.csv has the columns"),
        ("7,7\n3,4", "b.csv repeats a name"),
        ('a,"b\n3,4', "header of .*b.csv cannot be read"),
    ],
)
def test_rejects_files_with_extra_fields_or_invalid_headers(
    spark, tmp_path, second_file, complaint
):
    (tmp_path / "a.csv").write_text('a,b\n"1,1,1",2')
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_export_round_trip_is_lossless(spark, settings, tmp_path, zone):
    settings("spark.sql.session.timeZone", zone)
    # Synthetic data: random strings built from characters that commonly break CSV parsing.
    rng = random.Random(2)
    fragments = ['"', ",", "\\", "\n", "\r", "\r\n", "\t", " ", "#"]
    fragments += ["\x00", "\ufeff", "é配😀", "0", "NA"]
    texts = [None, "", "null", "\\N", "x" * 30_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)]
    numbers = [None, NAN, INF, -INF, -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    dates = [None, dt.date(1, 1, 1), dt.date(1582, 10, 10), dt.date(9999, 12, 31)]
    # The 2018 timestamp falls in a daylight saving gap, so it does not exist in America/Sao_Paulo.
    timestamps = [
        None,
        dt.datetime(2018, 11, 4, 0, 30, 0, 123_456),
        dt.datetime(1, 1, 1),
    ]
    records = [
        (
            text,
            i,
            rng.choice(numbers),
            rng.choice(dates),
            rng.choice(timestamps),
            rng.choice(texts),
        )
        for i, text in enumerate(texts)
    ]
    schema = "a string, i int, x double, d date, t timestamp_ntz, z string"
    df = from_records(spark, records, schema)
    export_csv(df, str(tmp_path / "out"))
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    reloaded = (
        read_exported_csv(spark, str(tmp_path / "out"), df.schema)
        .orderBy("i")
        .toArrow()
    )
    assert [repr(tuple(row.values())) for row in reloaded.to_pylist()] == list(
        map(repr, records)
    )


def test_export_preserves_all_null_rows(spark, tmp_path):
    df = from_records(spark, [(None, None), (1, 2.0)], "i int, x double")
    export_csv(df, str(tmp_path / "out"))
    reloaded_df = read_exported_csv(spark, str(tmp_path / "out"), df.schema)
    assert_same_rows(reloaded_df.collect(), df.collect())
    with pytest.raises(ValueError, match="empty line"):
        export_csv(df.select("x"), str(tmp_path / "single"))
