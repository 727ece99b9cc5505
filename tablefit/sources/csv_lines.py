"""Line-by-line validation of CSV files with a known header, an integer key and numeric measures.

Spark's CSV reader pads or truncates malformed lines to fit the schema, and whether it detects them
depends on column pruning. This module classifies each line as a record, skipped (a header or an
empty line) or rejected, regardless of the downstream query. Quotes have no special meaning in these
files, so they are splittable at any line boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    get,
    lit,
    max_by,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tablefit.functions.columns import column
from tablefit.functions.numbers import finite_or_null, parse_decimal, parse_integer
from tablefit.sources.tables import stream_parquet, stream_reader

RECORD = "record"
SKIPPED = "skipped"
REJECTED = "rejected"

# Spark returns the file name URL-encoded. Escape plus signs so they are not decoded as spaces.
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_csv_lines(
    spark: SparkSession, source: str, streaming: bool = False
) -> DataFrame:
    """Read every CSV line, including headers, as ``file_name, line_text``.

    The source is a CSV file, a directory of them, or a ``.parquet`` archive that stores such files
    with one row per line. An archive is read in place rather than unpacked first.
    """
    if is_archive(source):
        archive_df = (
            stream_parquet(spark, source) if streaming else spark.read.parquet(source)
        )
        return archive_df.select("file_name", "line_text")
    reader = stream_reader(spark) if streaming else spark.read
    return reader.text(source).selectExpr(FILE_NAME, "value AS line_text")


def file_headers(lines_df: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    """Validate each file's header and return its ``file_name``, ``header`` names and ``status``.

    Any line with one of the expected names as a field is a header, regardless of its position. The
    status is ``ok``, ``reordered``, ``different`` or ``missing``. If a file has several headers, the
    one with the most severe status is reported. Files with no non-empty lines are omitted.
    """
    text = col("line_text")
    header = col("header")
    expected_header = lit(list(expected_names))
    names_pattern = "|".join(rf"\Q{name}\E" for name in expected_names)
    # Data records start with a digit, so the lookahead skips the search for them.
    is_header = text.rlike(
        rf"(?s)\A(?![0-9]).*?(?<![^,]) *+(?:{names_pattern}) *+(?:,|\z)"
    )
    headers_df = lines_df.filter(text != "").select(
        "file_name", when(is_header, text).alias("line_text")
    )
    status = (
        when(header.isNull(), "missing")
        .when(header == expected_header, "ok")
        .when(array_sort(header) == array_sort(expected_header), "reordered")
        .otherwise("different")
    )
    fields = transform(split(text, ","), lambda name: trim(name))
    validated_df = (
        headers_df.distinct().withColumn("header", fields).withColumn("status", status)
    )
    severity = array_position(
        lit(["missing", "ok", "different", "reordered"]), col("status")
    )
    most_severe = max_by(struct("header", "status"), struct(severity, "header")).alias(
        "worst"
    )
    return (
        validated_df.groupBy("file_name")
        .agg(most_severe)
        .select("file_name", "worst.*")
    )


def key_text() -> Column:
    """Return the line's first field as a trimmed, unparsed string."""
    return trim(substring_index("line_text", ",", 1))


def parse_records(
    lines_df: DataFrame, header: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid records into the `header` columns, followed by the `keep` columns.

    Malformed lines are dropped, as are header lines at any position because they have no valid key.
    The key is a ``bigint``. Measures are doubles, or null if they are not finite decimal numbers.
    """
    return _parse_typed_columns(
        lines_df.filter(_is_record(header)), col("line_text"), header, keep
    )


def classify_lines(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Tag each line with its ``kind``, keeping parsed fields for records and raw text for rejects."""
    text, kind = col("line_text"), col("kind")
    is_skippable = (text == "") | text.startswith(f"{header[0]},")
    classified_df = lines_df.withColumn(
        "kind",
        when(_is_record(header), RECORD)
        .when(is_skippable, SKIPPED)
        .otherwise(REJECTED),
    )
    parsed_df = _parse_typed_columns(
        classified_df,
        when(kind == RECORD, text),
        header,
        ["file_name", "line_text", "kind"],
    )
    return parsed_df.withColumn("line_text", when(kind == REJECTED, text))


def is_archive(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _is_record(header: Sequence[str]) -> Column:
    field_count_matches = col("line_text").rlike(
        rf"\A(?:[^,]*+,){{{len(header) - 1}}}[^,]*+\z"
    )
    return field_count_matches & parse_integer(key_text()).isNotNull()


def _parse_typed_columns(
    lines_df: DataFrame, text: Column, header: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    key, *measures = header
    fields = col("fields")
    parsed_df = lines_df.select(split(text, ",").alias("fields"), *keep).select(
        get(fields, 0).try_cast("bigint").alias(key),
        *(
            parse_decimal(get(fields, i)).alias(name)
            for i, name in enumerate(measures, 1)
        ),
        *keep,
    )
    return parsed_df.withColumns(
        {name: finite_or_null(column(name)) for name in measures}
    )
