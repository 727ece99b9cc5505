"""Read arbitrary CSV files with schema inference, and export DataFrames to CSV losslessly."""

import csv
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tablefit.functions.columns import column, to_columns
from tablefit.functions.numbers import is_full_match
from tablefit.sources import filesystem
from tablefit.sources.csv_fields import (
    DATE,
    FIELD,
    MISSING_TOKENS,
    TIME,
    TYPE_FLAGS,
    common_type,
    compatible_type_flags,
)

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
# Unless charToEscapeQuoteEscaping is also the quote, the reader drops NUL characters next to quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

EXPORT_CSV_OPTIONS = CSV_OPTIONS | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable (one task reads each), so cap the size of exported files.
ROWS_PER_FILE = 1_000_000

INFERRED_TYPES = TYPE_FLAGS | {"date": 8, "timestamp_ntz": 16, "timestamp": 32}
# Each distinct column order adds a separate scan to the query plan.
MAX_COLUMN_ORDERS = 50

_CORRUPT_RECORD_COLUMN = "_misfit_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV files with headers into a typed DataFrame, treating `null_values` as null.

    Each file is read using its own header, so column order may vary. Records are never truncated and
    columns are never renamed: mismatched or duplicate column names, or a record with extra fields,
    raise `ValueError`. Short records are padded with nulls and repeated header rows are dropped.
    Files are splittable unless they contain quoted line breaks.

    Without a schema, each column gets the first of `INFERRED_TYPES` compatible with all its values. A
    leading zero, as in the postal code 02134, keeps a column ``string``. Timestamps are inferred as
    ``timestamp`` if they include a time zone, and ``timestamp_ntz`` otherwise.
    """
    names, paths_by_layout = _inspect_files(spark, path)
    layout_dfs = (
        _read_as_strings(spark, *layout, paths)
        for layout, paths in paths_by_layout.items()
    )
    raw_df = reduce(DataFrame.unionByName, layout_dfs)
    strings_df = raw_df.withColumns(
        {n: when(~column(n).isin(*null_values), column(n)) for n in names}
    )
    types = _check_records(strings_df, names, infer=schema is None)
    if schema is not None:
        types = {field.name: field.dataType for field in schema}
    return strings_df.select(
        *(
            column(name).try_cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, encoding null as an empty field and an empty string as ``""``."""
    if len(df.columns) == 1 and not df.filter(column(df.columns[0]).isNull()).isEmpty():
        raise ValueError(
            "A null in a table of one column would be an empty line, which CSV drops"
        )
    df.write.options(**EXPORT_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`, preserving every value exactly."""
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # Spark substitutes nullValue for an unquoted empty field. A unique sentinel keeps nulls
    # distinct from empty strings and from strings such as NA.
    reader = spark.read.options(
        **EXPORT_CSV_OPTIONS, multiLine=has_strings, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def _inspect_files(
    spark: SparkSession, path: str
) -> tuple[tuple[str, ...], dict[tuple, list[str]]]:
    """Return the first file's column names, and all paths grouped by (column names, multiline).

    Files are inspected on the executors. The driver collects one row per file, which is comparable
    to listing the directory.
    """
    line = col("value")
    metadata = col("_metadata")
    has_unclosed_quote = line.contains('"') & ~line.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")
    line_position = struct(metadata.file_block_start, monotonically_increasing_id())
    lines_df = spark.read.text(path).filter(trim(line) != "")
    lines_df = lines_df.select(
        line, metadata.file_path.alias("file"), line_position.alias("place")
    )
    files_df = lines_df.groupBy("file").agg(
        min_by(line, "place"), bool_or(has_unclosed_quote)
    )
    expected_names = None
    paths_by_layout = defaultdict(list)
    for file_uri, header, multiline in sorted(files_df.collect()):
        names = _header_names(header, unquote(file_uri))
        expected_names = expected_names or names
        if set(names) != set(expected_names):
            raise ValueError(
                f"{unquote(file_uri)} has the columns {names}, but others have {expected_names}"
            )
        paths_by_layout[names, multiline].append(
            filesystem.escape_glob(unquote(file_uri))
        )
    if not paths_by_layout:
        raise ValueError(f"No file with a header in {path}")
    if len({names for names, _ in paths_by_layout}) > MAX_COLUMN_ORDERS:
        raise ValueError(
            f"The files order their columns in more than {MAX_COLUMN_ORDERS} ways"
        )
    return expected_names, (
        paths_by_layout
        if len(paths_by_layout) > 1
        else dict.fromkeys(paths_by_layout, [path])
    )


def _header_names(header: str, file_path: str) -> tuple[str, ...]:
    """Parse column names from a header line. As in Spark, an empty name becomes ``_c<position>``."""
    try:
        (fields,) = csv.reader([header], strict=True)
    except csv.Error as exc:
        raise ValueError(f"The header of {file_path} cannot be read: {exc}") from None
    names = tuple(name or f"_c{position}" for position, name in enumerate(fields))
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"The header of {file_path} repeats a name: {header}")
    return names


def _read_as_strings(
    spark: SparkSession, names: Sequence[str], multiline: bool, paths: list[str]
) -> DataFrame:
    """Read all fields as strings, with a corrupt record column for rows with the wrong field count."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, _CORRUPT_RECORD_COLUMN)]
    )
    validation_options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "columnPruning": False,
    }
    df = (
        spark.read.options(**CSV_OPTIONS, **validation_options, multiLine=multiline)
        .schema(schema)
        .csv(paths)
    )
    # Spark does not skip a header that follows a BOM and an empty line.
    return df.filter(array(*to_columns(names)) != lit(list(names)))


def _check_records(
    strings_df: DataFrame, names: Sequence[str], infer: bool
) -> dict[str, str]:
    """Raise if any record has extra fields, optionally inferring column types in the same pass."""
    has_extra_fields = col(_CORRUPT_RECORD_COLUMN).rlike(
        rf"\A[\r\n]*+(?:{FIELD},){{{len(names)}}}+"
    )
    fields = posexplode(array(*to_columns(names if infer else names[:1])))
    flagged_df = strings_df.withColumn(
        _CORRUPT_RECORD_COLUMN,
        when(has_extra_fields, left(_CORRUPT_RECORD_COLUMN, lit(200))),
    )
    fields_df = flagged_df.select(
        col(_CORRUPT_RECORD_COLUMN).isNotNull().alias("wide"),
        fields.alias("position", "text"),
    )
    inferred_type = common_type(_compatible_type_flags(col("text")), INFERRED_TYPES)
    column_results = (
        fields_df.groupBy("position").agg(inferred_type, bool_or("wide")).collect()
    )
    if any(has_malformed for *_, has_malformed in column_results):
        example = (
            flagged_df.dropna(subset=_CORRUPT_RECORD_COLUMN)
            .first()[_CORRUPT_RECORD_COLUMN]
            .strip()
        )
        raise ValueError(
            f"A record has more fields than its header's {len(names)}: {example}"
        )
    types = {position: data_type for position, data_type, _ in column_results}
    return {name: types.get(position, "string") for position, name in enumerate(names)}


def _compatible_type_flags(text: Column) -> Column:
    flags = INFERRED_TYPES
    timestamp_pattern = rf"{DATE}[ T]{TIME}(?:\.[0-9]{{1,6}})?"

    def is_parsable(pattern: str, data_type: str) -> Column:
        return is_full_match(text, pattern) & text.try_cast(data_type).isNotNull()

    return (
        when(is_parsable(DATE, "date"), flags["date"] | flags["timestamp_ntz"])
        .when(is_parsable(timestamp_pattern, "timestamp_ntz"), flags["timestamp_ntz"])
        .when(
            is_parsable(timestamp_pattern + "(?:Z|[+-][0-9]{2}:[0-9]{2})", "timestamp"),
            flags["timestamp"],
        )
        .when(is_full_match(text, "0[0-9]++"), 0)
        # Accept infinity so one overflowed value does not force a numeric column to string.
        .when(is_full_match(text, "(?i)[+-]?inf(?:inity)?"), flags["double"])
        .otherwise(compatible_type_flags(text))
    )
