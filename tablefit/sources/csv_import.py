"""Parse CSV files with known columns, in any order, into typed records with rejection reasons.

An unclosed quote invalidates the whole file, so each file is parsed by the task that reads it and
must fit in that task's memory. There is no shuffle, and a malformed file never blocks the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_sort,
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    size,
    transform,
    translate,
    when,
)

from tablefit.functions.columns import column
from tablefit.sources.csv_fields import parse_as, split_fields, split_records, unquote
from tablefit.sources.csv_lines import FILE_NAME, is_archive


def read_whole_files(spark: SparkSession, source: str) -> DataFrame:
    """Read ``file_name, csv_text`` from a CSV file, a directory, or a ``.parquet`` archive of files."""
    if is_archive(source):
        return spark.read.parquet(source).select("file_name", "csv_text")
    return spark.read.text(source, wholetext=True).selectExpr(
        FILE_NAME, "value AS csv_text"
    )


def import_records(
    files_df: DataFrame, types: Mapping[str, str], required_cols: Sequence[str]
) -> DataFrame:
    """Parse files into the columns in `types`, plus ``file_name, record_no, reason, record_text``.

    The header must list each column once; matching ignores case and treats spaces as underscores.
    Fields that cannot be parsed become null. ``reason`` is null for valid records, and otherwise
    ``wrong_width`` or ``missing_<column>`` for the first null in `required_cols`. A file rejected
    as ``empty_file``, ``unclosed_quote`` or ``wrong_header`` produces a single row for its header
    (record 0). Rejected rows keep their ``record_text``.
    """
    records_df = _split_files(files_df, list(types)).withColumn(
        "fields", split_fields(col("record"))
    )
    raw_cols = {
        f"_text{i}": unquote(get("fields", get("places", i))) for i in range(len(types))
    }
    parsed_cols = {
        name: parse_as(col(raw_name), data_type)
        for raw_name, (name, data_type) in zip(raw_cols, types.items())
    }
    reason = coalesce(
        "fault",
        when(size("fields") != len(types), "wrong_width"),
        *(when(column(name).isNull(), f"missing_{name}") for name in required_cols),
    )
    validated_df = (
        records_df.withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
    )
    rejected_text = when(col("reason").isNotNull(), btrim("record", lit("\r\n")))
    audit_cols = "file_name", "record_no", "reason", rejected_text.alias("record_text")
    return validated_df.select(*map(column, types), *audit_cols)


def _split_files(files_df: DataFrame, names: list[str]) -> DataFrame:
    """Explode files into records, with column positions (``places``) and any file error (``fault``)."""
    lines, header = col("lines"), col("header")
    normalized_header = transform(
        split_fields(get(lines, 0)),
        lambda name: translate(lower(unquote(name)), " ", "_"),
    )
    file_error = (
        when(header.isNull(), "empty_file")
        .when(array_contains(lines, ""), "unclosed_quote")
        .when(array_sort(header) != lit(sorted(names)), "wrong_header")
    )
    positions = transform(
        lit(names), lambda name: (array_position(header, name) - 1).cast("int")
    )
    validated_df = (
        files_df.select("file_name", split_records(col("csv_text")).alias("lines"))
        .withColumn("header", normalized_header)
        .withColumns({"fault": file_error, "places": positions})
    )
    output_lines = when(col("fault").isNull(), lines).otherwise(array(get(lines, 0)))
    indexed_records = posexplode(output_lines).alias("record_no", "record")
    records_df = validated_df.select("file_name", "fault", "places", indexed_records)
    return records_df.filter("record_no > 0 OR fault IS NOT NULL")
