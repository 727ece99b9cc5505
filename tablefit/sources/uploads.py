"""Parse uploaded CSV files, stored one per row as ``file_id, csv_text``, each with its own schema.

Parsing uses narrow transformations and expressions that never raise, so the CSV text is not
shuffled and a bad file cannot fail the job. A file is ``malformed`` if it has an unclosed quote or
a record with more fields than the header, and ``empty`` if it has no header. Shorter records are
padded with nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    array_size,
    col,
    concat,
    exists,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tablefit.sources.csv_fields import (
    common_type,
    compatible_type_flags,
    split_fields,
    split_records,
    null_if_missing,
    unquote,
)


def upload_status(uploads_df: DataFrame) -> DataFrame:
    """Return ``file_id, status, n_columns, n_rows``; counts are null unless the file is ``ok``."""
    is_ok = col("status") == "ok"
    records = col("records")
    return _parse_uploads(uploads_df).select(
        "file_id",
        "status",
        when(is_ok, array_size(get(records, 0))).alias("n_columns"),
        when(is_ok, array_size(records) - 1).cast("bigint").alias("n_rows"),
    )


def upload_cells(uploads_df: DataFrame) -> DataFrame:
    """Return ``file_id, record_no, column_no, cell`` for ``ok`` files; missing cells are null."""
    data_df = _fields(uploads_df).filter(col("record_no") > 0)
    cell = null_if_missing(col("text")).alias("cell")
    return data_df.select("file_id", "record_no", "column_no", cell)


def upload_schemas(uploads_df: DataFrame) -> DataFrame:
    """Return ``file_id, column_no, column_name, column_type``, inferring types from all values."""
    is_header = col("record_no") == 0
    fields_df = _fields(uploads_df).select(
        "file_id",
        "column_no",
        unquote(get("header", col("column_no") - 1)).alias("column_name"),
        when(~is_header, null_if_missing(col("text"))).alias("cell"),
    )
    return fields_df.groupBy("file_id", "column_no", "column_name").agg(
        common_type(compatible_type_flags(col("cell"))).alias("column_type")
    )


def _parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return ``file_id, status, records``; records include the header and fields stay quoted."""
    lines_df = uploads_df.withColumn("lines", split_records(col("csv_text")))
    parsed_df = lines_df.select(
        "file_id",
        array_contains("lines", "").alias("unclosed"),
        transform("lines", split_fields).alias("records"),
    )
    records = col("records")
    has_extra_fields = exists(
        records, lambda record: size(record) > size(get(records, 0))
    )
    status = (
        when(get(records, 0).isNull(), "empty")
        .when(col("unclosed") | has_extra_fields, "malformed")
        .otherwise("ok")
    )
    return parsed_df.select("file_id", status.alias("status"), "records")


def _fields(uploads_df: DataFrame) -> DataFrame:
    """Explode ``ok`` files to one row per field, with unquoted ``text``. Record 0 is the header."""
    valid_records = when(col("status") == "ok", col("records"))
    records_df = _parse_uploads(uploads_df).select(
        "file_id",
        get("records", 0).alias("header"),
        posexplode(valid_records).alias("record_no", "record"),
    )
    padded = concat("record", array_repeat(lit(""), size("header") - size("record")))
    fields_df = records_df.select("*", posexplode(padded).alias("position", "field"))
    return fields_df.select(
        "file_id",
        "header",
        "record_no",
        (col("position") + 1).alias("column_no"),
        unquote(col("field")).alias("text"),
    )
