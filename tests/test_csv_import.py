"""Tests for the raw CSV import, using Python's `csv` module as the reference parser."""

import csv
import datetime as dt
import io
import math
import re

from tablefit import cli
from tablefit.plans.end_to_end import raw_csv_import_job
from tablefit.retail import EXPORT_COLUMNS, EXPORT_REQUIRED
from tablefit.sources.csv_fields import MISSING_TOKENS
from tablefit.sources.csv_import import import_records
from tablefit.sources.publishing import read_published
from tablefit.sources.tables import from_records
from tests.support import assert_same_rows, load_frame, explain_plan

TYPES = {"row_id": "bigint", "n": "int", "x": "double", "day": "date", "note": "string"}

# Synthetic data: deliberately malformed files.
FILES = {
    "plain": '\ufeff\r\nRow ID,N,X,Day,Note\r\n 1 ,+2,1e2, 2024-02-29,"a,""b""\r\nc"\r\n\r\n2,,"NA",,007',
    "turned": 'note,day,x,n,row_id\n5" nail,2023-02-29,1e999,2147483648,3\nx,,,,4.0\n1,2\n,,,,5,\n',
    "open": 'row_id,n,x,day,note\n6,,,,\n7,,,,"never closed',
    "twice": "row_id,n,x,day,day\n8,,,,",
    "bare": "row_id,n,x,day,note",
    "blank": "\n",
    "null": None,
}


def reference_parse_value(text, dtype):
    if dtype == "string":
        return None if text in MISSING_TOKENS else text
    text = text.strip(" ")
    try:
        if dtype.endswith("int") and re.fullmatch("[+-]?[0-9]+", text):
            limit = 2**31 if dtype == "int" else 2**63
            return int(text) if -limit <= int(text) < limit else None
        if dtype == "double" and re.fullmatch("[0-9eE.+-]+", text):
            return float(text) if math.isfinite(float(text)) else None
        parsed = {"date": dt.date, "timestamp_ntz": dt.datetime}[dtype].fromisoformat(
            text
        )
        return parsed if str(parsed)[:19] == text else None
    except (ValueError, KeyError):
        return None


def reference_parse_lines(text):
    try:
        reader = csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline=""), strict=True
        )
        header, *records = filter(None, reader)
    except (csv.Error, ValueError):
        return
    columns = [name.lower().replace(" ", "_") for name in header]
    for record in records if sorted(columns) == sorted(EXPORT_COLUMNS) else []:
        if len(record) == len(columns):
            row = {
                c: reference_parse_value(record[columns.index(c)], dtype)
                for c, dtype in EXPORT_COLUMNS.items()
            }
            if all(row[name] is not None for name in EXPORT_REQUIRED):
                yield tuple(row.values())


def test_import_casts_types_and_reports_rejection_reasons(spark):
    files_df = from_records(spark, FILES.items(), "file_name string, csv_text string")
    imported_df = import_records(files_df, TYPES, ["row_id"])
    assert imported_df.filter("reason IS NULL").select(*TYPES).collect() == [
        (1, 2, 100.0, dt.date(2024, 2, 29), 'a,"b"\r\nc'),
        (2, None, None, None, "007"),
        (3, None, None, None, '5" nail'),
    ]
    assert imported_df.filter("reason IS NOT NULL").drop(*TYPES).collect() == [
        ("turned", 2, "missing_row_id", "x,,,,4.0"),
        ("turned", 3, "wrong_width", "1,2"),
        ("turned", 4, "wrong_width", ",,,,5,"),
        ("open", 0, "unclosed_quote", "row_id,n,x,day,note"),
        ("twice", 0, "wrong_header", "row_id,n,x,day,day"),
        ("blank", 0, "empty_file", None),
        ("null", 0, "empty_file", None),
    ]
    assert "Exchange" not in explain_plan(imported_df)


def test_import_keeps_latest_record_per_row_id(spark, data_dir):
    records = {
        row
        for text in load_frame(data_dir, "export_files").csv_text
        for row in reference_parse_lines(text)
    }
    latest_exported_at = {
        row[0]: row[-1] for row in sorted(records, key=lambda row: row[-1])
    }
    actual = raw_csv_import_job(spark, data_dir).collect()
    assert sorted((row.row_id, row.exported_at) for row in actual) == sorted(
        latest_exported_at.items()
    )
    assert len(actual) > 1_000 and set(actual) <= records


def test_cleaning_csv_directly_matches_cleaning_after_import(spark, data_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for i, text in enumerate(
        load_frame(data_dir, "export_files").csv_text.dropna()[:25]
    ):
        (tmp_path / f"in/{i}.csv").write_bytes(text.encode())
    (tmp_path / "in/other one.csv").write_text("a,b")
    cli.main(["import", f"{tmp_path}/in", f"{tmp_path}/imported"])
    cli.main(["clean", f"{tmp_path}/imported", f"{tmp_path}/second"])
    cli.main(
        ["clean", f"{tmp_path}/in", f"{tmp_path}/direct", "--source-format", "csv"]
    )
    cleaned_dfs = (
        read_published(spark, f"{tmp_path}/{name}", "lines")
        for name in ("direct", "second")
    )
    assert_same_rows(
        *(df.select("row_id", "exported_at").collect() for df in cleaned_dfs)
    )
    quarantined_rows = read_published(
        spark, f"{tmp_path}/direct", "quarantine"
    ).collect()
    assert ("other one.csv", 0, "wrong_header", "a,b") in quarantined_rows
