"""Check the upload queries against a character-by-character reference CSV parser."""

import random
import re

import pandas as pd
import pytest

from tablefit.plans import files
from tablefit.sources.csv_fields import MISSING_TOKENS
from tablefit.sources.tables import from_records
from tests.support import assert_same_rows, explain_plan


def read_records(text):
    """Parse CSV text into records, or return None if it is malformed."""
    text = (text or "").removeprefix("\ufeff") + "\r\n"
    records, record, field, state, i = [], [], "", "start", 0
    while i < len(text):
        char, step = text[i], 1
        if state == "quoted":
            if text.startswith('""', i):
                field, step = field + '"', 2
            elif char == '"':
                state = "plain"
            else:
                field += char
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ",":
            record, field, state = [*record, field], "", "start"
        elif text.startswith(("\n", "\r\n"), i):
            if record or state != "start":
                records.append([*record, field])
            record, field, state, step = [], "", "start", 1 + (char == "\r")
        else:
            field, state = field + char, "plain"
        i += step
    is_malformed = state == "quoted" or any(
        len(record) > len(records[0]) for record in records
    )
    return None if is_malformed else records


def infer_column_type(cells):
    values = [cell.strip(" ") for cell in cells if cell is not None]
    type_checks = {
        "bigint": lambda v: re.fullmatch(r"[+-]?[0-9]+", v)
        and -(2**63) <= int(v) < 2**63,
        "double": lambda v: re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v
        ),
        "boolean": lambda v: v.lower() in ("true", "false"),
    }
    return next(
        (
            dtype
            for dtype, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


def build_expected_tables(uploads):
    statuses, cells, schemas = [], [], []
    for file_id, text in uploads:
        records = read_records(text)
        if not records:
            statuses.append(
                (file_id, "malformed" if records is None else "empty", None, None)
            )
            continue
        header, *rows = records
        statuses.append((file_id, "ok", len(header), len(rows)))
        for i, name in enumerate(header):
            column = [
                r[i] if i < len(r) and r[i] not in MISSING_TOKENS else None
                for r in rows
            ]
            cells += [
                (file_id, row_number, i + 1, cell)
                for row_number, cell in enumerate(column, 1)
            ]
            schemas.append((file_id, i + 1, name, infer_column_type(column)))
    return statuses, cells, schemas


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    # Synthetic test data: randomly corrupted CSV files and a few very long ones.
    rng = random.Random(3)
    tokens = ['"', '""', ",", ",", "\n", "\n", "\r\n", "\r", " "]
    tokens += ["NA", "1", "2.5", "TRUE", "é😀", "\N{LINE SEPARATOR}"]
    csv_texts = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        "a",
        '""',
        "\ufeff\ufeffa",
        "a,b\n,\n",
        "n\n" + "9" * 19,
    ]
    csv_texts += ['a\n"' + 'x"",\n' * 50_000 + '"', 'a\n"' + "x,\n" * 50_000]
    csv_texts += ['"a",' * 3000, "a\n" * 9000]
    for _ in range(3000):
        header = rng.choice(["", "a,b,c\n", '\ufeff"a",,a\r\n'])
        csv_texts.append(header + "".join(rng.choices(tokens, k=rng.randint(0, 12))))
    uploads_dir = tmp_path_factory.mktemp("uploads")
    uploads_df = from_records(
        spark, enumerate(csv_texts), "file_id bigint, csv_text string"
    )
    uploads_df.write.parquet(f"{uploads_dir}/uploaded_files.parquet")
    return str(uploads_dir)


@pytest.mark.parametrize("source", ["awkward_dir", "data_dir"])
def test_upload_queries_match_reference_parser(spark, request, source):
    uploads_dir = request.getfixturevalue(source)
    uploads = pd.read_parquet(f"{uploads_dir}/uploaded_files.parquet")
    statuses, cells, schemas = build_expected_tables(
        zip(uploads.file_id, uploads.csv_text)
    )
    assert {status for _, status, *_ in statuses} == {"ok", "empty", "malformed"}
    assert_same_rows(files.upload_row_counts(spark, uploads_dir).collect(), statuses)
    assert_same_rows(files.upload_cells(spark, uploads_dir).collect(), cells)
    assert_same_rows(
        files.upload_schema_inference(spark, uploads_dir).collect(), schemas
    )


def test_upload_cells_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = explain_plan(files.upload_cells(spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan
