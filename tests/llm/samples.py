"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size key row count lane bucket shard block kept position host digest _range _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " One  two ",
    "a\x00b \x1c\x85 c d  e",
    "ÀB àb ÀB 😀😀 配 <|endoftext|> it's  \n\n 12 ",
    "x" * 100_000,
    "tick tock " * 3_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_text(rng, n_words):
    return " ".join("".join(rng.choices("abcdefghijklm", k=3)) for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_corpus(seed=0):
    """Return ``(doc_id, text, source)`` rows with edge cases, exact and near duplicates, and shared passages."""
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randint(5, 150)) for _ in range(60)]
    passage = random_text(rng, 55)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *originals, *[originals[0]] * 40]
    texts += [
        apply_random_edits(rng, rng.choice(originals[:8]), rng.randint(1, 4))
        for _ in range(80)
    ]
    texts += [text.upper() for text in originals[:3]] + [
        t.replace(" ", " \n") for t in originals[:3]
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {passage}\n{random_text(rng, 5)}"
        for _ in range(20)
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5_000), len(texts) - 2)]
    rng.shuffle(ids)
    sources = rng.choices(
        ["hot", "b", "B", "é", "", None], [6, 2, 2, 2, 1, 2], k=len(texts)
    )
    return list(zip(ids, texts, sources))


def _to_arrow_table(rows, schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return table


def documents(spark, rows):
    """Create a three-partition documents DataFrame with extra columns to test name collisions."""
    return spark.createDataFrame(_to_arrow_table(rows, DOCUMENTS_SCHEMA)).repartition(3)


def pages(spark, rows):
    return spark.createDataFrame(_to_arrow_table(rows, PAGES_SCHEMA)).repartition(3)


def write_sample_tables(output_dir, document_rows=(), page_rows=()):
    """Write the documents and pages tables as three Parquet files each and return the directory."""
    for name, rows, schema in ("documents", document_rows, DOCUMENTS_SCHEMA), (
        "pages",
        page_rows,
        PAGES_SCHEMA,
    ):
        (table_dir := Path(output_dir, f"{name}.parquet")).mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _to_arrow_table(rows[part::3], schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def read_stored_rows(data_dir, table_name="documents"):
    """Read the first three columns of a Parquet table as tuples."""
    columns = (DOCUMENTS_SCHEMA if table_name == "documents" else PAGES_SCHEMA).names[
        :3
    ]
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=columns
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
