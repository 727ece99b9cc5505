"""Test how all corpus queries handle empty tables, null IDs and duplicate rows."""

import random

import pytest

import corpus_pipeline
from tablefit.llm import queries
from tests.llm.samples import write_sample_tables, random_text

QUERIES = [
    queries.archived_pages,
    queries.source_mix,
    queries.packed_pieces,
    queries.personal_data,
    queries.page_articles,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.exact_duplicate_groups,
    queries.quality_verdicts,
]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_table_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_sample_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_keeps_duplicate_rows_and_drops_null_ids(spark, settings, tmp_path, query):
    settings("spark.sql.ansi.enabled", "false")
    text_a, text_b = (random_text(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (1, text_a, "a"),
        (1, text_a, "a"),
        (1, text_b, None),
        (2, None, None),
        (3, text_a, "a"),
    ]
    rows += [(None, text_a, "a"), (None, None, None)]
    input_dir = write_sample_tables(
        tmp_path, rows, [(doc_id, url, text) for doc_id, text, url in rows]
    )
    assert sorted(row[0] for row in query(spark, input_dir).collect()) == [
        1,
        1,
        1,
        2,
        3,
    ]
