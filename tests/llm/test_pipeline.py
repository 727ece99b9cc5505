from collections import Counter

import pytest

import corpus_pipeline
from tablefit.sources.tables import read_table
from tests.llm.samples import documents, make_edge_case_corpus, split_words
from tests.llm.test_exact_dedup import reference_duplicate_groups
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_mixing import reference_targets
from tests.llm.test_quality import reference_verdicts


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs_df = read_table(spark, data_dir, "documents")
    expected_dtypes, stage_inputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_inputs.append(
            sorted(map(tuple, docs_df.select("doc_id", "text", "source").collect()))
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    raw, cleaned, exact_deduped, near_deduped, mixed = stage_inputs

    expected_word_counts = {
        row[0]: row[1] - row[-1] for row in reference_verdicts(raw) if row[-3]
    }
    assert {
        doc_id: len(split_words(text)) for doc_id, text, _ in cleaned
    } == expected_word_counts
    assert exact_deduped == [
        row
        for row, group in zip(cleaned, reference_duplicate_groups(cleaned))
        if group[3]
    ]
    components = reference_components(exact_deduped, 5, 80)
    assert near_deduped == [
        row
        for row, (doc_id, _, min_id) in zip(exact_deduped, components)
        if doc_id == min_id
    ]
    assert len(raw) > len(cleaned) > len(exact_deduped) > len(near_deduped)

    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    sampled_word_counts = count_words_by_source(mixed)
    for source, target in reference_targets(
        count_words_by_source(near_deduped)
    ).items():
        max_doc_words = max(
            len(split_words(text))
            for _, text, doc_source in near_deduped
            if doc_source == source
        )
        assert abs(sampled_word_counts[source] - target) <= max_doc_words / 2 + 1

    pieces = sorted(docs_df.collect())
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        row[0] for row in mixed
    ]
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == pieces


@pytest.mark.parametrize(
    ("name", "null_texts", "repeats"),
    [
        ("quality_rules", 0, 2),
        ("exact_dedup", 0, 1),
        ("near_dedup", 2, 1),
        ("source_mixing", 0, 6),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, name, null_texts, repeats
):
    duplicate_rows = [(9_999, " ".join(map(str, range(30))), "tiny")] * 2
    docs_df = documents(
        spark,
        [*make_edge_case_corpus(), *duplicate_rows, (None, duplicate_rows[0][1], None)],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and {row["key"] for row in rows} == {
        "clash"
    }
    assert sum(row.text is None for row in rows) == null_texts
    id_counts = Counter(row.doc_id for row in rows)
    assert id_counts[9_999] == repeats and None not in id_counts
