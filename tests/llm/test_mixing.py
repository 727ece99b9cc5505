from collections import Counter

import numpy as np
import pytest

from tablefit.llm.mixing import MixSettings, mix_documents, plan_mix
from tablefit.llm.queries import source_mix
from tablefit.sources.tables import from_records
from tests.llm.samples import documents, read_stored_rows, split_words
from tests.support import assert_same_rows


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3.0 * source_sizes[source]
            del weights[source]


def make_schedules_df(spark, **schedules_by_source):
    return from_records(
        spark, schedules_by_source.items(), "source string, schedule array<double>"
    )


def test_every_source_reaches_its_capped_target(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir)
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    actual = source_mix(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(split_words(text)), source_sizes[s], targets[s])
        for doc_id, text, s in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )


def test_mix_is_independent_of_partitioning(spark, settings, odd_dir):
    baseline = source_mix(spark, odd_dir).collect()
    settings("spark.sql.shuffle.partitions", "5")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert source_mix(spark, odd_dir).collect() == baseline


def test_output_order_follows_schedules(spark):
    rows = [(i, "a b c d e", ("early", "late", "unused")[i % 3]) for i in range(1_200)]
    schedules_df = make_schedules_df(spark, early=[2.0, 0.0], late=[0.0, 1.0, 2.0])
    docs_df = documents(spark, rows)
    mixed_df = mix_documents(docs_df, schedules_df)
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.collect()
    late_share_by_decile = (
        np.array([row.source == "late" for row in mixed_rows])
        .reshape(10, -1)
        .mean(axis=1)
    )
    assert late_share_by_decile == pytest.approx(np.arange(0.05, 1, 0.1), abs=0.01)
    assert Counter(Counter(row.doc_id for row in mixed_rows).values()) == {
        1: 400,
        2: 400,
    }


def test_skips_zero_weight_interval_and_caps_budget_at_epoch_limit(spark):
    docs_df = documents(spark, [(i, "a b", "s") for i in range(50)])
    plan = plan_mix(
        docs_df, make_schedules_df(spark, s=[1.0, 0.0, 0.0, 1.0]), MixSettings(9.0, 2)
    ).collect()
    assert {(row.target, row.taken) for row in plan} == {(200.0, 4)}
    assert not [d for row in plan for d in row.draws if 1 / 3 < d.position < 2 / 3]


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="none negative"):
        plan_mix(
            documents(spark, [(1, "a", "s")]), make_schedules_df(spark, s=[1.0, -1.0])
        )
