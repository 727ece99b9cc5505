from collections import Counter

import numpy as np
import pytest

from tablefit.llm import gram_counts, tiers
from tablefit.llm.jaccard_join import near_duplicates
from tablefit.llm.language_model import score_documents
from tablefit.llm.queries import in_training_folds
from tablefit.llm.tiers import Tier, plan_tiers
from tests.llm.samples import documents, make_edge_case_corpus
from tests.llm.test_jaccard_join import reference_components
from tests.support import assert_same_rows


def test_plans_one_tier_for_small_corpus_and_two_for_100_tb():
    assert plan_tiers(1) == [Tier(1, 1)]
    assert plan_tiers(tiers.FAN_IN) == [Tier(1, tiers.FAN_IN)]
    assert plan_tiers(50_000_000) == [Tier(6_104, 8_192), Tier(1, 50_000_000)]


def test_hot_fingerprint_does_not_skew_buckets(monkeypatch):
    monkeypatch.setattr(tiers, "FAN_IN", 100)
    hot_fingerprint = np.array([2**63 + 5], np.uint64)
    planned_tiers = plan_tiers(30_000)
    source_regions = [
        planned_tiers[0].draw_region(block << 33) for block in range(30_000)
    ]
    for tier in planned_tiers:
        bucket_counts = Counter(
            int(tier.buckets(region, hot_fingerprint)[0]) for region in source_regions
        )
        assert max(bucket_counts.values()) < 1.5 * tiers.FAN_IN
        source_regions = list(map(tier.region_of, bucket_counts))
    assert source_regions == [0]


@pytest.mark.parametrize("fan_in", [4, 12])
def test_multi_tier_scores_match_single_tier(spark, monkeypatch, fan_in):
    docs_df = documents(spark, make_edge_case_corpus()).repartition(20)
    expected = score_documents(docs_df, in_training_folds(), order=2).collect()
    monkeypatch.setattr(gram_counts, "BUCKET_GRAMS", 1_000)
    monkeypatch.setattr(tiers, "FAN_IN", fan_in)
    assert_same_rows(
        score_documents(docs_df, in_training_folds(), order=2).collect(), expected
    )


def test_detects_near_duplicates_across_regions(spark, monkeypatch):
    monkeypatch.setattr(gram_counts, "BUCKET_GRAMS", 1_000)
    monkeypatch.setattr(tiers, "FAN_IN", 4)
    rows = make_edge_case_corpus()
    actual = near_duplicates(documents(spark, rows).repartition(20)).collect()
    assert sorted(actual) == reference_components(rows, 5, 80)
