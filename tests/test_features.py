import pytest
from pyspark.sql.functions import col

from tablefit.operators import lookup
from tablefit.operators.encoding import apply_target_encoding, fit_target_encoding
from tablefit.operators.roles import assemble_features, complete_rows, require_types
from tablefit.operators.scaling import standardise
from tablefit.sources.tables import from_records
from tests.support import INF, NAN, assert_same_rows


@pytest.fixture
def rows(spark):
    records = [
        (1, 0.0, 5.0, "a"),
        (2, NAN, 5.0, "a"),
        (3, 2.0, None, "b"),
        (4, 3.0, 5.0, None),
    ]
    return from_records(
        spark, records, "i int, `cost.usd` double, y double, text string"
    )


@pytest.mark.parametrize(
    ("features", "target", "complaint"),
    [
        ([], "y", "at least one feature"),
        (["i"], "", "target"),
        (["I"], "y", "Unknown"),
        (["text"], "y", "non-numeric"),
        (["i", "y"], "y", "cannot also be a feature"),
        (["i", "i"], "y", "twice"),
    ],
)
def test_rejects_invalid_feature_or_target_columns(rows, features, target, complaint):
    with pytest.raises(ValueError, match=complaint):
        assemble_features(rows, features, target)


def test_assembles_dense_ordered_vectors_for_complete_rows_only(rows):
    actual = assemble_features(rows, ["cost.usd", "i"], "y").collect()
    assert actual == [([0.0, 1.0], 5.0), ([3.0, 4.0], 5.0)]


def test_strict_validation_rejects_missing_values_and_type_mismatches(rows):
    assert complete_rows(rows, ["i"], strict=True).count() == 4
    with pytest.raises(ValueError, match="finite"):
        complete_rows(rows, ["y"], strict=True)
    expected_error = "i should be bigint but is int; z should be date but is absent"
    with pytest.raises(ValueError, match=expected_error):
        require_types(rows, {"i": "bigint", "y": "double", "z": "date"})


def test_standardise_uses_training_statistics_only(rows):
    scaled_df = standardise(rows, rows.filter("i <= 3"), ["i", "y"]).select(
        "z_i", "z_y"
    )
    assert scaled_df.collect() == [(-1.0, 0.0), (0.0, 0.0), (1.0, None), (2.0, 0.0)]


@pytest.mark.parametrize("broadcast", [1 << 20, 0])
@pytest.mark.parametrize(
    ("smoothing", "a", "empty"), [(0, 15.0, 60.0), (1, 20.0, 45.0)]
)
def test_unseen_and_null_categories_fall_back_to_global_mean(
    spark, monkeypatch, broadcast, smoothing, a, empty
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast)
    train_records = [
        ("a", 10.0),
        ("a", 20.0),
        ("", 60.0),
        (None, 30.0),
        ("a", INF),
        ("b", None),
    ]
    train_df = from_records(spark, train_records, "category string, y double")
    encodings_df = fit_target_encoding(train_df, ["category"], "y")
    test_df = from_records(
        spark, zip(["a", "", "A", "a ", "b", None]), "category string"
    )
    actual = apply_target_encoding(
        test_df, encodings_df, {"category": "te"}, smoothing
    ).collect()
    assert_same_rows(
        actual, [("a", a), ("", empty), *((c, 30.0) for c in ("A", "a ", "b", None))]
    )


def test_encodings_are_null_for_empty_training_set(rows):
    encodings_df = fit_target_encoding(rows.limit(0), ["text", "i"], "y")
    assert_same_rows(
        encodings_df.collect(), [("text", None, 0, None), ("i", None, 0, None)]
    )
    encoded_df = apply_target_encoding(rows, encodings_df, {"i": "te"})
    assert [row.te for row in encoded_df.collect()] == [None] * 4
    with pytest.raises(ValueError, match="No encoding"):
        apply_target_encoding(
            rows, encodings_df.filter(col("column_name") == "i"), {"text": "te"}
        )
