"""Target leakage tests: fitted models and encodings must not depend on test-set profits."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablefit.plans.catalogue import all_queries
from tablefit.retail import MAIN_MEASURES
from tests.support import assert_same_rows, load_frame, md5_of, trains


def keyed_test_side(lines):
    return lines.row_id[~lines.row_id.map(trains)]


def exact_test_side(lines):
    keys = sorted(lines.dropna(subset=MAIN_MEASURES).row_id, key=md5_of)
    return keys[: math.ceil(len(keys) / 5)]


@pytest.mark.parametrize(
    ("name", "table", "held_out"),
    [
        ("linear_test_predictions", "cleaned_lines", keyed_test_side),
        ("forest_test_predictions", "cleaned_lines", exact_test_side),
        ("smoothed_target_encoding", "order_lines", keyed_test_side),
        ("prepare_table_job", "order_lines", keyed_test_side),
    ],
)
def test_held_out_profits_do_not_leak_into_training(
    spark, data_dir, tmp_path, name, table, held_out
):
    source_table = pq.read_table(f"{data_dir}/{table}.parquet")
    test_mask = pa.array(
        np.isin(source_table["row_id"], held_out(load_frame(data_dir, table)))
    )
    profits = pc.if_else(
        test_mask, pc.add(source_table["profit"], 1e6), source_table["profit"]
    )
    perturbed_table = source_table.set_column(
        source_table.schema.get_field_index("profit"), "profit", profits
    )
    pq.write_table(perturbed_table, tmp_path / f"{table}.parquet")
    before, after = (
        all_queries()[name](spark, str(input_dir)).drop("actual", "profit").collect()
        for input_dir in (data_dir, tmp_path)
    )
    assert_same_rows(after, before)
