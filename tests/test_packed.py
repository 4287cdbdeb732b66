"""Tests that training data built from packed series matches the long-format feature table."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.columns import builtin_feature_names
from shelfcast.model.batches import MODEL_KEY, as_floats, is_text, unpack_rows
from shelfcast.operators.packed import TrainingDays
from shelfcast.plans.features import (
    build_feature_table,
    build_packed_feature_table,
    filter_training_rows,
)
from shelfcast.plans.training_sets import build_training_set
from tests import shop


def collect_training_rows(training) -> list[str]:
    rows = []
    for batch in training._chunks.toArrow().to_batches():
        for model_key, chunk in zip(batch[MODEL_KEY].to_pylist(), batch["chunk"]):
            rows += [repr((model_key, row)) for row in unpack_rows(chunk).to_pylist()]
    return sorted(rows)


def fail_on_long_row_read(training):
    return replace(
        training,
        rows=training.rows.filter("raise_error('the long rows were read') IS NULL"),
    )


@pytest.fixture
def odd_panel(make_inputs):
    histories = {
        "usual": [1, 2, None, -1, 0] + [3, 0, 7] * 45,
        "late": [4, 1] * 70,
        "unknown": [None] * 140,
        "barcode": [2_000_000_000, 5] * 70,
    }
    prices = [
        ("s", item, week, 1.0 + week)
        for item in ("usual", "unknown", "barcode")
        for week in (0, 1, 5)
    ]
    inputs = make_inputs(
        sales_wide=shop.sales(
            [("s", item, history) for item, history in histories.items()]
        ),
        weekly_prices=shop.prices(
            [
                *prices,
                ("s", "late", 9, None),
                ("s", "late", 10, 0.0),
                ("s", "late", 20, 2.0),
            ]
        ),
        day_calendar=shop.calendar(135),
    )
    return inputs.panel(shop.SETTINGS, profiled=True)


@pytest.mark.parametrize(
    "changes",
    [{}, {"target": "revenue", "group": "dept_id"}, {"rolling_spans": (1, 400)}],
)
def test_packed_features_match_long_table_exactly(shop_panel, changes):
    panel = replace(shop_panel, settings=replace(shop.SETTINGS, **changes))
    expected = (
        filter_training_rows(build_feature_table(panel), panel.settings)
        .orderBy("id", "d")
        .toArrow()
    )
    packed = build_packed_feature_table(panel)
    series = pa.concat_batches(packed.series.toArrow().sort_by("id").to_batches())
    days = TrainingDays(series, packed.days, panel.settings)
    actual = {
        name: values.take(indices)
        for values, index_map in days.inputs()
        for name, indices in index_map.items()
    }
    assert sorted(actual) == sorted(builtin_feature_names(panel.settings))
    assert days.labels.tolist() == expected[panel.settings.target].to_pylist()
    for name, column in actual.items():
        if is_text(column):
            assert column.to_pylist() == expected[name].to_pylist(), name
        else:
            np.testing.assert_array_equal(
                as_floats(column), as_floats(expected[name]), name
            )


def test_encodes_edge_case_series_without_building_full_long_table(odd_panel):
    training = build_training_set(odd_panel)
    expected = collect_training_rows(replace(training, packed_of=None))
    assert (
        len(expected) > 300
        and collect_training_rows(fail_on_long_row_read(training)) == expected
    )


def test_train_validation_split_supports_any_column(odd_panel):
    training = replace(
        build_training_set(odd_panel), train="tm_dw < 5", valid="SALES > 2"
    )
    assert collect_training_rows(training) == collect_training_rows(
        replace(training, packed_of=None)
    )


def test_splits_by_day_without_building_long_table(shop_panel):
    training = replace(
        build_training_set(shop_panel), train="NOT d > 133", valid="d > 133"
    )
    assert collect_training_rows(
        fail_on_long_row_read(training)
    ) == collect_training_rows(replace(training, packed_of=None))


def test_as_of_excludes_future_sales_without_building_long_table(shop_panel):
    training = build_training_set(shop_panel.as_of(133))
    assert collect_training_rows(
        fail_on_long_row_read(training)
    ) == collect_training_rows(replace(training, packed_of=None))


def test_encodes_feature_subset_without_building_long_table(shop_panel):
    non_recursive_features = [
        name for name in builtin_feature_names(shop.SETTINGS) if "_tmp_" not in name
    ]
    training = replace(build_training_set(shop_panel), inputs=non_recursive_features)
    assert collect_training_rows(
        fail_on_long_row_read(training)
    ) == collect_training_rows(replace(training, packed_of=None))
