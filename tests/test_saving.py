"""Tests that tables written from packed series match their long-format equivalents exactly."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.jobs import features, updates
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.training_sets import encode_training_rows
from shelfcast.sources import encoded
from shelfcast.sources.tables import StoreTable, Table
from tests import shop

SETTINGS = replace(shop.SETTINGS, tail_days=shop.SETTINGS.recent_reach)
STORES = ["", "a/b =%"]


@pytest.fixture
def odd_inputs(make_inputs):
    histories = {
        "usual": [1, 2, None, -1, 0] + [3, 0, 7] * 45,
        "late": [4, 1] * 70,
        "unknown": [None] * 140,
        "barcode": [2_000_000_000, 5] * 70,
    }
    prices = [
        (item, week, 1.0 + week)
        for item in ("usual", "unknown", "barcode")
        for week in (0, 1, 5)
    ]
    prices += [("late", 15, None), ("late", 16, 0.0), ("late", 20, 2.0)]
    return make_inputs(
        sales_wide=shop.sales(
            [(store, *series) for store in STORES for series in histories.items()]
        ),
        weekly_prices=shop.prices(
            [(store, *price_row) for store in STORES for price_row in prices]
        ),
        day_calendar=shop.calendar(SETTINGS.end_day - 3),
    )


def assert_identical(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def count_mixed_row_groups(table_dir) -> int:
    """Count the Parquet row groups that contain both inference tail days and earlier days."""
    footers = [pq.read_metadata(path) for path in table_dir.rglob("*.parquet")]
    day_stats = [
        footer.row_group(index).column(footer.schema.names.index("d")).statistics
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert day_stats
    return sum(
        stats.min <= SETTINGS.last_day - SETTINGS.tail_days < stats.max
        for stats in day_stats
    )


def test_large_store_partition_is_split_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(encoded, "FILE_BYTES", 1)
    day_pairs = [([1, 2], [8]), ([], []), ([], [9]), ([3], [])]
    batch_pairs = (
        tuple(pa.record_batch({"d": pa.array(days, pa.int32())}) for days in pair)
        for pair in day_pairs
    )
    file_rows = [
        ("s", content) for content in encoded.encode_parquet_files(batch_pairs, ["d"])
    ]
    expected_df = spark.createDataFrame(
        [("s", day) for day in (1, 2, 3, 8, 9)], "store_id string, d int"
    )
    rows = encoded.EncodedRows(
        spark.createDataFrame(file_rows, encoded.FILE_SCHEMA).coalesce(1),
        expected_df.schema,
    )
    assert_identical(StoreTable(spark, str(tmp_path)).write(rows).read(), expected_df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_saved_training_sets_are_exact_for_edge_case_series(
    spark, odd_inputs, tmp_path
):
    features.training_sets(spark, odd_inputs.folder, str(tmp_path), SETTINGS)
    codes_df = Table(spark, f"{tmp_path}/category_codes").read()
    training_table = StoreTable(spark, f"{tmp_path}/training")
    assert training_table.stores() == set(STORES)
    assert_identical(
        training_table.read(),
        encode_training_rows(odd_inputs.panel(SETTINGS, profiled=True), codes_df),
    )


def test_validation_days_are_written_to_separate_row_groups(spark, shop_dir, tmp_path):
    features.training_sets(spark, shop_dir, str(tmp_path), SETTINGS)
    assert count_mixed_row_groups(tmp_path / "training") == 0


def test_initial_write_and_store_rebuild_use_arrow_writer(spark, shop_dir, tmp_path):
    updates.rebuild_one_store(spark, shop_dir, str(tmp_path), SETTINGS)
    paths = list((tmp_path / "features").rglob("*.parquet"))
    assert len({path.parents[1] for path in paths}) == 2
    assert all("arrow" in pq.read_metadata(path).created_by for path in paths)


def test_update_forecast_writes_inference_tail_to_separate_row_groups(
    spark, shop_dir, tmp_path
):
    updates.update_forecast(spark, shop_dir, str(tmp_path), SETTINGS)
    assert count_mixed_row_groups(tmp_path / "features") == 0
