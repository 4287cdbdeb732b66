from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.columns import ROW_KEY, window_feature_names
from shelfcast.jobs import updates
from shelfcast.plans.features import (
    build_feature_table,
    select_inference_tail,
    select_labelled,
    build_window_table,
)
from shelfcast.sources import schemas
from shelfcast.sources.csv import CsvTable
from shelfcast.sources.tables import UpsertTable, Table
from tests import shop
from tests.compare import assert_same_rows, get_file_mtimes

NEXT_CYCLE_SETTINGS = shop.SETTINGS.as_of(shop.SETTINGS.end_day)


def build_corrected_sales(last_day: int, stores=None) -> pa.Table:
    """Return the test dataset's wide sales table with sales reports applied in chronological order."""
    tables = shop.make_retail_tables()
    day_columns = {f"d_{d}": None for d in range(1, last_day + 1)}
    rows_by_id = {
        row["id"]: row | day_columns | row for row in tables["sales_wide"].to_pylist()
    }
    for report in sorted(
        tables["sales_reports"].to_pylist(),
        key=lambda r: (r["reported_at"], r["report_id"]),
    ):
        if (
            report["id"] in rows_by_id
            and report["d"] <= last_day
            and (stores is None or report["store_id"] in stores)
        ):
            rows_by_id[report["id"]][f"d_{report['d']}"] = report["sales"]
    schema = dict.fromkeys(tables["sales_wide"].column_names, "string") | dict.fromkeys(
        day_columns, "int"
    )
    return shop.table(schema, list(rows_by_id.values()))


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, shop_dir, make_inputs, tmp_path
):
    rebuilt_panel = make_inputs(
        **shop.make_retail_tables() | {"sales_wide": build_corrected_sales(147)}
    ).panel(NEXT_CYCLE_SETTINGS)
    expected = select_labelled(
        build_window_table(rebuilt_panel),
        [*ROW_KEY, "sales", *window_feature_names(NEXT_CYCLE_SETTINGS)],
    ).toArrow()
    mtimes_per_run = []
    for _ in range(2):
        refreshed_df = updates.refresh_window_features(
            spark, shop_dir, str(tmp_path), shop.SETTINGS
        )
        assert_same_rows(
            UpsertTable(spark, str(tmp_path / "window_features"), ROW_KEY).read(),
            expected,
        )
        mtimes_per_run.append(get_file_mtimes(tmp_path))
    assert mtimes_per_run[0] == mtimes_per_run[1]
    refreshed_days = sorted(
        row.d for row in refreshed_df.filter("id = 'tea_north'").collect()
    )
    assert refreshed_days == [*range(30, 31 + shop.SETTINGS.reach), *range(141, 155)]


def test_sales_upsert_is_idempotent_across_batch_counts(spark, shop_dir, tmp_path):
    first_result = updates.upsert_sales_history(
        spark, shop_dir, str(tmp_path), shop.SETTINGS, n_batches=1
    ).toArrow()
    assert_same_rows(
        updates.upsert_sales_history(
            spark, shop_dir, str(tmp_path), shop.SETTINGS, n_batches=2
        ),
        first_result,
    )


def test_stale_upload_does_not_overwrite_newer_prices(spark, make_inputs, tmp_path):
    prices = shop.prices([("s", "x", 2, 1.0)])
    new_upload = [(5, "new.csv", "s,x,11202,"), (6, "new.csv", "")]
    old_upload = [
        (2, "old.csv", ""),
        (3, "old.csv", "s,x,11202,7"),
        (4, "old.csv", "s,x,11201,2"),
    ]
    for lines in (new_upload, old_upload, old_upload):
        inputs = make_inputs(
            weekly_prices=prices,
            price_uploads=shop.table(schemas.UPLOADS_SCHEMA, lines),
        )
        merged_df = updates.upsert_prices(
            spark, inputs.folder, str(tmp_path), n_batches=1
        )
    assert sorted(merged_df.collect()) == [
        ("s", "x", 11201, 2.0, 4, 11201),
        ("s", "x", 11202, None, 5, 11201),
    ]
    rejected_df = UpsertTable(
        spark, str(tmp_path / "rejected_lines"), ["line_id"]
    ).read()
    assert sorted(row.line_id for row in rejected_df.collect()) == [2, 6]


def test_compaction_produces_single_base_unchanged_by_replayed_reports(
    spark, shop_dir, tmp_path
):
    expected = updates.upsert_sales_history(
        spark, shop_dir, str(tmp_path), shop.SETTINGS
    ).toArrow()
    history = Table(spark, str(tmp_path / "sales_history"))
    assert len(history.folders()) > 2
    assert_same_rows(
        updates.compact_sales_history(spark, shop_dir, str(tmp_path), shop.SETTINGS, 1),
        expected,
    )
    (base_dir,) = history.folders()
    updates.compact_sales_history(spark, shop_dir, str(tmp_path), shop.SETTINGS, 1)
    assert history.folders() == [base_dir]
