"""Tests that streaming matches batch results despite late data, corrections, duplicates and a failed micro-batch."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs import streams, streams_sql
from shelfcast.settings import DEFAULTS
from shelfcast.sources import files
from shelfcast.streaming import corrections
from shelfcast.streaming.arrivals import EnrichedReports, LatestCounts, ReportDelays
from shelfcast.streaming.corrections import ForecastErrors, RollingMeans, StoreDayTotals
from shelfcast.streaming.inbox import run_available_now, read_report_stream
from tests import brute_force, shop
from tests.compare import assert_same_rows, get_file_mtimes, run_sql

WEEK_OF_TEA_REPORTS = [(d, "north", "tea", d, d % 4, d + 1) for d in range(10, 17)]
DELIVERIES = [
    [
        *WEEK_OF_TEA_REPORTS[1:],
        (20, "north", "jam", 3, 5, 9),
        (21, "north", None, 3, 1, 9),
        (22, "007", "tea", None, 1, 9),
    ],
    [
        *[WEEK_OF_TEA_REPORTS[1]] * 50,
        WEEK_OF_TEA_REPORTS[0],
        (30, "north", "tea", 12, -2, 900),
        (31, "north", "tea", 13, 99, 2),
        (32, "north", "tea", 14, 6, 15),
        (33, "north", "jam", 3, None, 10),
        (34, "007", "tea", 5000, 1, 10),
    ],
]

VIEWS = {
    streams_sql.LATEST_COUNTS: lambda inputs, output_dir: LatestCounts(
        inputs.spark, output_dir
    ),
    streams_sql.STORE_DAY_TOTALS: lambda inputs, output_dir: StoreDayTotals(
        inputs.spark, output_dir
    ),
    streams_sql.NEXT_DAY_MEANS: lambda inputs, output_dir: RollingMeans(
        inputs.spark, output_dir, DEFAULTS
    ),
    streams_sql.REPORT_DELAYS: lambda inputs, output_dir: ReportDelays(
        inputs.spark, output_dir, inputs.calendar(), 1913
    ),
    streams_sql.ENRICHED_REPORTS: lambda inputs, output_dir: EnrichedReports(
        inputs.spark, output_dir, inputs.calendar(), inputs.prices()
    ),
}


def deliver_and_process_batch(spark, view, inbox, batch_index):
    inbox.mkdir(exist_ok=True)
    shop.write_tables(
        inbox, {f"delivery {batch_index}": shop.reports(DELIVERIES[batch_index])}
    )
    run_available_now(*view.writers(read_report_stream(spark, str(inbox))))


@pytest.mark.parametrize(
    "sql", VIEWS, ids=["counts", "totals", "means", "delays", "enriched"]
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, make_inputs, tmp_path, monkeypatch, sql
):
    inputs = make_inputs(
        **shop.make_retail_tables()
        | {"sales_reports": shop.reports(DELIVERIES[0] + DELIVERIES[1])}
    )
    view = VIEWS[sql](inputs, str(tmp_path / "view"))
    inbox = tmp_path / "inbox"
    publish = files.publish_bytes

    def publish_then_fail(session, path, content):
        publish(session, path, content)
        raise InterruptedError

    deliver_and_process_batch(spark, view, inbox, 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_bytes", publish_then_fail)
        deliver_and_process_batch(spark, view, inbox, 1)
    run_available_now(*view.writers(read_report_stream(spark, str(inbox))))
    assert_same_rows(view.table.read(), run_sql(sql, inputs.folder))


def test_reports_with_null_keys_are_quarantined(spark, tmp_path):
    view = LatestCounts(spark, str(tmp_path / "view"))
    deliver_and_process_batch(spark, view, tmp_path / "inbox", 0)
    assert sorted(
        row.report_id for row in spark.read.parquet(view.rejected).collect()
    ) == [21, 22]


def test_null_correction_retracts_forecast_error(spark, tmp_path):
    rows = [("jam_north", 3, "forecast store", 3.0), ("tea_north", 12, "north", 1.0)]
    predictions = spark.createDataFrame(
        rows, "id string, d int, store_id string, prediction double"
    )
    view = ForecastErrors(spark, str(tmp_path / "view"), predictions)
    deliver_and_process_batch(spark, view, tmp_path / "inbox", 0)
    assert sorted(view.table.read().collect()) == [
        ("forecast store", 3, 1, 5, 3, 2, 2),
        ("north", 12, 1, 0, 1, 1, 1),
    ]
    deliver_and_process_batch(spark, view, tmp_path / "inbox", 1)
    assert view.table.read().collect() == [("north", 12, 1, -2, 1, 3, 3)]


def test_job_restart_adds_no_batches_or_rejected_records(spark, make_inputs, tmp_path):
    inputs = make_inputs(sales_reports=shop.reports(DELIVERIES[0] * 2 + DELIVERIES[1]))
    first_result = streams.stream_sales_ingest(
        spark, inputs.folder, str(tmp_path), deliveries=2
    ).toArrow()
    mtimes = [
        get_file_mtimes(tmp_path / name)
        for name in ("inbox", "counts", "rejected", "checkpoint/offsets")
    ]
    assert_same_rows(
        streams.stream_sales_ingest(spark, inputs.folder, str(tmp_path), deliveries=3),
        first_result,
    )
    assert [
        get_file_mtimes(tmp_path / name)
        for name in ("inbox", "counts", "rejected", "checkpoint/offsets")
    ] == mtimes
    assert sorted(
        row.report_id
        for row in spark.read.parquet(str(tmp_path / "rejected")).collect()
    ) == [21, 22]


def test_rolling_means_do_not_scan_old_days_on_late_correction(
    spark, tmp_path, monkeypatch
):
    def apply_reports(*rows):
        view.apply(spark.createDataFrame(shop.reports(rows)))

    view = RollingMeans(spark, str(tmp_path), shop.SETTINGS)
    predicates = []
    apply_reports((1, "north", "tea", 500, 1, 501), (2, "north", "jam", 500, 1, 501))
    covering = corrections.covering
    monkeypatch.setattr(
        corrections,
        "covering",
        lambda *days: predicates.append(covering(*days)) or predicates[-1],
    )
    apply_reports((3, "north", "tea", 20, 1, 502), (4, "north", "jam", 501, 1, 502))
    assert sorted(map(int, re.findall(r"\d+", predicates[-1]))) == list(range(493, 502))


def test_reported_sales_replace_predictions_as_recursive_inputs(
    spark, shop_dir, shop_features, tmp_path
):
    tables = shop.make_retail_tables()
    rows = shop_features.toArrow().to_pylist()
    sorted_reports = sorted(
        tables["sales_reports"].to_pylist(),
        key=lambda row: (row["reported_at"], row["report_id"]),
    )
    latest_sales = {
        (report["id"], report["d"]): report["sales"] for report in sorted_reports
    }
    updated_rows = [
        row | {"sales": latest_sales.get((row["id"], row["d"]), row["sales"])}
        for row in rows
    ]
    nodes = tables["store_trees"].to_pylist()
    baseline, expected = (
        brute_force.forecast(nodes, input_rows, shop.SETTINGS)
        for input_rows in (rows, updated_rows)
    )
    actual = streams.stream_reforecast(
        spark, shop_dir, str(tmp_path), shop.SETTINGS, deliveries=2
    ).collect()
    assert (
        {(row.id, row.d): row.prediction for row in actual}
        == pytest.approx(expected)
        != baseline
    )
    assert all(
        row.reported_sales == latest_sales.get((row.id, row.d)) for row in actual
    )
