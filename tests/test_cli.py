import pyarrow.csv
import pytest

from shelfcast import cli
from shelfcast.sources.csv import CsvTable
from shelfcast.sources.tables import Table
from tests import shop

SHORT_HISTORY_ARGS = [
    "--set",
    "last_day=140",
    "--set",
    "horizon=7",
    "--set",
    "rolling_spans=7,14",
]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_report_is_saved_under_job_name(spark, shop_dir, tmp_path):
    cli.main(
        [
            "zero_sales_runs",
            "--data",
            shop_dir,
            "--out",
            str(tmp_path),
            "--option",
            "min_days=5",
            *SHORT_HISTORY_ARGS,
        ]
    )
    assert (
        min(
            row.n_days
            for row in Table(spark, str(tmp_path / "zero_sales_runs")).read().collect()
        )
        == 5
    )


def test_end_to_end_run_writes_forecast_from_csv_inputs(spark, tmp_path):
    tables, input_args = shop.make_retail_tables(), []
    for option, name in cli.RAW_FILES.items():
        pyarrow.csv.write_csv(tables[name], tmp_path / f"my {option}.csv")
        input_args += [f"--{option}", str(tmp_path / f"my {option}.csv")]
    quick_args = ["--preset", "quick", "--boost", "rounds=1"]
    cli.main(
        [
            "run",
            *input_args,
            "--multiline",
            "--out",
            str(tmp_path / "out"),
            *quick_args,
            *SHORT_HISTORY_ARGS,
        ]
    )
    forecast_df = CsvTable(spark, str(tmp_path / "out" / "forecast")).read()
    assert forecast_df.columns == ["id", "F1", "F2", "F3", "F4", "F5", "F6", "F7"]
    assert forecast_df.filter("F7 > 0").count() == 12
