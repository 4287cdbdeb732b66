import numpy as np
import pyarrow as pa
import pytest
from shelfcast.model.intervals import with_intervals


def make_noisy_forecast(spark, seed, n=20_000):
    """Generate predictions at two very different scales, with errors three times as large in the second week."""
    rng = np.random.default_rng(seed)
    prediction = rng.choice([50.0, 5000.0], n)
    step = rng.integers(1, 15, n)
    sales = prediction + rng.normal(size=n) * prediction**0.55 * np.where(
        step > 7, 3, 1
    )
    observed_sales = pa.array(sales, mask=rng.random(n) < 0.05)
    columns = {
        "store_id": ["s"] * n,
        "step": step,
        "prediction": prediction,
        "sales": observed_sales,
    }
    return spark.createDataFrame(pa.table(columns))


def test_intervals_achieve_nominal_coverage_across_scales_and_horizons(spark):
    intervals_pdf = (
        with_intervals(
            make_noisy_forecast(spark, 1), make_noisy_forecast(spark, 2), 0.8, 1.1
        )
        .toArrow()
        .to_pandas()
        .dropna()
    )
    coverage = (
        intervals_pdf.sales.between(intervals_pdf["lower"], intervals_pdf["upper"])
        .groupby([intervals_pdf.prediction, intervals_pdf.step > 7])
        .mean()
    )
    assert list(coverage) == pytest.approx([0.8] * 4, abs=0.02)


def test_store_without_calibration_residuals_keeps_rows_with_null_bounds(spark):
    calibration_df = make_noisy_forecast(spark, 2, n=50).where("sales IS NULL")
    intervals_df = with_intervals(
        make_noisy_forecast(spark, 1, n=9), calibration_df, 0.8, 1.1
    )
    assert intervals_df.select("lower", "upper").collect() == [(None, None)] * 9


def test_store_with_few_residuals_falls_back_to_pooled_residuals(spark):
    def assign_to_small_store(df):
        return df.selectExpr("* EXCEPT (store_id)", "'small' AS store_id")

    calibration_df = make_noisy_forecast(spark, 2).unionByName(
        assign_to_small_store(make_noisy_forecast(spark, 3, n=6))
    )
    intervals_df = with_intervals(
        assign_to_small_store(make_noisy_forecast(spark, 1)), calibration_df, 0.9, 1.1
    )
    assert intervals_df.selectExpr("avg(int(sales BETWEEN lower AND upper))").first()[
        0
    ] == pytest.approx(0.9, abs=0.02)
