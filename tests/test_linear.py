import math

import pytest

from shelfcast.model.linear import fit_linear, predict_linear


def test_predicts_group_means_with_collinear_features(spark):
    mean_exprs = (
        "double(id % 2) AS rolling_mean_tmp_1_7",
        "double(id % 2) AS rolling_mean_30",
    )
    other_exprs = ("1D AS price_norm", "id % 2 AS tm_w_end", "double(id % 4) AS sales")
    df = spark.range(40).selectExpr(*mean_exprs, *other_exprs)
    coefficients = fit_linear(df, 1.1)
    assert coefficients["relative_price"] == 0 and all(
        map(math.isfinite, coefficients.values())
    )
    predictions = (
        predict_linear(df, coefficients).select("tm_w_end", "prediction").distinct()
    )
    assert dict(predictions.collect()) == pytest.approx({0: 1.0, 1: 2.0}, rel=1e-11)


def test_fit_does_not_use_mllib_estimator(spark, monkeypatch):
    monkeypatch.delattr("pyspark.ml.base.Estimator.fit")
    constant_exprs = (
        f"1D AS {name}"
        for name in ("rolling_mean_tmp_1_7", "rolling_mean_30", "price_norm")
    )
    df = spark.range(4).selectExpr(
        *constant_exprs, "id % 2 AS tm_w_end", "exp(id % 2) AS sales"
    )
    assert fit_linear(df, 1.1)["weekend"] == pytest.approx(1)
