import numpy as np
import pyarrow as pa
import pytest

from shelfcast.analysis.features import compute_target_correlation
from shelfcast.jobs import quality
from shelfcast.model.binning import compute_quantile_edges
from shelfcast.operators.profile import narrowest_type, profile_columns
from tests import shop


@pytest.mark.parametrize(
    ("kind", "low", "high", "expected"),
    [
        ("int", -127, 126, "tinyint"),
        ("int", 0, 127, "smallint"),
        ("int", -128, 0, "smallint"),
        ("int", 0, 32767, "int"),
        ("int", 0, 2**31 - 1, "bigint"),
        ("int", None, None, "int"),
        ("tinyint", 0, 127, "tinyint"),
        ("double", -1e38, 1e38, "float"),
        ("double", 0, 1e39, "double"),
    ],
)
def test_narrowest_type_strictly_contains_value_range(kind, low, high, expected):
    assert narrowest_type(kind, low, high) == expected


def test_empty_table_profile_has_one_row_per_numeric_column(spark):
    profile_df = profile_columns(spark.createDataFrame([], "a int, b double, c string"))
    assert sorted(profile_df.collect()) == [
        ("a", 0, 0, None, None),
        ("b", 0, 0, None, None),
    ]


def test_correlation_is_null_if_either_column_is_constant_over_non_null_pairs(spark):
    rows = [(1.0, 2.0, 0.1, 1.0), (1.0, 2.0, 0.1, 5.0), (3.0, 0.0, 0.1, None)]
    df = spark.createDataFrame(
        rows, "sales double, falling double, flat double, partial double"
    )
    actual_df = compute_target_correlation(df, ["falling", "flat", "partial"]).select(
        "feature", "correlation"
    )
    assert dict(actual_df.collect()) == pytest.approx(
        {"falling": -1, "flat": None, "partial": None}
    )


def assert_edges_are_quantiles(edges, df, feature_cols, bins):
    edges, df = edges.toArrow().to_pandas(), df.toArrow().to_pandas()
    values = {
        (store, name): group[name].dropna()
        for store, group in df.groupby("store_id")
        for name in feature_cols
    }
    edges_by_key = dict(list(edges.sort_values("k").groupby(["store_id", "feature"])))
    assert set(edges_by_key) == {key for key, group in values.items() if len(group)}
    probabilities = np.arange(1, bins) / bins
    for key, group in edges_by_key.items():
        sorted_values = np.sort(values[key])
        assert list(group.k) == list(range(1, bins)) and set(group.n_values) == {
            len(sorted_values)
        }
        assert (
            group.edge.is_monotonic_increasing and group.edge.isin(sorted_values).all()
        )
        assert (
            sorted_values.searchsorted(group.edge, "left") / len(sorted_values)
            <= probabilities + 0.003
        ).all()
        assert (
            sorted_values.searchsorted(group.edge, "right") / len(sorted_values)
            >= probabilities - 0.003
        ).all()


def test_quantile_edges_for_store_spanning_multiple_partitions(spark):
    rng, n = np.random.default_rng(0), 60_000
    columns = {
        "store_id": ["large"] * (n - 1) + ["one row"],
        "smooth": rng.normal(size=n),
        "lumpy": rng.poisson(0.7, n) * rng.integers(1, 400, n),
        "sparse": pa.array(rng.random(n), mask=rng.random(n) < 0.99),
        "absent": pa.nulls(n, pa.float64()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(7)
    assert_edges_are_quantiles(
        compute_quantile_edges(df, df.columns[1:], 100), df, df.columns[1:], 100
    )


def test_saved_bin_edges_cover_all_numeric_features(
    spark, shop_dir, shop_features, tmp_path
):
    edges = quality.approx_feature_bins(
        spark, shop_dir, str(tmp_path), shop.SETTINGS, bins=10
    )
    numeric_cols = [
        name for name, dtype in shop_features.dtypes[5:] if dtype != "string"
    ]
    assert_edges_are_quantiles(
        edges, shop_features.where("sales >= 0"), numeric_cols, 10
    )
