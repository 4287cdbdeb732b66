"""Tests for physical plan properties that determine performance at scale."""

import re
from functools import partial

import pytest

from shelfcast.model.models import Models
from shelfcast.operators import reshape
from shelfcast.operators.blocks import days_since_sale
from shelfcast.operators.reshape import pack_days, repartition_series
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.forecast import forecast
from shelfcast.sources.inputs import ParquetInputs
from tests import shop


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_plan_above_unpivot(plan: str) -> str:
    """Return the part of the plan downstream of the unpivot, which processes long-format rows."""
    return plan[: plan.index("Generate explode(sequence")]


def test_feature_table_has_no_shuffle_or_sort_after_unpivot(shop_panel, plan_of):
    plan = get_plan_above_unpivot(plan_of(build_feature_table(shop_panel)))
    assert "Exchange" not in plan
    assert "Sort" not in plan


def test_feature_block_adds_no_shuffle_or_sort_after_unpivot(shop_panel, plan_of):
    features_df = build_feature_table(
        shop_panel, blocks={"days_since_sale": partial(days_since_sale, shift=7)}
    )
    plan = get_plan_above_unpivot(plan_of(features_df))
    assert "Exchange" not in plan
    assert "Sort" not in plan


def test_feature_plan_has_no_python_udf_cross_join_or_single_partition(
    shop_panel, plan_of
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(build_feature_table(shop_panel)),
    )


def test_only_calendar_is_broadcast(shop_panel, plan_of):
    plan = plan_of(build_feature_table(shop_panel))
    scans = [
        re.search(r"Scan .*", subplan).group()
        for subplan in plan.split("BroadcastExchange")[1:]
    ]
    assert scans and all(re.match(r"Scan parquet \[d#", scan) for scan in scans)


def test_forecast_has_no_shuffle_after_unpivot(spark, shop_dir, shop_panel, plan_of):
    plan = plan_of(forecast(shop_panel, Models(ParquetInputs(spark, shop_dir).trees())))
    assert "Exchange" not in get_plan_above_unpivot(plan)


def test_unused_features_are_pruned(shop_panel, plan_of):
    plan = plan_of(build_feature_table(shop_panel).select("id", "d", "sell_price"))
    assert "past_totals" not in plan and "grouping_no" not in plan


def test_only_requested_day_columns_are_scanned(spark, shop_dir, plan_of):
    plan = plan_of(pack_days(ParquetInputs(spark, shop_dir).sales(), [139, 140]))
    assert set(re.findall(r"\b(d_\d+)[#:]", plan)) == {"d_139", "d_140"}


def test_repartition_balances_skewed_stores(spark):
    series_df = spark.range(9000).selectExpr(
        "string(id) AS id", "if(id % 3 > 0, 'hot', string(id % 30)) AS store_id"
    )
    sizes = (
        repartition_series(series_df, 12_000_000)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) < 1.5 * 9000 / 12


def test_only_series_with_extreme_values_fall_back_to_window_functions(
    make_inputs, plan_of
):
    inputs = make_inputs(
        sales_wide=shop.sales(
            [("s", "usual", [1, 2] * 70), ("s", "barcode", [2_000_000_000] * 140)]
        ),
        weekly_prices=shop.prices(
            [("s", item, 0, 1.0) for item in ("usual", "barcode")]
        ),
        day_calendar=shop.calendar(147),
    )
    features_df = build_feature_table(inputs.panel(shop.SETTINGS))
    assert "past_totals" in plan_of(features_df) and "Window" in plan_of(features_df)
    assert sorted(
        features_df.filter("d = 147").select("rolling_mean_30").collect()
    ) == [(1.5,), (2e9,)]


def test_unpivot_partition_count_scales_with_output_rows(spark, shop_dir, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 140)
    assert (
        reshape.unpivot_days(
            ParquetInputs(spark, shop_dir).sales(), 1, 140
        ).rdd.getNumPartitions()
        == 17
    )
