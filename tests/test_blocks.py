import logging

import pytest
from pyspark.errors import PySparkException

from shelfcast.jobs import features, quality
from shelfcast.operators.blocks import attach_block, find_duplicate_keys
from shelfcast.plans.features import build_base_table, build_feature_table
from shelfcast.sources.tables import StoreTable
from tests import shop
from tests.compare import assert_same_rows


def make_spine_df(spark, *days):
    return spark.createDataFrame(
        [("a", d, "s", 1.0) for d in days],
        "id string, d int, store_id string, sales double",
    )


def block(spark, *days):
    return make_spine_df(spark, *days).selectExpr(
        "id", "d", "'elsewhere' AS store_id", "9D AS sales", "d * 10 AS extra"
    )


def test_attach_block_adds_new_columns_and_drops_unmatched_rows(spark, caplog):
    with caplog.at_level(logging.INFO, "shelfcast"):
        assert attach_block(
            make_spine_df(spark, 1, 2), block(spark, 2, 3), "mine"
        ).collect() == [("a", 2, "s", 1.0, 20)]
    assert "block mine added the columns extra" in caplog.text


@pytest.mark.parametrize(
    ("spine_days", "block_days"), [((1,), (1, 1)), ((1, 1), (1,)), ((1,), (1, 5, 5))]
)
def test_attach_block_rejects_duplicate_keys(spark, spine_days, block_days):
    with pytest.raises(PySparkException, match="repeats? a key"):
        attach_block(
            make_spine_df(spark, *spine_days), block(spark, *block_days), "mine"
        ).collect()


def test_attach_block_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="already has"):
        attach_block(block(spark, 1), block(spark, 1), "mine")


def test_finds_duplicate_keys_on_both_sides_of_join(spark):
    duplicates_df = find_duplicate_keys(
        make_spine_df(spark, 1, 2, 2, 4), block(spark, 1, 1, 3, 3, 3, 4), "sales"
    )
    assert sorted(duplicates_df.collect()) == [
        ("a", 1, 2, 1, True),
        ("a", 2, 0, 0, True),
        ("a", 3, 3, 1, False),
    ]


def test_multiple_blocks_extend_feature_table(spark, shop_dir):
    blocks = {
        "discount": lambda base_df: base_df.selectExpr(
            "id", "d", "1 - price_norm AS discount"
        ),
        "place": lambda base_df: base_df.selectExpr("id", "d", "state_id AS __state"),
    }
    extended_df = features.custom_feature_block(spark, shop_dir, shop.SETTINGS, blocks)
    row = extended_df.filter("id = 'tea_007' AND d = 1").first()
    assert (row["discount"], row["__state"], row["n_inputs"]) == (
        pytest.approx(0.2),
        "TX",
        60,
    )


def test_block_with_missing_and_unmatched_keys_matches_plain_join(
    spark, shop_panel, shop_features
):
    def build_sparse_block(base_df):
        keys = [
            ("tea_007", -4),
            ("tea_007", 9000),
            ("tea_007", None),
            (None, 5),
            ("unknown", 5),
        ]
        unmatched_df = spark.createDataFrame(
            [(*key, 1) for key in keys], "id string, d int, history int"
        )
        return unmatched_df.union(
            base_df.filter("hash(id, d) % 3 <> 0").selectExpr(
                "id", "d", "nullif(d % 5, 0)"
            )
        )

    expected_df = attach_block(
        shop_features.filter("d >= 3"),
        build_sparse_block(build_base_table(shop_panel)),
        "gappy",
    )
    assert_same_rows(
        build_feature_table(shop_panel, 3, {"gappy": build_sparse_block}), expected_df
    )


def test_feature_table_rejects_block_with_duplicate_keys(spark, shop_panel):
    duplicates_df = spark.createDataFrame(
        [("tea_007", 9000, 1)] * 2, "id string, d int, extra int"
    )
    with pytest.raises(PySparkException, match="repeats a key"):
        build_feature_table(
            shop_panel, blocks={"twice": lambda _: duplicates_df}
        ).select("id", "d").collect()


@pytest.mark.parametrize("repeated", [True, False])
def test_external_table_is_joined_only_if_keys_are_unique(
    spark, make_inputs, tmp_path, repeated
):
    external_table = shop.reports(
        [(1, "north", "tea", 141, 2, 142)] * (2 if repeated else 1)
    )
    inputs = make_inputs(
        **shop.make_retail_tables() | {"sales_reports": external_table}
    )
    violations_df = quality.validate_block_keys(
        spark, inputs.folder, str(tmp_path), shop.SETTINGS
    )
    assert violations_df.count() == repeated
    assert StoreTable(spark, str(tmp_path / "combined")).exists() != repeated
