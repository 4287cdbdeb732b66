"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfcast.plans.features import build_feature_table
from shelfcast.session import build_session
from shelfcast.sources.inputs import ParquetInputs
from shelfcast.sources.scratch import materialize_to_parquet
from tests import shop


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest shared input dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the path to the edge-case dataset (nulls, duplicates, corrupt models), or skip if it is missing."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not data_dir.exists():
        pytest.skip("there are no odd sample tables")
    return str(data_dir)


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    """Write a small synthetic retail dataset with edge cases and a learnable pattern, and return its path."""
    data_dir = tmp_path_factory.mktemp("shop")
    shop.write_tables(data_dir, shop.make_retail_tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def shop_panel(spark, shop_dir):
    return ParquetInputs(spark, shop_dir).panel(shop.SETTINGS)


@pytest.fixture(scope="session")
def shop_features(shop_panel):
    """Materialize the feature table for the synthetic retail dataset once per session."""
    return materialize_to_parquet(build_feature_table(shop_panel))


@pytest.fixture
def fixed_partitions(spark):
    """Disable adaptive query execution so that Spark does not coalesce small test data into one partition."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes named Arrow tables to a temporary directory and returns ``ParquetInputs``."""

    def build_inputs(**tables) -> ParquetInputs:
        data_dir = tmp_path_factory.mktemp("inputs")
        shop.write_tables(data_dir, tables)
        return ParquetInputs(spark, str(data_dir))

    return build_inputs
