import pyarrow as pa
import pytest

from shelfcast.model import recursive
from shelfcast.model.batches import MODEL_KEY, chunk_by_model_key
from shelfcast.model.models import BROADCAST_BYTES, Models
from shelfcast.sources.inputs import ParquetInputs
from tests import shop


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_kernel_batch_size_is_bounded(
    spark, shop_dir, shop_features, monkeypatch, broadcast_bytes
):
    models = Models(
        ParquetInputs(spark, shop_dir).trees(), broadcast_bytes=broadcast_bytes
    )

    def kernel(forest, series, horizon):
        return {"n_series": [len(series)], "predictions": [horizon.predictions]}

    def run_forecast():
        schema = "n_series bigint, predictions array<double>"
        rows = recursive.apply_to_horizon(
            shop_features, models, shop.SETTINGS, kernel, schema
        ).collect()
        return max(row.n_series for row in rows), sorted(
            value for row in rows for value in row.predictions
        )

    max_batch_size, predictions = run_forecast()
    monkeypatch.setattr(
        recursive,
        "VALUES_PER_BATCH",
        2 * shop.SETTINGS.horizon * (len(models.inputs) + 1),
    )
    assert max_batch_size > 2 and run_forecast() == (2, predictions)


def test_chunk_is_flushed_once_row_threshold_is_reached():
    batches = [pa.record_batch({MODEL_KEY: ["north"] * 3})] * 5
    assert [len(chunk) for _, chunk in chunk_by_model_key(batches, 5)] == [6, 6, 3]
