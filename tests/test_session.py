from types import SimpleNamespace

import pyarrow as pa
import pytest

from shelfcast.session import SHUFFLE_PARTITIONS_KEY, RUNTIME_SETTINGS, tune_session
from shelfcast.sources.scratch import get_checkpoint_root


def test_tune_session_applies_defaults_only_to_unset_configs(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "12345")
    tune_session(session)
    expected = RUNTIME_SETTINGS | {
        "spark.sql.codegen.hugeMethodLimit": "12345",
        "spark.sql.shuffle.partitions": "4",
    }
    assert {key: session.conf.get(key) for key in expected} == expected


def test_cluster_requires_checkpoint_dir():
    # Stub of a cluster session with no checkpoint directory configured.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)


def test_shuffle_partitions_scale_with_input_size_unless_set_by_user(spark):
    session = spark.newSession()
    assert tune_session(session, 1 << 40).conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert [
        tune_session(session, size).conf.get(SHUFFLE_PARTITIONS_KEY)
        for size in (1 << 40, 0)
    ] == ["32768", "4"]


def test_arrow_batch_bytes_are_bounded_for_wide_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    wide_df = (
        tune_session(spark.newSession())
        .range(2000, numPartitions=1)
        .selectExpr("array_repeat(id, 2000)")
    )
    batch_sizes = [
        row.size for row in wide_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) >= 2000 * 2000 * 8 and max(batch_sizes) < 9 << 20
