from collections import Counter

import pytest

from shelfcast.operators import keys


def test_group_totals_spread_skewed_key_across_partitions(spark, fixed_partitions):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'cold' ELSE 'hot' END AS k"
    )
    result = keys.with_group_totals(skewed_df, ["k"], spread_by="id", n="count(*)")
    result = result.selectExpr("k", "n", "spark_partition_id() AS task").collect()
    assert len(result) == 3000 and {row[:2] for row in result} == {
        ("hot", 2998),
        ("cold", 1),
        (None, None),
    }
    assert max(Counter(row.task for row in result).values()) < 1500


@pytest.mark.parametrize("serials", [[], [7], [-3, 5, 5, 6, 2**40]])
def test_batches_contain_each_row_exactly_once_in_order(spark, serials):
    batches = keys.split_into_batches(
        spark.createDataFrame([(n,) for n in serials], "n bigint"), "n", 3
    )
    assert [row.n for batch in batches for row in sorted(batch.collect())] == serials


def test_covering_predicate_falls_back_to_range_for_many_values(spark, monkeypatch):
    df = spark.createDataFrame([(3,), (None,), (9,), (-4,)], "d int")
    assert keys.covering(df.filter("d IS NULL"), "d") == "false"
    monkeypatch.setattr(keys, "MAX_LISTED_VALUES", 2)
    assert keys.covering(df, "d") == "(d BETWEEN -4 AND 9)"
