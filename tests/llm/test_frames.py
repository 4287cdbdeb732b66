import pytest

from shelfcast.llm import frames
from shelfcast.llm.frames import LookupTable
from tests.llm.corpus import to_sorted_tuples

LOOKUP_TABLE = {key: -key for key in range(0, 20_000, 20)}
KEYS = [*range(2_000), *[40] * 1_000, None, None, 2**40]


@pytest.fixture
def shuffled(monkeypatch, no_broadcasts):
    """Capture the DataFrames that large lookups pass to the salted join."""
    captured_dfs = []
    original_lookup = frames.salted_lookup

    def spy_salted_lookup(df, *args):
        captured_dfs.append(df)
        return original_lookup(df, *args)

    monkeypatch.setattr(frames, "salted_lookup", spy_salted_lookup)
    return captured_dfs


@pytest.mark.parametrize(
    ("most_bits", "n_shuffled"),
    [(1 << 28, range(1_100, 1_200)), (1_000, range(2_000, 2_600)), (999, [len(KEYS)])],
    ids=["roomy sieve", "crowded sieve", "no sieve"],
)
def test_prefilter_reduces_shuffled_rows_without_dropping_matches(
    spark, monkeypatch, shuffled, most_bits, n_shuffled
):
    monkeypatch.setattr(frames, "MAX_SIEVE_BITS", most_bits)
    lookup = LookupTable.of(
        spark.createDataFrame(list(LOOKUP_TABLE.items()), "key int, value int")
    )
    df = spark.createDataFrame(list(enumerate(KEYS)), "number int, key bigint")
    joined_df = lookup.attach_sieved(df, "key", spread_by="number").select(
        "number", "key", "value"
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        [(i, key, LOOKUP_TABLE.get(key)) for i, key in enumerate(KEYS)]
    )
    assert shuffled[0].count() in n_shuffled
