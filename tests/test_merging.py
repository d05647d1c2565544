"""Tests for joins, merges and reshaping, covering the default and skewed-key code paths."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from roadpanel.operators import joins, merge
from roadpanel.operators.columns import (
    MissingColumnsError,
    drop_empty_columns,
    require_columns,
)
from roadpanel.operators.reshape import pivot_measures, union_all, unpivot_labelled
from roadpanel.runtime import create_local_dataframe
from tests.compare import assert_same_rows


@pytest.fixture(params=["plain", "crowded"])
def any_merge_path(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(merge, "CROWDED_KEY_ROWS", 2)
        monkeypatch.setattr(merge, "CROWDED_KEYS", 6)


def random_sources():
    rng = Random(1)
    return {
        name: [
            (rng.choice([hot_key, rng.randrange(25)]), rng.choice([None, *range(9)]))
            for _ in range(40)
        ]
        for name, hot_key in (("a", 0), ("b", 0), ("c", 99))
    }


def make_source_dfs(spark, sources):
    return {
        name: create_local_dataframe(spark, rows, "key int, x int")
        for name, rows in sources.items()
    }


def compute_expected_join(sources, unmatched_values):
    keys = {key for rows in sources.values() for key, _ in rows}
    return [
        (key, *values)
        for key in keys
        for values in product(
            *(
                [x for k, x in rows if k == key] or unmatched_values
                for rows in sources.values()
            )
        )
    ]


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize(
    "join, absent", [(merge.outer_merge, [None]), (merge.inner_merge, [])]
)
def test_merge_returns_cartesian_product_per_key(
    spark, any_merge_path, join, absent, distinct
):
    sources = random_sources()
    merged = join(make_source_dfs(spark, sources), ["key"], distinct)
    assert merged.columns == ["key", "x_a", "x_b", "x_c"]
    expected_sources = {
        name: set(rows) if distinct else rows for name, rows in sources.items()
    }
    assert_same_rows(merged, compute_expected_join(expected_sources, absent))


def test_merge_splits_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(merge, "CROWDED_KEY_ROWS", 100)
    skewed_df = spark.range(3_000, numPartitions=1).select(F.lit(1).alias("key"), "id")
    merged = merge.outer_merge({"few": skewed_df.limit(2), "many": skewed_df}, ["key"])
    partition_sizes = [
        n for _, n in merged.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6_000
    assert max(partition_sizes) < 2_000


def test_merge_rejects_null_join_key(spark):
    with pytest.raises(ValueError, match="null key"):
        merge.outer_merge(
            make_source_dfs(spark, {"a": [(None, 1)], "b": [(1, 1)]}), ["key"]
        )


def test_one_to_one_merge_distinguishes_duplicates_from_conflicts(spark):
    sources = {
        "a": [(1, 5), (1, 5), (2, 5), (2, None), (3, None), (3, None)],
        "b": [(2, 7)],
    }
    assert_same_rows(
        merge.merge_one_to_one(make_source_dfs(spark, sources), ["key"]),
        [(1, 5, None, [], 1), (2, None, 7, ["a"], 1), (3, None, None, [], 1)],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_preserves_rows(
    spark, monkeypatch, broadcast_bytes, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 3)
    keys = ["hot"] * 9 + [None] * 5 + ["warm"] * 3 + ["cold", "unknown"] + ["stray"] * 4
    lookup = {"hot": 1, None: 2, "warm": 3, "cold": 4, "unused": 5}
    joined = joins.join_lookup(
        create_local_dataframe(spark, zip(keys), "key string"),
        create_local_dataframe(spark, lookup.items(), "key string, figure int"),
        ["key"],
        how,
    )
    expected_keys = [key for key in keys if how == "left" or key in lookup]
    assert_same_rows(joined, [(key, lookup.get(key)) for key in expected_keys])


def test_lookup_join_without_keys_adds_constant_columns(spark):
    lookup_df = create_local_dataframe(spark, [(0.5, None)], "a double, b int")
    joined = joins.join_lookup(spark.range(2), lookup_df, ())
    assert_same_rows(joined, [(0, 0.5, None), (1, 0.5, None)])
    assert joins.join_lookup(spark.range(2), lookup_df.limit(0), ()).isEmpty()


def test_pivot_flags_duplicate_codes(spark):
    rows = [(1, "1", 5), (1, "X", 6), (2, None, 7), (2, None, 7), (2, "2", 8)]
    long_df = create_local_dataframe(spark, rows, "key int, code string, n int")
    pivoted = pivot_measures(long_df, ["key"], "code", ["n"], ["1", "2"])
    assert pivoted.columns == ["key", "n_type1", "n_type2", "repeated"]
    assert_same_rows(pivoted, [(1, 5, None, False), (2, None, 8, True)])
    inferred_pivot = pivot_measures(long_df, ["key"], "code", ["n"])
    assert inferred_pivot.columns == [
        "key",
        "n_type1",
        "n_type2",
        "n_typex",
        "repeated",
    ]


def test_unpivot_relabels_and_preserves_nulls(spark):
    wide_df = create_local_dataframe(spark, [(1, 2, None)], "id int, a int, b int")
    long_df = unpivot_labelled(wide_df, ["id"], {"a": "First one", "b": "Second"})
    assert_same_rows(long_df, [(1, "First one", 2), (1, "Second", None)])


def test_union_resolves_columns_by_name(spark):
    dfs = [
        create_local_dataframe(spark, [(1, 2)], schema)
        for schema in ("a int, b int", "c int, a int")
    ]
    assert_same_rows(union_all(dfs), [(1, 2, None), (2, None, 1)])


def test_empty_columns_are_dropped_or_reported(spark):
    df = create_local_dataframe(spark, [(1, None, None)], "a int, b int, c int")
    assert drop_empty_columns(df, keep=["c"]).columns == ["a", "c"]
    assert require_columns(df, ["b"]) is df
    with pytest.raises(MissingColumnsError, match=r"\['b', 'z'\]; available: \['a'\]"):
        require_columns(df, ["a", "b", "z"], filled=True)
