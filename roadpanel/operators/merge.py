"""Multi-way merges of named sources on a shared join key."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil, prod
from operator import and_, mul, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.operators.reshape import union_all
from roadpanel.runtime import (
    shuffle_partitions,
    create_local_dataframe,
    stage,
    stage_all,
)

# Keys that produce more output rows than this are salted across several tasks. Only the largest
# CROWDED_KEYS need salting: any other key is too small a part of the output to cause a straggler.
CROWDED_KEY_ROWS = 50_000
CROWDED_KEYS = 10_000

Sources = Mapping[str, DataFrame]


def count_rows_by_key(sources: Sources, on: Sequence[str]) -> DataFrame:
    """Return one row per key in any source, with each source's row count as ``n_<source>``."""
    tagged = union_all(
        df.select(*on, F.lit(source_index).alias("_source"))
        for source_index, df in enumerate(sources.values())
    )
    return tagged.groupBy(*on).agg(
        *(
            F.count_if(F.col("_source") == i).alias(f"n_{name}")
            for i, name in enumerate(sources)
        )
    )


def outer_merge(
    sources: Sources, on: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Return the full outer join of all sources.

    Duplicate keys produce a Cartesian product, and a source missing the key contributes nulls.
    Column names shared by several sources are suffixed with the source name. With ``distinct``,
    each source is deduplicated first. Join keys must not be null.
    """
    return _merge(sources, list(on), distinct, outer=True)


def inner_merge(
    sources: Sources, on: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Like :func:`outer_merge`, but keep only the keys present in every source."""
    return _merge(sources, list(on), distinct, outer=False)


def merge_one_to_one(sources: Sources, on: Sequence[str]) -> DataFrame:
    """Merge the columns of all sources into one row per key, using a single aggregation.

    Duplicate rows within a source count once. If a source has conflicting rows for a key, its
    columns are null for that key and it is listed in ``conflicts``. ``n_sources`` counts the
    sources that have the key without a conflict.
    """
    sources = _suffix_duplicate_columns(sources, on)
    tagged = union_all(
        df.withColumn("_source", F.lit(name)) for name, df in sources.items()
    )
    value_exprs = []
    conflicts = []
    accepted_flags = []
    for name, df in sources.items():
        n_rows = F.count_if(F.col("_source") == name)
        value_cols = [c for c in df.columns if c not in on]
        is_consistent = reduce(
            and_, (_all_equal(c, n_rows) for c in value_cols), F.lit(True)
        )
        value_exprs += [F.when(is_consistent, F.max(c)).alias(c) for c in value_cols]
        conflicts.append(F.when(~is_consistent, name))
        accepted_flags.append((is_consistent & (n_rows > 0)).cast("int"))
    return tagged.groupBy(*on).agg(
        *value_exprs,
        F.array_compact(F.array(*conflicts)).alias("conflicts"),
        sum(accepted_flags).alias("n_sources"),
    )


def _all_equal(name: str, n_rows: Column) -> Column:
    n_non_null = F.count(name)
    return (n_non_null == 0) | ((n_non_null == n_rows) & (F.min(name) == F.max(name)))


def _suffix_duplicate_columns(
    sources: Sources, on: Sequence[str]
) -> dict[str, DataFrame]:
    col_counts = Counter(
        c for df in sources.values() for c in df.columns if c not in on
    )
    return {
        name: df.withColumnsRenamed(
            {c: f"{c}_{name}" for c in df.columns if col_counts[c] > 1}
        )
        for name, df in sources.items()
    }


def _merge(sources: Sources, on: list[str], distinct: bool, outer: bool) -> DataFrame:
    sources = _suffix_duplicate_columns(sources, on)
    keys = (
        stage(count_rows_by_key(sources, on))
        if outer
        else count_rows_by_key(sources, on)
    )
    skewed_keys = _find_skewed_keys(keys, on)
    if distinct:
        sources, skewed_keys = _deduplicate_sources(sources, on, skewed_keys)
    dfs = list(sources.values())
    if not skewed_keys:
        return _join_all(dfs, on, keys.select(*on) if outer else None)

    # A small input can fan out into many rows, so Spark must not coalesce these partitions.
    salted_on = [*on, "_share"]
    n_partitions = shuffle_partitions(keys.sparkSession)
    salted_dfs = _salt_skewed_keys(dfs, on, skewed_keys)
    keys = union_all(
        df.filter(~F.col("_replica")).select(*salted_on) for df in salted_dfs
    )
    keys = keys.distinct().repartition(n_partitions, *salted_on)
    dfs = [
        df.drop("_replica").repartition(n_partitions, *salted_on) for df in salted_dfs
    ]
    return _join_all(dfs, salted_on, keys if outer else None).drop("_share")


def _join_all(dfs: list[DataFrame], on: list[str], keys: DataFrame | None) -> DataFrame:
    """Left join all DataFrames onto ``keys``, or inner join them if ``keys`` is None.

    Left joins onto a key table preserve the partitioning. A chain of full outer joins would
    reshuffle an increasingly wide result for each source.
    """
    if keys is None:
        return reduce(lambda merged, df: merged.join(df, on), dfs)
    return reduce(lambda merged, df: merged.join(df, on, "left"), dfs, keys)


def _deduplicate_sources(
    sources: dict[str, DataFrame], on: list[str], skewed_keys: list[Row]
) -> tuple[dict[str, DataFrame], list[Row]]:
    """Return the deduplicated sources and the keys that remain skewed.

    A source that skews a key on its own may be mostly duplicates, which must be dropped before the
    shuffle by key. For other sources, one shuffle by key serves both deduplication and the join.
    """
    skewed = [
        name
        for name in sources
        if any(k[f"n_{name}"] > CROWDED_KEY_ROWS for k in skewed_keys)
    ]
    deduplicated = stage_all({name: sources[name].distinct() for name in skewed})
    if deduplicated:
        skewed_keys = _find_skewed_keys(
            count_rows_by_key(sources | deduplicated, on), on
        )
    repartitioned = {
        name: df.repartition(*on).distinct() for name, df in sources.items()
    }
    return repartitioned | deduplicated, skewed_keys


def _find_skewed_keys(counts: DataFrame, on: list[str]) -> list[Row]:
    """Return the rows of :func:`count_rows_by_key` whose join output is too large for one task."""
    n_output_rows = reduce(
        mul, (F.greatest(n, F.lit(1.0)) for n in counts.drop(*on).columns)
    )
    has_null_key = reduce(or_, (F.isnull(key) for key in on))
    candidates = counts.filter(has_null_key | (n_output_rows > CROWDED_KEY_ROWS))
    top_keys = candidates.orderBy(has_null_key.desc(), n_output_rows.desc()).take(
        CROWDED_KEYS
    )
    if top_keys and any(top_keys[0][key] is None for key in on):
        raise ValueError(f"Cannot merge on a null key: {top_keys[0]}")
    return top_keys


def _salt_skewed_keys(
    dfs: list[DataFrame], on: list[str], skewed_keys: list[Row]
) -> list[DataFrame]:
    """Salt each skewed key in its largest source and replicate the other sources' rows per salt."""
    spark = dfs[0].sparkSession
    max_salts = 4 * shuffle_partitions(spark)
    plan_rows = []
    for row in skewed_keys:
        key, counts = row[: len(on)], row[len(on) :]
        n_needed = ceil(prod(n or 1 for n in counts) / CROWDED_KEY_ROWS)
        plan_rows.append(
            (*key, counts.index(max(counts)), min(n_needed, max(counts), max_salts))
        )
    schema = StructType([dfs[0].schema[key] for key in on])
    schema.add("_largest", "integer").add("_shares", "integer")
    salt_plan = create_local_dataframe(spark, plan_rows, schema)

    def add_salt(source_index: int, df: DataFrame) -> DataFrame:
        n_salts = F.coalesce("_shares", F.lit(1))
        is_replica = F.coalesce(F.col("_largest") != source_index, F.lit(False))
        hashed_salt = F.array(F.pmod(F.xxhash64(*df.columns), n_salts).cast("int"))
        salts = F.when(is_replica, F.sequence(F.lit(0), n_salts - 1)).otherwise(
            hashed_salt
        )
        return df.join(F.broadcast(salt_plan), on, "left").select(
            *df.columns, is_replica.alias("_replica"), F.explode(salts).alias("_share")
        )

    return [add_salt(source_index, df) for source_index, df in enumerate(dfs)]
