"""Pivoting and unpivoting between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.names import (
    ColumnOrName,
    column,
    sanitize_column_names,
    quoted,
)
from roadpanel.functions.numeric import finite
from roadpanel.operators.columns import floating_columns
from roadpanel.runtime import create_local_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    measures: Sequence[str],
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key, with a ``<measure>_type<code>`` column per measure and code.

    If ``codes`` is omitted, an extra pass collects the distinct codes; pass it to limit the number
    of output columns. Duplicates are not summed: ``repeated`` flags keys where any code, including
    a null or unlisted one, occurs more than once, and the caller decides how to handle them.
    """
    labels = sanitize_column_names(
        _collect_distinct_codes(df, code_col) if codes is None else codes
    )
    has_code = {label: F.col(code_col) == value for value, label in labels.items()}
    pivot_exprs = (
        F.max(F.when(condition, F.col(measure))).alias(f"{measure}_type{label}")
        for measure in measures
        for label, condition in has_code.items()
    )
    # The main aggregation counts the listed codes; only the few other rows need a separate one.
    other_df = df.filter(F.isnull(code_col) | ~F.col(code_col).isin(*labels))
    other_counts = (
        other_df.groupBy(*keys, code_col)
        .agg(F.count("*").alias("_strays"))
        .drop(code_col)
    )
    max_count = F.greatest(
        F.lit(1), F.max("_strays"), *map(F.count_if, has_code.values())
    )
    combined = union_all([df.select(*keys, code_col, *measures), other_counts])
    return combined.groupBy(*keys).agg(*pivot_exprs, (max_count > 1).alias("repeated"))


def _collect_distinct_codes(df: DataFrame, code_col: str) -> list[str]:
    rows = df.select(code_col).filter(F.col(code_col) != "").distinct().collect()
    return sorted(value for (value,) in rows)


def unpivot_labelled(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str],
    variable_col: str = "series",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot the columns in ``labels``, using their labels as variable names. Nulls are kept."""
    labelled_cols = [F.col(name).alias(label) for name, label in labels.items()]
    return df.unpivot(list(id_cols), labelled_cols, variable_col, value_col)


def aggregate_by_column(
    df: DataFrame,
    cols: Sequence[str],
    *aggregates: Column,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate many numeric columns in one scan, returning a row per group and ``column_name``.

    ``aggregates`` and ``by`` can reference the unpivoted ``value`` column, in which NaN and
    infinite values are null. ``keep`` lists any additional columns they need. A narrow aggregate
    over unpivoted rows stays within whole-stage code generation limits, whereas hundreds of
    per-column aggregates would not.
    """
    id_cols = [name for name in (*by, *keep) if name != "value"]
    long_df = unpivot_by_position(df, cols, id_cols)
    grouped = long_df.groupBy(*by, "_position").agg(*aggregates)
    return grouped.withColumn("_position", column_name_at(cols)).withColumnRenamed(
        "_position", "column_name"
    )


def unpivot_by_position(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot into rows of ``keep``, the column's ``_position`` in ``cols`` and its ``value``."""
    long_df = df.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({', '.join(map(quoted, cols))})) AS (_position, value)",
    )
    if "value" in floating_columns(long_df):
        long_df = long_df.withColumn("value", finite("value"))
    return long_df


def column_name_at(cols: Sequence[str], position: ColumnOrName = "_position") -> Column:
    """Return the column name at index ``position`` in ``cols``."""
    return F.get(F.lit(list(cols)), column(position).cast("int"))


def ensure_row_per_column(
    stats: DataFrame, cols: Sequence[str], defaults: dict
) -> DataFrame:
    """Ensure that ``stats`` has a row for each of ``cols``, even if the source table was empty."""
    names = create_local_dataframe(stats.sparkSession, zip(cols), "column_name string")
    return names.join(stats, "column_name", "left").fillna(defaults)
