"""Type inference and parsing for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadpanel.functions.cells import null_tokens, parse_count, parse_number
from roadpanel.operators.columns import with_columns_computed_once
from roadpanel.operators.reshape import aggregate_by_column

CELL_PARSERS = {
    "int": lambda cell: parse_count(cell).try_cast("int"),
    "bigint": parse_count,
    "double": parse_number,
    "string": null_tokens,
}

PARSE_ERRORS_COL = "_misfits"

# Maximum number of columns to parse with codegen. Dozens would generate a method too large for
# the JVM to compile, so wider rows are parsed in a lambda, which Spark interprets.
_MAX_FUSED_COLUMNS = 8


def type_inference_aggregates(cell: Column) -> list[Column]:
    """Return the aggregate expressions that :func:`infer_column_type` needs for a column."""
    return [
        F.count(cell).alias("n_values"),
        F.count(parse_number(cell)).alias("n_numbers"),
        F.count(parse_count(cell)).alias("n_counts"),
    ]


def infer_column_type(stats: Row, numeric_share: float = 0.5) -> str:
    """Infer a numeric type if at least ``numeric_share`` of values are numbers, else ``string``.

    A single fractional value widens the type from ``bigint`` to ``double``.
    """
    if stats.n_numbers < numeric_share * stats.n_values:
        return "string"
    return "bigint" if stats.n_counts == stats.n_numbers else "double"


def infer_types(
    df: DataFrame, cols: Sequence[str], numeric_share: float = 0.5
) -> dict[str, str]:
    """Apply :func:`infer_column_type` to ``cols`` in one pass. Missing values must be null."""
    if not cols:
        return {}
    column_stats = aggregate_by_column(
        df, cols, *type_inference_aggregates(F.col("value"))
    ).collect()
    dtypes = {
        stats.column_name: infer_column_type(stats, numeric_share)
        for stats in column_stats
    }
    return {name: dtypes.get(name, "bigint") for name in cols}


def parse_typed_columns(
    df: DataFrame, dtypes: Mapping[str, str], *extra_cols: Column | str
) -> DataFrame:
    """Select ``extra_cols``, the parsed columns and ``PARSE_ERRORS_COL`` (failed column names)."""

    def parse_columns(data_type: str, names: Sequence[str]) -> Column:
        if len(dtypes) <= _MAX_FUSED_COLUMNS:
            return F.array(*(CELL_PARSERS[data_type](F.col(name)) for name in names))
        return F.transform(F.array(*names), lambda cell: CELL_PARSERS[data_type](cell))

    cols_by_type = {
        data_type: [name for name in dtypes if dtypes[name] == data_type]
        for data_type in dtypes.values()
    }
    parsed_arrays = {
        f"_{data_type}": parse_columns(data_type, names)
        for data_type, names in cols_by_type.items()
    }
    value_exprs = {
        name: f"get(_{data_type}, {cols_by_type[data_type].index(name)})"
        for name, data_type in dtypes.items()
    }
    error_exprs = (
        f"IF(isnull({sql}) AND isnotnull(`{name}`), '{name}', NULL)"
        for name, sql in value_exprs.items()
    )
    return (
        with_columns_computed_once(df, **parsed_arrays) if parsed_arrays else df
    ).select(
        *extra_cols,
        *(F.expr(sql).alias(name) for name, sql in value_exprs.items()),
        F.array_compact(
            F.expr(f"array({', '.join(error_exprs)})::array<string>")
        ).alias(PARSE_ERRORS_COL),
    )
