"""Read and write directories of CSV files with header rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.functions.cells import null_tokens
from roadpanel.functions.csv_text import BYTE_ORDER_MARK
from roadpanel.functions.names import quoted
from roadpanel.sources.catalog import replace_view
from roadpanel.sources.versions import current_version, new_version

# Spreadsheet CSV dialect: quotes are escaped by doubling and whitespace is preserved. A file whose
# header differs from the others in its directory raises an error instead of being read by position.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, a CSV directory, or the current version written by :func:`write_csv`.

    If ``schema`` is omitted it is inferred, which requires an extra pass over the files. Set
    ``multiline`` if quoted fields contain line breaks; this makes the files non-splittable.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, inferSchema=schema is None
    )
    return reader.csv(current_version(spark, path) or path, schema=schema)


def read_cells(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Like :func:`read_csv`, but read all columns as strings and missing-value tokens as null.

    If ``multiline`` is None, it is detected by scanning for lines with unbalanced quotes.
    """
    location = current_version(spark, path) or path
    if multiline is None:
        has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
        multiline = (
            not spark.read.text(location).filter(has_unbalanced_quotes).isEmpty()
        )
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(location)
    return raw_df.select(
        *(null_tokens(quoted(name)).alias(name) for name in raw_df.columns)
    )


def write_csv(
    df: DataFrame, path: str, bom: bool = False, view: str | None = None
) -> str:
    """Replace the output at ``path`` with UTF-8 CSV files and return the new version's directory.

    Each partition is written to a file with its own header, so file names follow the order of a
    sorted DataFrame. With ``bom``, each file starts with a byte-order mark so that spreadsheets
    detect UTF-8. If ``view`` is given, that catalog view is updated to read only the new files.
    """
    output_df = (
        df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        if bom
        else df
    )
    with new_version(df.sparkSession, path) as version_dir:
        output_df.write.options(**_CSV_OPTIONS).csv(version_dir)
    if view:
        has_string_columns = "string" in dict(df.dtypes).values()
        options = {
            name: str(value)
            for name, value in (
                _CSV_OPTIONS | {"multiLine": has_string_columns}
            ).items()
        }
        replace_view(df.sparkSession, view, version_dir, "csv", df.schema, **options)
    return version_dir
