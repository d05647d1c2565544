"""Landing zone that stores uploaded lines as plain text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.sources.versions import new_version

# Escape line breaks so they cannot split a record. "%" must come first to avoid double escaping.
_ESCAPES = (("%", "%25"), ("\r", "%0D"), ("\n", "%0A"))


def land_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column to text files at ``path`` and return the rows read back from them.

    All other columns must be numeric IDs and are written as a tab-separated prefix on each line.
    """
    spark = lines_df.sparkSession
    id_schema = lines_df.drop("line").schema
    escaped = F.col("line")
    for char, escape_sequence in _ESCAPES:
        escaped = F.replace(escaped, F.lit(char), F.lit(escape_sequence))
    with new_version(spark, path) as version_dir:
        lines_df.select(F.concat_ws("\t", *id_schema.names, escaped)).write.text(
            version_dir
        )

    fields = F.split("value", "\t", len(id_schema) + 1)
    unescaped = F.get(fields, len(id_schema))
    for char, escape_sequence in reversed(_ESCAPES):
        unescaped = F.replace(unescaped, F.lit(escape_sequence), F.lit(char))
    return spark.read.text(version_dir).select(
        *(
            fields[i].cast(column.dataType).alias(column.name)
            for i, column in enumerate(id_schema)
        ),
        unescaped.alias("line"),
    )
