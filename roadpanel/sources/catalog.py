"""Catalog tables over versioned outputs, so that SQL users can query them by name."""

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.sources import files
from roadpanel.sources.versions import current_version, new_version

_log = logging.getLogger(__name__)


def table_name_for(prefix: str, path: str) -> str:
    """Derive a deterministic table name from ``prefix`` and a hash of ``path``."""
    return f"{prefix}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def create_text_table(
    spark: SparkSession, name: str, schema: StructType, path: str, sep: str = ","
) -> None:
    """Create a delimited text table if it does not exist, applying ``schema`` by position."""
    if not spark.catalog.tableExists(name):
        location = current_version(spark, path) or files.qualify_path(
            spark, f"{path}/empty"
        )
        files.make_folder(spark, location)
        spark.catalog.createTable(
            name, location, "csv", schema, **_text_format_options(sep)
        )


def overwrite_text_table(df: DataFrame, name: str, path: str, sep: str = ",") -> None:
    """Overwrite a text table with ``df``, updating its location only after the write completes.

    The files are splittable unless a value contains a line break.
    """
    spark = df.sparkSession
    df = df.select(*spark.table(name).columns)
    with new_version(spark, path) as version_dir:
        df.write.options(**_text_format_options(sep)).csv(version_dir)
    row_text = F.concat_ws(
        "", *(column for column, dtype in df.dtypes if dtype == "string")
    )
    multiline = not df.filter(row_text.rlike("[\r\n]")).isEmpty()
    spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('multiLine' = 'true')")
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {_location_literal(spark, version_dir)}"
    )
    spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('multiLine' = '{multiline}')")
    spark.catalog.refreshTable(name)


def replace_view(
    spark: SparkSession,
    name: str,
    version_dir: str,
    source: str,
    schema: StructType,
    **options: str,
) -> None:
    """Create or replace a view over one version's files. The schema may change between versions."""
    table = table_name_for("version", version_dir)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table, files.qualify_path(spark, version_dir), source, schema, **options
        )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    _log.info("The view %s now reads %s", name, version_dir)


def sync_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    partition_dirs: Mapping[tuple[int, int], str],
) -> None:
    """Sync an external table's partitions with ``partition_dirs``, keyed by ``(load_no, part)``.

    The table is created if missing. Only the differences are applied to the catalog, and dropping
    a partition does not delete its files.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY (load_no INT, part INT) LOCATION {_location_literal(spark, path)}"
    )
    desired = {
        f"load_no={load_no},part={part}": location
        for (load_no, part), location in partition_dirs.items()
    }
    existing = {
        spec.replace("/", ",")
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if to_drop := existing - desired.keys():
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a managed table, which would lose files with a partition"
            )
        clauses = (f"PARTITION ({spec})" for spec in to_drop)
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(clauses)}")
    if to_add := desired.keys() - existing:
        clauses = (
            f"PARTITION ({spec}) LOCATION {_location_literal(spark, desired[spec])}"
            for spec in to_add
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _text_format_options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "escape": '"',
        "multiLine": "true",
        # If unset, this is inferred from a file's first line break, which may be inside a field.
        "lineSep": "\n",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _location_literal(spark: SparkSession, path: str) -> str:
    escaped = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
