"""Incrementally loaded Parquet tables, where a load's cost is proportional to the data it changes.

A table is partitioned, for example by year. A load writes only its own rows, as one folder per
partition in a new version (see :mod:`roadpanel.sources.versions`), so it commits atomically. Each
version has a manifest of the folders that make up the table. When a partition has too many, its
newest folders are compacted into one. Every table is also registered in the catalog as ``name``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.functions.names import quoted
from roadpanel.operators.joins import can_broadcast, null_safe_join
from roadpanel.operators.ordering import get_latest_rows
from roadpanel.operators.reshape import union_all
from roadpanel.runtime import checkpoint, create_local_dataframe
from roadpanel.sources import catalog, files
from roadpanel.sources.versions import current_version, new_version

# Part of the storage layout: tables written with a different value cannot accept further loads.
NUM_HASH_PARTS = 16

MAX_FOLDERS_PER_PART = 8

_MANIFEST_NAME = "_FOLDERS"


def hash_part(key: str) -> Column:
    """Return a hash partition expression, for tables with no date column to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_HASH_PARTS))


class Folder(NamedTuple):
    """Manifest entry for one load of one partition. ``location`` is relative to the table path."""

    load: int
    part: int
    location: str
    n_bytes: int


class _StoredTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_col: str,
        partition_transform: Callable[[str], Column] = F.year,
        name: str | None = None,
    ):
        """Define a table partitioned by ``partition_transform(partition_col)``.

        ``partition_col`` must be non-null and constant for a given key.
        """
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.name = name or catalog.table_name_for("stored", path)
        self._divide_by = partition_col
        self._part = partition_transform(partition_col)

    def folders(self) -> list[Folder]:
        """Return the folders in the current manifest, oldest first."""
        version = current_version(self.spark, self.path)
        manifest = (
            files.read_json(self.spark, f"{version}/{_MANIFEST_NAME}")
            if version
            else ()
        )
        return [Folder(*entry) for entry in manifest]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._rows_of(self.folders())

    def near(self, df: DataFrame) -> DataFrame:
        """Read stored rows within ``df``'s min/max of ``partition_col`` in each partition."""
        column = F.col(self._divide_by)
        data_type = self.schema[self._divide_by].dataType
        partition_bounds = (
            df.groupBy(self._part)
            .agg(F.min(column), F.max(column))
            .toArrow()
            .to_pylist()
        )
        predicates = {
            partition: column.between(
                *(F.lit(str(bound)).cast(data_type) for bound in bounds)
            )
            for partition, *bounds in map(dict.values, partition_bounds)
        }
        pruned_df = self._rows_of(
            [folder for folder in self.folders() if folder.part in predicates]
        )
        return pruned_df.filter(reduce(or_, predicates.values(), F.lit(False)))

    @abstractmethod
    def register(self) -> None:
        """Create or update the table's catalog entry. Called after every load."""

    def _rows_of(self, folders: Sequence[Folder]) -> DataFrame:
        return self._scan(folders, self.schema)

    def _folded(self, folders: Sequence[Folder]) -> DataFrame:
        return self._rows_of(folders)

    def _rivals(self, df: DataFrame) -> DataFrame:
        """Return stored rows that may share a key with ``df``.

        A small key set is broadcast to avoid shuffling the stored rows.
        """
        if not self.folders():
            return self._rows_of([])
        keys_df = checkpoint(
            df.select(*dict.fromkeys([*self.key, self._divide_by])).distinct()
        )
        if can_broadcast(keys_df):
            return null_safe_join(
                self.near(keys_df), F.broadcast(keys_df), self.key, "left_semi"
            )
        return self.near(keys_df)

    def _scan(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._path_of, folders))

    def _path_of(self, folder: Folder) -> str:
        return f"{self.path}/{folder.location}"

    def _load(self, df: DataFrame) -> None:
        self._commit(df)
        if to_compact := _select_folders_to_compact(self.folders()):
            self._commit(self._folded(to_compact), replacing=to_compact)
        self.register()

    def _commit(self, df: DataFrame, replacing: Sequence[Folder] = ()) -> None:
        folders = self.folders()
        load_id = max((folder.load for folder in folders), default=0) + 1
        if "_load" in df.columns:
            df = df.withColumn("_load", F.lit(load_id))
        # Sort the files so later loads can skip most of a partition using Parquet statistics.
        rebalanced_df = df.withColumn("part", self._part).hint("rebalance", "part")
        sorted_df = rebalanced_df.sortWithinPartitions("part", self._divide_by)
        with new_version(self.spark, self.path) as version:
            sorted_df.write.partitionBy("part").parquet(version)
            folders = [folder for folder in folders if folder not in replacing]
            for name, n_bytes in files.subfolder_sizes(self.spark, version).items():
                location = f"{version.rpartition('/')[2]}/{name}"
                folders.append(
                    Folder(load_id, int(name.removeprefix("part=")), location, n_bytes)
                )
            files.write_json(self.spark, f"{version}/{_MANIFEST_NAME}", folders)


class AppendTable(_StoredTable):
    """An append-only table. Each folder is registered as a partition in the catalog."""

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the table, making the load idempotent."""
        existing_keys_df = self._rivals(df).select(*self.key)
        self._load(
            null_safe_join(df, existing_keys_df, self.key, "left_anti").select(
                *self.schema.names
            )
        )

    def register(self) -> None:
        partitions = {folder[:2]: self._path_of(folder) for folder in self.folders()}
        catalog.sync_partitions(
            self.spark, self.name, self.schema, self.path, partitions
        )


class MergeTable(_StoredTable):
    """A merge-on-read table: each key resolves to the rows from the latest load that wrote it.

    The merge shuffles only the deltas, not a partition's base (oldest) folder. The table is
    registered in the catalog as a view that performs the same merge.
    """

    _LATEST = """
        SELECT * EXCEPT (_latest)
        FROM (SELECT *, max(_load) OVER (PARTITION BY {key}) AS _latest FROM {changes})
        WHERE _load = _latest"""
    _CURRENT = f"""
        SELECT {{columns}} FROM {{oldest}} ANTI JOIN {{changes}} USING ({{key}}) WHERE NOT _is_mark
        UNION ALL
        SELECT {{columns}} FROM ({_LATEST}) WHERE NOT _is_mark"""

    def put(self, df: DataFrame, superseded: DataFrame | None = None) -> None:
        """Overwrite the rows for each key in ``df``, and delete keys only in ``superseded``."""
        delta_dfs = [df.select(*self.schema.names).withColumn("_is_mark", F.lit(False))]
        if superseded is not None:
            delta_dfs.append(
                superseded.select(*self.key).withColumn("_is_mark", F.lit(True))
            )
        self._load(union_all(delta_dfs).withColumn("_load", F.lit(0)))

    def upsert(self, df: DataFrame, order: Sequence[str]) -> None:
        """Upsert ``df``, keeping the existing or new row with the greatest ``order`` per key.

        The result is the same regardless of how loads are batched, ordered or replayed.
        """
        existing_df = self._rivals(df).withColumn("_is_stored", F.lit(True))
        latest_df = get_latest_rows(union_all([df, existing_df]), self.key, order)
        self.put(latest_df.filter(F.isnull("_is_stored")))

    def register(self) -> None:
        def build_source_sql(folders: Sequence[Folder]) -> str:
            if not folders:
                struct_type = self._file_schema().simpleString()
                return f"(SELECT inline(CAST(array() AS array<{struct_type}>)))"
            locations = ",".join(folder.location for folder in folders)
            return "parquet." + quoted(
                f"{files.qualify_path(self.spark, self.path)}/{{{locations}}}"
            )

        query = self._sql(
            self._CURRENT,
            *map(build_source_sql, _split_base_and_deltas(self.folders())),
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _rows_of(self, folders: Sequence[Folder]) -> DataFrame:
        base_df, deltas_df = (
            self._scan(group, self._file_schema())
            for group in _split_base_and_deltas(folders)
        )
        return self.spark.sql(
            self._sql(self._CURRENT), oldest=base_df, changes=deltas_df
        )

    def _folded(self, folders: Sequence[Folder]) -> DataFrame:
        deltas_df = self._scan(folders, self._file_schema())
        return self.spark.sql(self._sql(self._LATEST), changes=deltas_df)

    def _sql(
        self, template: str, base: str = "{oldest}", deltas: str = "{changes}"
    ) -> str:
        key, columns = (
            ", ".join(map(quoted, names)) for names in (self.key, self.schema.names)
        )
        return template.format(key=key, columns=columns, oldest=base, changes=deltas)

    def _file_schema(self) -> StructType:
        return (
            StructType([*self.schema])
            .add("_is_mark", "boolean")
            .add("_load", "integer")
        )


def _split_base_and_deltas(
    folders: Sequence[Folder],
) -> tuple[list[Folder], list[Folder]]:
    base_folders = list({folder.part: folder for folder in reversed(folders)}.values())
    return base_folders, [folder for folder in folders if folder not in base_folders]


def _select_folders_to_compact(folders: Sequence[Folder]) -> list[Folder]:
    """Return the newest folders of each partition that exceeds ``MAX_FOLDERS_PER_PART``.

    An older folder is included only once the newer ones total at least half its size, which avoids
    rewriting a large folder for a few rows.
    """
    to_compact = []
    for partition in {folder.part for folder in folders}:
        partition_folders = [folder for folder in folders if folder.part == partition]
        if len(partition_folders) > MAX_FOLDERS_PER_PART:
            sizes = [folder.n_bytes for folder in partition_folders]
            eligible_indices = (
                i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
            )
            to_compact += partition_folders[next(eligible_indices, -2) :]
    return to_compact
