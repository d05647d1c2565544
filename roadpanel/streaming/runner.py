"""Streaming file sources and three sinks: ``foreachBatch``, Parquet append and complete mode."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadpanel.runtime import StagingScope, fresh_dir, create_local_dataframe
from roadpanel.sources import files
from roadpanel.sources.inputs import read_table, table_path
from roadpanel.sources.versions import get_or_build_version, publish, read_published


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    A backlog is processed in batches of up to ``files_per_batch`` files, each of which is
    checkpointed. With an ``interval`` such as ``"5 minutes"`` the stream polls for new files until
    it is stopped; without one it terminates after processing all available files.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


class StreamJob:
    """One streaming query with its input folder, its output folder and its checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        pace: Pace,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._pace = pace
        self.folder = output_dir or fresh_dir(spark, name)

    def read(self, table: str) -> DataFrame:
        """Read an input table as a file stream, using its current schema."""
        path = table_path(self._data_dir, table)
        if not files.is_folder(self._spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = table_path(self._data_dir, f"{{{table}}}")
        schema = read_table(self._spark, self._data_dir, table).schema
        reader = self._spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self._pace.files_per_batch).parquet(
            path
        )

    def absorb(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each batch and its ID. A restart may replay the last one."""
        self._run_batches(stream_df.writeStream, process_batch)

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append each row to a Parquet sink exactly once, and return the sink's contents."""
        path = f"{self.folder}/{name}"
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self._spark.read.schema(stream_df.schema).parquet(path)

    def keep_current(
        self,
        aggregated_df: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Republish a low-cardinality aggregate after every batch, and return the latest result.

        ``transform`` is applied to the aggregate before it is published.
        """
        path = f"{self.folder}/{name}"
        writer = aggregated_df.writeStream.outputMode("complete")
        self._run_batches(
            writer, lambda batch_df, _: publish(transform(batch_df), path)
        )
        schema = transform(
            create_local_dataframe(self._spark, [], aggregated_df.schema)
        ).schema
        return read_published(self._spark, path, schema)

    def learn_once(
        self, name: str, build: Callable[[str], object], **parameters: object
    ) -> str:
        """Return the folder of an artifact that is built on the first run and reused afterwards."""
        source = files.qualify_path(self._spark, self._data_dir)
        return get_or_build_version(
            self._spark, f"{self.folder}/{name}", build, source=source, **parameters
        )

    def _run_batches(
        self,
        writer: DataStreamWriter,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Process each batch and then free its staged data, since a stream may run for months."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with StagingScope(self._spark) as scope:
                process_batch(batch_df, batch_id)
            scope.free()

        self._run(writer.foreachBatch(run_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
