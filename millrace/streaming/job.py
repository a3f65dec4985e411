"""Manages the inputs, working folder and streaming queries of a single job run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.decoding import REJECTED, split_rejected
from millrace.operators.projection import extend
from millrace.session import configure, apply_default_settings
from millrace.sinks.tables import AppendTable, KeyedTable, MergeFunction
from millrace.sinks.topics import TOPIC_FOLDER, TopicFolder, with_topic_folder
from millrace.sources.tables import (
    Tables,
    read_raw_table,
    read_table,
    repartition_for_parallelism,
    stream_table,
)
from millrace.storage import Location, ReadOnlyLocation, cached, create_scratch_folder

# On a mounted disk, the default checkpoint file manager spawns several processes per file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Workspace:
    """Storage and trigger settings for jobs.

    Each job stores its outputs and checkpoints in ``<path>/<job name>`` and resumes from there.
    Without a ``path``, each run starts from scratch in a new folder under ``spark.checkpoint.dir``.
    By default, a job processes the available input and returns. Setting ``every`` to a trigger
    interval, such as ``"10 seconds"``, keeps it running until stopped. With ``read_only``, it
    consumes no input and returns the stored results, even while another run is active.
    """

    path: str | None = None
    every: str | None = None
    max_files_per_batch: int | None = None
    read_only: bool = False

    def folder(self, spark: SparkSession, job_name: str) -> Location:
        if self.path is not None:
            return (ReadOnlyLocation if self.read_only else Location)(
                spark, self.path
            ) / job_name
        if self.read_only:
            raise ValueError("a workspace without a path has nothing to read")
        return create_scratch_folder(spark, job_name)


class Job:
    """Starts a job's streaming queries. Exiting the ``with`` block awaits their termination.

    Set ``ordered`` if the result depends on row order. Any file in a backlog may contain the
    earliest row, so each batch of an ordered job reads all available files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Tables,
        workspace: Workspace | None,
        name: str,
        *,
        ordered: bool = False,
    ):
        self.spark = configure(spark)
        self.data = data
        self.workspace = workspace or Workspace()
        self.folder = self.workspace.folder(spark, name)
        self._max_files = None if ordered else self.workspace.max_files_per_batch
        self._queries: list[StreamingQuery] = []
        if self.folder.uri.startswith("file:"):
            apply_default_settings(spark, _MOUNTED_DISK_SETTINGS)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of an input table as of the start of the job."""
        return read_table(self.spark, self.data, name)

    def raw_table(self, name: str) -> DataFrame:
        """Like ``table``, but repartition if needed to parse payloads on all cores."""
        return read_raw_table(self.spark, self.data, name)

    def stream(self, name: str, *, throttled: bool = True) -> DataFrame:
        """Read an input table as a stream. If unthrottled, each batch reads all available files."""
        return stream_table(
            self.spark, self.data, name, self._max_files if throttled else None
        )

    def raw_stream(self, name: str) -> DataFrame:
        """Like ``stream``, but repartition if needed to parse payloads on all cores."""
        return repartition_for_parallelism(self.stream(name), self.data, name)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery | None:
        """Start a streaming query with the checkpoint ``name``. No-op in a read-only workspace."""
        if self.workspace.read_only:
            return None
        interval = self.workspace.every
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        checkpoint = self.folder / "checkpoints" / name
        named_writer = writer.queryName(f"{self.folder}:{name}")
        query = (
            named_writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
        self._queries.append(query)
        return query

    def publish(
        self,
        records: DataFrame,
        file_format: str = "parquet",
        *,
        name: str = "topics",
        subfolders: Sequence[str] = (),
        records_per_file: int = 0,
    ) -> TopicFolder:
        """Append a stream of records to their topic folders exactly once."""
        folder = self.folder / name
        partition_columns = [TOPIC_FOLDER, *subfolders]
        records = with_topic_folder(records)
        writer = records.writeStream.format(file_format).partitionBy(*partition_columns)
        self.start(
            writer.options(path=folder.path, maxRecordsPerFile=records_per_file), name
        )
        # Spark puts partition columns last. Streams started before any partition exists must match.
        data_fields = [
            field for field in records.schema if field.name not in partition_columns
        ]
        schema = StructType(
            data_fields + [records.schema[column] for column in partition_columns]
        )
        return TopicFolder(folder, schema, file_format)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        name: str = "batches",
    ) -> StreamingQuery | None:
        """Call ``handler`` with each batch and its ID. A restart may replay the last batch."""
        return self.start(stream.writeStream.foreachBatch(handler), name)

    def each_accepted_batch(
        self, decoded: DataFrame, handler: Callable[[DataFrame, int], object], raw: str
    ) -> None:
        """Like ``each_batch``, but route rejected rows to the dead-letter table ``rejected``.

        ``raw`` names the original payload column, which is retained only for rejected rows.
        """
        dead_letter_table = AppendTable(self.folder / "rejected")

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                accepted, rejected = split_rejected(batch)
                handler(accepted.drop(raw), batch_id)
                dead_letter_table.append(rejected, batch_id)

        self.each_batch(
            extend(decoded, **{raw: f"if({REJECTED}, {raw}, NULL)"}), route_batch
        )

    def maintain(
        self, stream: DataFrame, name: str, merge: MergeFunction
    ) -> KeyedTable:
        """Upsert each batch into the table ``name`` using ``merge``."""
        table = KeyedTable(self.folder / name, merge)
        self.each_batch(stream, table.upsert, name)
        return table

    def catch_up(self) -> None:
        """Wait for started queries to process the available input before downstream stages run.

        No-op if the workspace has a trigger interval.
        """
        if self.workspace.every is None:
            self._wait()

    def _wait(self) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        active_queries = self._queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
