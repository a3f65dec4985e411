"""Archive streams to directories partitioned by time or by topic partition."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millrace.functions.text import decode_utf8
from millrace.functions.times import format_time, millis
from millrace.operators.projection import extend, project
from millrace.sinks.topics import NO_TOPIC
from millrace.storage import Location

# Maps each partition column to its 1-based start position and length in a yyyyMMddHH string.
HOUR_PARTITION_COLUMNS = {
    "year": (1, 4),
    "month": (5, 2),
    "day": (7, 2),
    "hour": (9, 2),
}

_ARCHIVE_UPPER_BOUND_MS = millis(datetime(3000, 1, 1))

# Archiving cost scales with file count rather than data size, so use smaller tasks than usual.
ARCHIVE_AQE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def partition_by_hour(
    df: DataFrame, topic: str, epoch_ms: str, time_zone: str
) -> DataFrame:
    """Add ``topic`` and the local-time ``HOUR_PARTITION_COLUMNS``, and rebalance by hour.

    Rebalancing prevents every task from writing a small file to every partition; skewed hours are
    split by size. Rows whose timestamp is null or outside the years 1970 to 2999 are rejected.
    """
    in_range = f"{epoch_ms} >= 0 AND {epoch_ms} < {_ARCHIVE_UPPER_BOUND_MS}"
    hour_key = f"if({in_range}, {format_time(epoch_ms, 'yyyyMMddHH', time_zone)}, NULL)"
    partition_exprs = {
        column: f"coalesce(substring(_stamp, {start}, {length}), 'none')"
        for column, (start, length) in HOUR_PARTITION_COLUMNS.items()
    }
    rebalanced_df = extend(df, _stamp=hour_key).hint("rebalance", "_stamp")
    routed_df = extend(
        rebalanced_df,
        topic=f"if(_stamp IS NULL, {NO_TOPIC}, {topic})",
        **partition_exprs,
    )
    return routed_df.drop("_stamp")


def hour_partition_path() -> str:
    """Return SQL for a row's partition path, e.g. ``year=2024/month=10/day=05/hour=07``."""
    path_format = "/".join(f"{column}=%s" for column in HOUR_PARTITION_COLUMNS)
    return f"format_string('{path_format}', {', '.join(HOUR_PARTITION_COLUMNS)})"


class PartitionArchive:
    """A JSON Lines archive in ``topics/<topic>/partition=<n>``, with one subdirectory per batch.

    Batch writes are atomic and idempotent per partition.
    """

    def __init__(self, folder: Location, topic: str, records_per_file: int):
        self.folder = folder / "topics" / topic
        self._records_per_file = records_per_file

    def write(self, records_df: DataFrame, batch_id: int) -> None:
        """Archive the topic's records in offset order. Large partitions are split across tasks."""
        sort_keys = ("partition", "log_offset")
        lines_df = project(
            records_df,
            "log_offset",
            value=decode_utf8("msg_value"),
            partition="partition_no",
        )
        writer = (
            lines_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .write
        )
        options = {
            "maxRecordsPerFile": self._records_per_file,
            "ignoreNullFields": False,
        }
        staging_dir = self.folder.draft()
        writer.partitionBy("partition").options(**options).json(staging_dir.path)
        for name in staging_dir.names():
            target = self.folder / name / f"batch={batch_id:08d}"
            if name.startswith("partition=") and not target.exists():
                (self.folder / name).make_folder()
                (staging_dir / name).publish_as(target)
        staging_dir.delete()

    def read(self) -> DataFrame:
        """Return ``log_offset``, ``value`` and ``partition_no`` for all archived records."""
        schema = "log_offset bigint, value string, partition int"
        lines_df = self.folder.spark.read.json(self.folder.path, schema)
        return lines_df.withColumnRenamed("partition", "partition_no").drop("batch")
