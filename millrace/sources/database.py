"""JDBC sources for full table reads and incremental polling."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import epoch_micros
from millrace.sinks.tables import AppendTable
from millrace.storage import Location


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC.

    Set ``split_by`` to a numeric, date or timestamp column to read ``splits`` partitions in
    parallel. ``bounds`` only determine the partition stride: out-of-range rows and nulls are still
    read. ``properties`` holds additional Spark JDBC options, such as the user.
    """

    url: str
    table: str
    split_by: str | None = None
    bounds: tuple[object, object] | None = None
    splits: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        options = {
            "fetchsize": "10000",
            **self.properties,
            "url": self.url,
            "dbtable": self.table,
        }
        if self.split_by is None:
            return options
        if self.bounds is None:
            raise ValueError("a split read needs the bounds of its column")
        return options | {
            "partitionColumn": self.split_by,
            "lowerBound": str(self.bounds[0]),
            "upperBound": str(self.bounds[1]),
            "numPartitions": str(self.splits),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(**self.options()).load()


class Poller:
    """Copies a table's changed rows to topics, persisting a high-water mark between polls.

    A poll selects rows whose ``modified`` column is after the mark and at or before the poll's
    upper bound; both predicates are pushed down to the database. Deletes and changes timestamped
    before the mark are missed. ``overlap`` adds a lookback window for late commits, at the cost of
    some duplicates. ``to_records`` converts the changed rows to topic records and must preserve
    the ``modified`` column.
    """

    def __init__(
        self,
        folder: Location,
        modified: str,
        to_records: Callable[[DataFrame], DataFrame],
        initial_mark: datetime | None = None,
        overlap: timedelta = timedelta(0),
    ):
        self.topics = AppendTable(folder / "topics", partition_by=["topic"])
        self._marks = folder / "marks"
        self._modified = modified
        self._to_records = to_records
        self._initial_mark = (
            None if initial_mark is None else epoch_micros(initial_mark)
        )
        self._overlap = overlap // timedelta(microseconds=1)

    def mark(self, before: int | None = None) -> int | None:
        """Return the high-water mark (latest emitted change time) in epoch microseconds."""
        if before is not None and (mark_file := self._marks / str(before - 1)).exists():
            return int(mark_file.read_text())
        polls = [int(name) for name in self._marks.names() if name.isdigit()]
        earlier = [poll_no for poll_no in polls if before is None or poll_no < before]
        return (
            int((self._marks / str(max(earlier))).read_text())
            if earlier
            else self._initial_mark
        )

    def poll(self, table: DataFrame, poll_no: int, until: datetime) -> DataFrame:
        """Emit and return the changes up to ``until``. Idempotent for a given ``poll_no``."""
        changes = table.filter(
            f"{self._modified} <= timestamp_micros({epoch_micros(until)})"
        )
        if (mark := self.mark(before=poll_no)) is not None:
            changes = changes.filter(
                f"{self._modified} > timestamp_micros({mark - self._overlap})"
            )
        records = self._to_records(changes).selectExpr("*", f"{poll_no} AS poll_no")
        emitted = self.topics.append(records, poll_no)
        mark_file = self._marks / str(poll_no)
        if not mark_file.exists():
            max_modified = emitted.selectExpr(
                f"unix_micros(max({self._modified}))"
            ).first()[0]
            if candidate_marks := {max_modified, mark} - {None}:
                mark_file.write_text(str(max(candidate_marks)))
        return emitted
