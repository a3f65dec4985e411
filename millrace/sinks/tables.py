"""Parquet tables written incrementally in numbered batches.

Each batch is written to a staging directory and committed atomically by renaming it. Batches
that are already committed are skipped. Like Spark's own checkpoints, this requires a file system
with atomic directory renames. Each table supports a single writer.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions.sql import is_in
from millrace.operators.changelog import get_latest_rows
from millrace.operators.projection import extend, project
from millrace.sources.files import register_external_table
from millrace.sources.tables import create_file_stream_reader
from millrace.storage import StagedOutput, Location

MergeFunction = Callable[[DataFrame], DataFrame]

# A batch with at least this many distinct days skips partition pruning and scans all stored keys.
_MAX_LISTED_DAYS = 1000


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs, ``first`` to ``last``, stored in one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches={self.first:08d}_{self.last:08d}"


class _BatchTable:
    def __init__(self, folder: Location, partition_by: Sequence[str] = ()):
        self.folder = folder
        self._partition_by = list(partition_by)
        self._schema_file = folder / "_schema.json"

    def declare(self, schema: StructType) -> None:
        """Persist the schema so an empty table is readable. Otherwise the first batch sets it."""
        if not self._schema_file.exists():
            self._schema_file.write_text(schema.json())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(part.last == batch_id for part in self._parts)

    def before(
        self, batch_id: int, key_filter: MergeFunction = lambda df: df
    ) -> DataFrame | None:
        """Return the table snapshot before ``batch_id``, or ``None`` if no earlier batch exists.

        ``key_filter`` is applied before merging, so filtered-out keys are never shuffled.
        """
        parts = _minimal_covering_ranges(
            [part for part in self._parts if part.last < batch_id]
        )
        return (
            self._combine(key_filter(self._scan(parts)), len(parts)) if parts else None
        )

    def read(self) -> DataFrame:
        """Return the current table snapshot. Later batches do not affect the result."""
        parts = _minimal_covering_ranges(self._list_parts())
        if not parts and not self._schema_file.exists():
            raise FileNotFoundError(f"no batch has been stored in {self.folder}")
        return self._combine(self._scan(parts), len(parts))

    @cached_property
    def _parts(self) -> list[_BatchRange]:
        return self._list_parts()

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._schema_file.read_text()))

    def _list_parts(self) -> list[_BatchRange]:
        matches = (
            re.fullmatch(r"batches=(\d+)_(\d+)", name) for name in self.folder.names()
        )
        return [_BatchRange(int(match[1]), int(match[2])) for match in matches if match]

    def _combine(self, df: DataFrame, n_parts: int) -> DataFrame:
        return df

    def _scan(self, parts: Sequence[_BatchRange]) -> DataFrame:
        paths = [(self.folder / part.name).path for part in parts]
        reader = self.folder.spark.read.schema(self._schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).to(self._schema.toNullable())

    def _write(self, df: DataFrame, part: _BatchRange) -> StagedOutput:
        staging_dir = self.folder.draft()
        df.write.parquet(staging_dir.path, partitionBy=self._partition_by or None)
        self.declare(df.schema)
        committed_dir = staging_dir.publish_as(self.folder / part.name)
        self._parts.append(part)
        return committed_dir


def _minimal_covering_ranges(parts: Sequence[_BatchRange]) -> list[_BatchRange]:
    """Return the fewest ranges that cover every batch exactly once."""
    selected: list[_BatchRange] = []
    for part in sorted(parts, key=lambda part: -part.last):
        if not selected or part.last < selected[-1].first:
            selected.append(part)
    return selected


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        if not self.has(batch_id):
            self._write(df, _BatchRange(batch_id, batch_id))
        return self.batch(batch_id)

    def batch(self, *batch_ids: int) -> DataFrame:
        """Return the rows of one or more committed batches."""
        return self._scan([_BatchRange(batch_id, batch_id) for batch_id in batch_ids])

    def follow(self) -> DataFrame:
        """Stream committed batches. Requires an unpartitioned table with a declared schema."""
        reader = create_file_stream_reader(self.folder.spark).option(
            "recursiveFileLookup", True
        )
        return reader.schema(self._schema).parquet(self.folder.path)

    def next_batch_id(self) -> int:
        """Return the next batch ID, for jobs that don't get one from a streaming query."""
        return max((part.last + 1 for part in self._parts), default=0)

    def register(self, name: str) -> None:
        """Register the table in the catalog, or add new batch partitions if it already exists."""
        schema = f"{self._schema.toNullable().toDDL()}, batches string"
        partition_columns = ["batches", *self._partition_by]
        spark, path = self.folder.spark, self.folder.path
        register_external_table(
            spark, name, path, schema, partition_by=partition_columns
        )


class KeyedTable(_BatchTable):
    """A merge-on-read table that supports upserts by key.

    ``merge`` reduces rows to one per key and must give the same result on partially merged
    input, e.g. by taking the latest row or summing counts. An upsert writes only the keys in its
    batch, and batches are merged on read. Every 8th batch is compacted with the previous 7, every
    64th with the previous 63, and so on, so both the directories scanned per read and the
    rewrites per row grow logarithmically with the number of batches.
    ``layout`` arranges rows for writing, for example by sorting them.

    A run deletes the directories it wrote once they have been superseded for ``READER_GRACE``,
    so reads of a running job's table should finish within that grace period.
    """

    FAN_IN = 8
    READER_GRACE = timedelta(hours=1)

    def __init__(
        self,
        folder: Location,
        merge: MergeFunction,
        partition_by: Sequence[str] = (),
        layout: MergeFunction = lambda df: df,
    ):
        super().__init__(folder, partition_by)
        self._merge = merge
        self._layout = layout
        self._written_here: dict[str, StagedOutput] = {}
        self._superseded_at: dict[str, float] = {}

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table idempotently."""
        self.upsert_merged(self._merge(df), batch_id)

    def upsert_merged(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that already has one row per key, skipping the shuffle in ``upsert``."""
        if self.has(batch_id):
            return
        span = 1
        while (batch_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        first_id = batch_id + 1 - span
        parts_to_compact = _minimal_covering_ranges(
            [part for part in self._parts if part.first >= first_id]
        )
        if parts_to_compact:
            df = self._merge(df.unionByName(self._scan(parts_to_compact)))
        committed_dir = self._write(self._layout(df), _BatchRange(first_id, batch_id))
        self._written_here[committed_dir.path] = committed_dir
        if parts_to_compact:
            self.purge(self.READER_GRACE)

    def superseded_folders(self) -> list[str]:
        """List the directories no longer needed for reads or for a retry of the last batch."""
        parts = self._list_parts()
        older_parts = sorted(parts, key=lambda part: part.last)[:-1]
        unused_parts = (
            set(parts)
            - set(_minimal_covering_ranges(parts))
            - set(_minimal_covering_ranges(older_parts))
        )
        return sorted((self.folder / part.name).path for part in unused_parts)

    def purge(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete superseded directories written by this instance once ``grace_period`` elapses."""
        now = time.monotonic()
        for path in self._written_here.keys() & self.superseded_folders():
            if (
                now - self._superseded_at.setdefault(path, now)
                >= grace_period.total_seconds()
            ):
                self._written_here.pop(path).delete()
                del self._superseded_at[path]

    def _combine(self, df: DataFrame, n_parts: int) -> DataFrame:
        return self._merge(df) if n_parts > 1 else df


class DeduplicatedTable(AppendTable):
    """An append-only table that deduplicates each batch by key against earlier batches.

    ``dated_by`` is an optional timestamp expression that must be the same for all rows of a key.
    Stored keys are partitioned by its date, so a batch scans only the days it contains.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        dated_by: str = "NULL",
    ):
        super().__init__(folder, partition_by)
        self._keys = list(keys)
        self._day = f"coalesce(unix_date(date({dated_by})), 0)"
        self._stored_keys = KeyedTable(
            folder / "_keys",
            lambda df: df,
            ["day"],
            lambda df: df.hint("rebalance", "day"),
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        previous_id = max(
            (part.last for part in self._parts if part.last < batch_id), default=None
        )
        if previous_id is not None:
            previous_keys_df = project(
                self.batch(previous_id), *self._keys, day=self._day
            )
            self._stored_keys.upsert(previous_keys_df, previous_id)
            stored_keys_df = self._stored_keys.before(batch_id)
            days = [
                day
                for (day,) in df.selectExpr(self._day).distinct().take(_MAX_LISTED_DAYS)
            ]
            if len(days) < _MAX_LISTED_DAYS:
                stored_keys_df = stored_keys_df.filter(is_in("day", days))
            # The batch is usually much smaller, so semi-join first to avoid shuffling stored keys.
            df = df.join(
                stored_keys_df.join(df, self._keys, "left_semi"),
                self._keys,
                "left_anti",
            )
        return super().append(df, batch_id)


class UpdatedTable(KeyedTable):
    """A keyed table that keeps the row from the latest batch for each key."""

    def __init__(self, folder: Location, keys: Sequence[str]):
        super().__init__(folder, lambda df: get_latest_rows(df, keys, ["batch_id"]))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows tagged with ``batch_id``. The input must have one row per key."""
        self.upsert_merged(extend(df, batch_id=f"{batch_id}L"), batch_id)
