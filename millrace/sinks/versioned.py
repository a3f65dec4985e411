"""A keyed table that ingests numbered loads and supports time travel by load number.

Each load's rows are stored in a ``load_no=<n>`` partition, so a merge never rewrites the table.
A version consists of the latest row per key up to that load. A load that arrives in several
batches has one subdirectory per batch, and the latest one contains the full load.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions.sql import case_when, is_in, literal
from millrace.operators.changelog import get_latest_rows
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.operators.projection import extend, project, summarize, union_all
from millrace.storage import StagedOutput, Location

_SUMMARY_SCHEMA = """load_no int, committed_at timestamp, n_source_rows bigint, n_rejected_rows bigint,
    n_accepted bigint, n_inserted bigint"""


class VersionedTable:
    """A single-writer versioned table. ``schema`` is the row DDL and ``key`` is the key column."""

    def __init__(self, folder: Location, schema: str, key: str):
        self.folder = folder
        self._key = key
        self._fields = [
            name for name in StructType.fromDDL(schema).names if name != key
        ]
        self._stored_schema = f"""{schema}, loaded_at timestamp, n_copies bigint, reason string,
            superseded_in int, load_no int"""
        self._written_here: list[StagedOutput] = []

    def versions(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return [
            load_no
            for load_no in _list_numeric_suffixes(self.folder, "load_no")
            if self._batches_of(load_no)
        ]

    def merge(self, loads_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of new rows idempotently. Rows must have ``load_no`` and ``loaded_at``.

        Identical rows within a load are deduplicated. Rows with a null key are rejected, as are
        all rows of a key with conflicting values within a load. A load that receives more rows is
        revalidated in full, unless ``expire`` has closed it, in which case the new rows are
        rejected. All loads are validated in one pass and then committed one at a time, in order,
        so an interrupted merge leaves only complete versions.
        """
        source_df = extend(loads_df, n_copies="1L")
        if versions := self.versions():
            affected_loads = (
                loads_df.filter(is_in("load_no", versions))
                .select("load_no")
                .distinct()
                .collect()
            )
            validated_df = self._screen_again(
                source_df, [load_no for (load_no,) in affected_loads]
            )
        else:
            validated_df = self._screen(source_df)
        staging_dir = self.folder.draft()
        classified_df = extend(
            validated_df, kind="if(reason IS NULL, 'accepted', 'rejected')"
        )
        classified_df.write.partitionBy("load_no", "kind").parquet(staging_dir.path)
        for load_no in _list_numeric_suffixes(staging_dir, "load_no"):
            name = f"load_no={load_no}"
            if not (target := self.folder / name / f"batch={batch_id}").exists():
                (self.folder / name).make_folder()
                self._written_here.append(
                    (staging_dir / name).publish_as(target) / "kind=accepted"
                )
        staging_dir.delete()

    def read(self, version: int | None = None) -> DataFrame:
        """Return the rows as of ``version`` (default: latest), each with its last ``load_no``."""
        accepted_df = self._accepted()
        if version is not None:
            oldest_version = self._last_closed()
            if oldest_version is not None and version < oldest_version:
                raise ValueError(f"versions before {oldest_version} have expired")
            accepted_df = accepted_df.filter(f"load_no <= {int(version)}")
        versioned_df = accepted_df.select(self._key, *self._fields, "load_no")
        return get_latest_rows(versioned_df, [self._key], ["load_no"])

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their ``load_no``, ``reason`` and ``n_copies``."""
        return self._scan("rejected", self.versions()).drop("superseded_in")

    def row_versions(self) -> DataFrame:
        """Return every row version with ``superseded_in``, the load that replaced it, if any."""
        # A key has at most one row per load, so window partition size is bounded by the load count.
        next_load = f"lead(load_no) OVER (PARTITION BY {self._key} ORDER BY load_no)"
        return extend(
            self._accepted(), superseded_in=f"coalesce(superseded_in, {next_load})"
        )

    def history(self) -> DataFrame:
        """Return the commit history, with one row of merge metrics per version."""
        # These unpartitioned windows process only one row per load, regardless of table size.
        load_window = "OVER (ORDER BY load_no)"
        return project(
            self._summaries(),
            table_version="load_no",
            recency="row_number() OVER (ORDER BY load_no DESC)",
            committed_at="committed_at",
            operation=f"if(row_number() {load_window} = 1, 'WRITE', 'MERGE')",
            n_source_rows="n_source_rows",
            n_rejected_rows="n_rejected_rows",
            n_inserted="n_inserted",
            n_updated="n_accepted - n_inserted",
            n_table_rows=f"sum(n_inserted) {load_window}",
        )

    def expire(self, retention: timedelta) -> None:
        """Remove rows superseded by a load more than ``retention`` older than the latest load.

        All loads up to the last such load are closed, and their remaining rows are compacted into
        a new base directory. Superseded directories written by this instance are deleted;
        ``superseded_folders`` lists the rest.
        """
        staging_dir = self.folder.draft()
        self._summaries().write.parquet((staging_dir / "summaries").path)
        summaries_df = self._read(staging_dir / "summaries", _SUMMARY_SCHEMA)
        commit_times = dict(
            summaries_df.selectExpr("load_no", "unix_micros(committed_at)").collect()
        )
        cutoff = max(commit_times.values(), default=0) - retention // timedelta(
            microseconds=1
        )
        expired_loads = [
            load_no for load_no, micros in commit_times.items() if micros < cutoff
        ]
        if (
            last_expired := max(expired_loads, default=None)
        ) not in self._open_versions():
            staging_dir.delete()
            return
        is_retained = f"load_no <= {last_expired} AND {is_in('superseded_in', expired_loads)} IS NOT TRUE"
        # Open loads can still change, so persist superseded_in only if it refers to a closed load.
        final_superseded_in = (
            f"if(superseded_in <= {last_expired}, superseded_in, NULL)"
        )
        retained_df = extend(
            self.row_versions().filter(is_retained), superseded_in=final_superseded_in
        )
        retained_df.write.parquet((staging_dir / "rows").path)
        self._written_here.append(
            staging_dir.publish_as(self.folder / f"base={last_expired}")
        )
        superseded_paths = self.superseded_folders()
        for folder in self._written_here:
            if folder.path in superseded_paths:
                folder.delete()

    def superseded_folders(self) -> list[str]:
        """List the directories whose rows have expired or been rewritten to a newer directory."""
        folders = [
            self.folder / f"base={base}"
            for base in _list_numeric_suffixes(self.folder, "base")[:-1]
        ]
        open_versions = self._open_versions()
        for load_no in self.versions():
            batch_dirs = self._batches_of(load_no)
            superseded_dirs = (
                batch_dirs[:-1] if load_no in open_versions else batch_dirs
            )
            folders += [batch_dir / "kind=accepted" for batch_dir in superseded_dirs]
        return [folder.path for folder in folders if folder.exists()]

    def _screen(self, loads_df: DataFrame) -> DataFrame:
        keys = ["load_no", self._key]
        deduplicated_df = summarize(
            loads_df,
            *keys,
            *self._fields,
            n_copies="sum(n_copies)",
            loaded_at="max(loaded_at)",
        )
        conflicts_df = summarize(deduplicated_df, *keys, n_contents="count(*)").filter(
            "n_contents > 1"
        )
        rejection_rules = [
            (f"{self._key} IS NULL", "'null_key'"),
            ("n_contents > 1", "'conflicting_rows'"),
        ]
        validated_df = extend(
            enrich(deduplicated_df, prepare_lookup_table(conflicts_df), keys),
            reason=case_when(rejection_rules),
        )
        return validated_df.drop("n_contents")

    def _screen_again(
        self, source_df: DataFrame, affected_loads: Sequence[int]
    ) -> DataFrame:
        last_closed = self._last_closed()
        is_closed = "false" if last_closed is None else f"load_no <= {last_closed}"
        accepted_df = self._scan(
            "accepted", set(affected_loads) & set(self._open_versions())
        )
        stored_df = union_all(accepted_df, self._scan("rejected", affected_loads)).drop(
            "superseded_in"
        )
        combined_df = union_all(stored_df, extend(source_df, reason="'load_closed'"))
        return union_all(
            self._screen(combined_df.filter(f"NOT {is_closed}")),
            combined_df.filter(is_closed),
        )

    def _summaries(self) -> DataFrame:
        open_versions = self._open_versions()
        first_loads_df = summarize(self._accepted(), self._key, load_no="min(load_no)")
        columns = ("load_no", "loaded_at", "n_copies")
        outcomes_df = union_all(
            *(
                project(self._scan(kind, open_versions), *columns, kind=literal(kind))
                for kind in ("accepted", "rejected")
            ),
            project(
                first_loads_df,
                "load_no",
                loaded_at="NULL",
                n_copies="0",
                kind="'inserted'",
            ),
        )
        summaries_df = summarize(
            outcomes_df.filter(is_in("load_no", open_versions)),
            "load_no",
            committed_at="max(loaded_at)",
            n_source_rows="sum(n_copies)",
            n_rejected_rows="sum(if(kind = 'rejected', n_copies, 0))",
            n_accepted="count_if(kind = 'accepted')",
            n_inserted="count_if(kind = 'inserted')",
        )
        return self._with_base(summaries_df, "summaries", _SUMMARY_SCHEMA)

    def _accepted(self) -> DataFrame:
        open_loads_df = self._scan("accepted", self._open_versions())
        return self._with_base(open_loads_df, "rows", self._stored_schema)

    def _with_base(
        self, open_loads_df: DataFrame, subdir: str, schema: str
    ) -> DataFrame:
        if (last_closed := self._last_closed()) is None:
            return open_loads_df
        base_df = self._read(self.folder / f"base={last_closed}" / subdir, schema)
        return open_loads_df.unionByName(base_df.filter(f"load_no <= {last_closed}"))

    def _scan(self, kind: str, versions: Iterable[int]) -> DataFrame:
        folders = (
            self._batches_of(load_no)[-1] / f"kind={kind}" for load_no in versions
        )
        reader = self.folder.spark.read.schema(self._stored_schema)
        paths = [folder.path for folder in folders if folder.exists()]
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .drop("batch", "kind")
        )

    def _read(self, folder: Location, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(folder.path)

    def _batches_of(self, load_no: int) -> list[Location]:
        load_dir = self.folder / f"load_no={load_no}"
        return [
            load_dir / f"batch={batch_id}"
            for batch_id in _list_numeric_suffixes(load_dir, "batch")
        ]

    def _last_closed(self) -> int | None:
        return max(_list_numeric_suffixes(self.folder, "base"), default=None)

    def _open_versions(self) -> list[int]:
        """Return the versions not yet compacted into a base directory."""
        last_closed = self._last_closed()
        return [
            load_no
            for load_no in self.versions()
            if last_closed is None or load_no > last_closed
        ]


def _list_numeric_suffixes(folder: Location, prefix: str) -> list[int]:
    matches = (re.fullmatch(rf"{prefix}=(-?\d+)", name) for name in folder.names())
    return sorted(int(match[1]) for match in matches if match)
