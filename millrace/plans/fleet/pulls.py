"""Pull queries on materialized window counts while the streaming job updates them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import case_when, literal
from millrace.functions.times import millis
from millrace.operators.changelog import lookup
from millrace.operators.projection import extend, summarize, union_all
from millrace.operators.windows import merge_counts, assign_windows, window_counts
from millrace.plans.fleet.counts import COUNT_KEY, HOUR
from millrace.plans.fleet.model import unsafe_events
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.sources.tables import Tables
from millrace.storage import Location, cached
from millrace.streaming.job import Job, Workspace

_HALF_HOUR = timedelta(minutes=30)
_SLIDE_DURATIONS = {"tumbling": HOUR, "hopping": _HALF_HOUR}
_PULL_QUERY_TIMES = (datetime(2024, 10, 27, 1, 20), datetime(2024, 10, 30, 12, 45))


class WindowTables:
    """Unsafe event counts in one-hour tumbling and hopping windows, queryable from any process."""

    def __init__(self, folder: Location):
        self._tables = {
            name: KeyedTable(folder / name, lambda rows: merge_counts(rows, COUNT_KEY))
            for name in _SLIDE_DURATIONS
        }

    def add(self, half_hour_counts: DataFrame, batch_id: int) -> None:
        """Merge counts per half hour and event type into both tables."""
        slot_counts = half_hour_counts.withColumnRenamed("win_start", "slot")
        for name, table in self._tables.items():
            windowed = assign_windows(slot_counts, "slot", HOUR, _SLIDE_DURATIONS[name])
            table.upsert_merged(
                summarize(windowed, *COUNT_KEY, nof="sum(nof)"), batch_id
            )

    def pull(
        self,
        event_type: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return the stored counts for windows that start in ``[since, until)``."""
        counts = union_all(
            *(
                table.read().selectExpr(f"'{name}' AS window_table", "*")
                for name, table in self._tables.items()
            )
        )
        if since is not None:
            counts = counts.filter(f"win_start >= {millis(since)}")
        if until is not None:
            counts = counts.filter(f"win_start < {millis(until)}")
        return counts if event_type is None else lookup(counts, event_type=event_type)


def window_tables_pull(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    pull_times: Sequence[datetime] = _PULL_QUERY_TIMES,
    event_type: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Maintain both window tables and query them as the stream reaches each of ``pull_times``.

    Each result is stored as a snapshot of exactly the records that arrived before its pull time,
    including open windows. One extra query at the end returns the final table state, as does any
    query whose time the stream has not reached.
    """
    sorted_times = sorted(pull_times)
    pull_cases = (
        (f"record_ts < {literal(time)}", str(n)) for n, time in enumerate(sorted_times)
    )
    pull_ids = range(len(sorted_times) + 1)
    with Job(spark, data, workspace, "window_tables_pull", ordered=True) as job:
        tables = WindowTables(job.folder)
        snapshots = AppendTable(job.folder / "answers")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            counts = window_counts(
                batch, "unix_millis(record_ts)", ["event_type", "pull"], _HALF_HOUR
            )
            with cached(counts):
                max_pull_id = counts.selectExpr("coalesce(max(pull), 0)").first()[0]
                for pull_id in pull_ids:
                    tables.add(
                        counts.filter(f"pull = {pull_id}"),
                        batch_id * len(pull_ids) + pull_id,
                    )
                    if pull_id < max_pull_id:
                        snapshots.append(tables.pull(event_type, since, until), pull_id)

        events = unsafe_events(job.stream("vehicle_tracking")).select(
            "record_ts", "event_type"
        )
        job.each_batch(
            extend(events, pull=case_when(pull_cases, str(len(sorted_times)))),
            process_batch,
        )
    results = (
        (
            snapshots.batch(n)
            if snapshots.has(n)
            else tables.pull(event_type, since, until)
        )
        for n in pull_ids
    )
    return union_all(
        *(
            result.selectExpr(f"{n} AS pull_no", "*")
            for n, result in enumerate(results, 1)
        )
    )
