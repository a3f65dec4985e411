"""Stream-table joins against a changelog.

Events and changes are processed in a single query, so each event sees every change available at
the start of its batch. Do not throttle the changelog stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from millrace.functions.sql import literal
from millrace.operators.changelog import LOG_ORDER, get_latest_rows
from millrace.operators.joins import enrich, enrich_as_of, prepare_lookup_table
from millrace.operators.ordered import previous_value
from millrace.operators.projection import extend, union_all
from millrace.operators.sizing import can_broadcast
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.storage import Location, cached
from millrace.streaming.job import Job
from millrace.streaming.running import store_late_rows

BatchCallback = Callable[[DataFrame, int], object]


def foreach_batch_pair(
    job: Job,
    events: DataFrame,
    changes: DataFrame,
    handler: Callable[[DataFrame, DataFrame, int], object],
) -> None:
    """Call ``handler`` for each batch with the new events, the new changes and the batch ID."""

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_events = batch.filter("_is_event").selectExpr(*events.columns)
            handler(
                new_events,
                batch.filter("NOT _is_event").selectExpr(*changes.columns),
                batch_id,
            )

    combined = extend(events, _is_event="true").unionByName(
        extend(changes, _is_event="false"), allowMissingColumns=True
    )
    job.each_batch(combined, split_batch, "join")


def _filter_by_event_keys(
    events: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    return table.join(events.select(*on).distinct(), list(on), "left_semi")


def join_current(
    job: Job,
    events: DataFrame,
    changelog: DataFrame,
    on: Sequence[str],
    value: str,
    emit: BatchCallback,
) -> None:
    """Enrich events with the latest available ``value`` per join key and ``emit`` each batch."""
    table = KeyedTable(job.folder / "lookup", lambda df: get_latest_rows(df, on))

    def join_batch(new_events: DataFrame, changes: DataFrame, batch_id: int) -> None:
        table.upsert(changes, batch_id)
        snapshot = table.before(batch_id + 1)
        if not can_broadcast(snapshot):
            snapshot = table.before(
                batch_id + 1, lambda df: _filter_by_event_keys(new_events, df, on)
            )
        emit(
            enrich(new_events, prepare_lookup_table(snapshot.select(*on, value)), on),
            batch_id,
        )

    foreach_batch_pair(
        job, events, changelog.select(*on, value, *LOG_ORDER), join_batch
    )


class VersionHistory:
    """A table's row history, stored so a batch reads only the versions valid in its time range.

    Versions are ordered by ``record_ts``, with the ``order_by`` columns as tiebreakers. One table
    holds the latest version of each key. Another holds superseded versions, partitioned by the
    date they were replaced.
    """

    def __init__(
        self,
        folder: Location,
        on: Sequence[str],
        value: str,
        order_by: Sequence[str] = LOG_ORDER,
    ):
        self._on = on
        self._value = value
        self._order = order_by
        self._arrived = AppendTable(folder / "arrived")
        self._newest = KeyedTable(
            folder / "newest",
            lambda df: get_latest_rows(df, on, ["record_ts", *order_by]),
        )
        self._replaced = KeyedTable(folder / "replaced", lambda df: df, ["replaced_on"])

    def enrich(self, events: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's changes and enrich each event with the value as of its ``record_ts``."""
        versions = self._arrived.append(changes, batch_id)
        if batch_id > 0:
            self._file(batch_id - 1)
            versions = union_all(versions, self._valid_for(events, batch_id))
        return enrich_as_of(
            events,
            versions,
            self._on,
            event_time="record_ts",
            version_time="record_ts",
            version_order=self._order,
            value=self._value,
        )

    def _file(self, batch_id: int) -> None:
        if self._newest.has(batch_id):
            return
        versions = changes = self._arrived.batch(batch_id)
        previous = self._newest.before(
            batch_id, lambda df: _filter_by_event_keys(changes, df, self._on)
        )
        if previous is not None:
            versions = union_all(changes, previous)
        descending_order = [
            f"~{expr}" for expr in ("unix_micros(record_ts)", *self._order)
        ]
        intervals = previous_value(
            versions, self._on, descending_order, replaced_at="record_ts"
        )
        replaced = extend(
            intervals.filter("replaced_at IS NOT NULL"), replaced_on="date(replaced_at)"
        )
        self._replaced.upsert(replaced.hint("rebalance", "replaced_on"), batch_id)
        self._newest.upsert(changes, batch_id)

    def _valid_for(self, events: DataFrame, batch_id: int) -> DataFrame:
        time_range = events.selectExpr(
            "unix_micros(min(record_ts))", "unix_micros(max(record_ts))"
        )
        min_ts, max_ts = (
            f"timestamp_micros({literal(micros)})" for micros in time_range.first()
        )
        replaced = self._replaced.before(batch_id).filter(
            f"replaced_on >= date({min_ts}) AND replaced_at > {min_ts} AND record_ts <= {max_ts}"
        )
        return union_all(
            self._newest.before(
                batch_id, lambda df: _filter_by_event_keys(events, df, self._on)
            ),
            _filter_by_event_keys(
                events, replaced.drop("replaced_at", "replaced_on"), self._on
            ),
        )


def join_changelog(
    job: Job,
    events: DataFrame,
    changelog: DataFrame,
    on: Sequence[str],
    value: str,
    emit: BatchCallback,
    lag: timedelta = timedelta(0),
) -> None:
    """Join events to the changelog's ``value`` as of their ``record_ts`` and ``emit`` each batch.

    To tolerate a lagging changelog, events are buffered until the watermark (the maximum event
    time minus ``lag``) reaches them. Changes that arrive at or behind the watermark apply only to
    events not yet emitted, and are also recorded in the ``late`` table.
    """
    history = VersionHistory(job.folder / "versions", on, value)
    event_buffer = AppendTable(job.folder / "waiting")
    watermark_folder = job.folder / "emitted_until"
    watermark_expr = f"unix_micros(max(record_ts)) - {lag // timedelta(microseconds=1)}"

    def join_batch(batch_events: DataFrame, changes: DataFrame, batch_id: int) -> None:
        prev_watermark = (
            (watermark_folder / str(batch_id - 1)).read_text() if batch_id else "NULL"
        )
        if batch_id:
            late_changes = changes.filter(f"unix_micros(record_ts) <= {prev_watermark}")
            store_late_rows(job.folder / "late", late_changes, batch_id)
        if event_buffer.has(batch_id - 1):
            batch_events = union_all(batch_events, event_buffer.batch(batch_id - 1))
        watermark = literal(
            batch_events.selectExpr(
                f"greatest({watermark_expr}, {prev_watermark})"
            ).first()[0]
        )
        if not (watermark_folder / str(batch_id)).exists():
            (watermark_folder / str(batch_id)).write_text(watermark)
        if lag:
            after_watermark = f"unix_micros(record_ts) > {watermark}"
            event_buffer.append(batch_events.filter(after_watermark), batch_id)
            batch_events = batch_events.filter(f"({after_watermark}) IS NOT TRUE")
        emit(history.enrich(batch_events, changes, batch_id), batch_id)

    foreach_batch_pair(job, events, changelog, join_batch)
