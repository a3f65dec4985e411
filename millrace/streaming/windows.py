"""Windowed counts over streams, materialized as tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import millis
from millrace.operators.projection import extend, project, summarize
from millrace.operators.windows import WINDOW, merge_counts, assign_windows
from millrace.sinks.tables import KeyedTable, UpdatedTable
from millrace.storage import cached
from millrace.streaming.job import Job
from millrace.streaming.running import MAXIMUM, RunningValue

UpdateCallback = Callable[[DataFrame, int], object]


def materialize(
    job: Job,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    name: str,
    on_update: UpdateCallback | None = None,
) -> UpdatedTable:
    """Materialize a streaming aggregate as a table, upserting the keys that each batch changes.

    ``on_update`` receives the table after each batch for downstream aggregation. The rows that
    just changed are those with the current ``batch_id``.
    """
    table = UpdatedTable(job.folder / name, keys)
    table.declare(extend(aggregate_df, batch_id="0L").schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be executed so that Spark advances its state.
            updates_df.write.format("noop").mode("append").save()
        table.replace(updates_df, batch_id)
        if on_update is not None:
            on_update(table.before(batch_id + 1), batch_id)

    job.start(
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch), name
    )
    return table


def counts_with_watermark(
    events_df: DataFrame,
    event_time_col: str,
    keys: Sequence[str],
    window_size: timedelta,
    grace_period: timedelta,
) -> DataFrame:
    """Count events per window and key, with a watermark delay of ``grace_period`` to evict state.

    The watermark advances between batches, so which late events are dropped depends on batch
    boundaries. ``counts_with_grace`` does not have this dependency.
    """
    watermarked_df = events_df.withWatermark(
        event_time_col, f"{millis(grace_period)} milliseconds"
    )
    counts_df = watermarked_df.groupBy(
        F.window(event_time_col, f"{millis(window_size)} milliseconds"), *keys
    ).count()
    window_bounds = (
        "unix_millis(window.start) AS win_start",
        "unix_millis(window.end) AS win_end",
    )
    return project(counts_df, *window_bounds, *keys, nof="count")


def counts_with_grace(
    job: Job,
    events_df: DataFrame,
    event_time_ms: str,
    keys: Sequence[str],
    window_size: timedelta,
    grace_period: timedelta,
) -> KeyedTable:
    """Maintain counts of accepted (``nof``) and too-late (``n_too_late``) events per window and key.

    Stream time is tracked per log partition as the maximum event time up to each offset. An event
    is too late if stream time is at least ``grace_period`` past the end of its window. An event
    that arrives after higher offsets were counted is checked against the stream time reached by
    those offsets, and is also written to ``late``.
    """
    group_cols = [*WINDOW, *keys]
    table = KeyedTable(job.folder / "counts", lambda df: merge_counts(df, group_cols))
    stream_time = RunningValue(
        job.folder / "clocks",
        MAXIMUM,
        ["partition_no"],
        ["log_offset"],
        late=job.folder / "late",
    )
    is_too_late = (
        f"coalesce(_stream_ms >= try_add(win_end, {millis(grace_period)}), false)"
    )
    aggregations = {
        "nof": f"count_if(NOT {is_too_late})",
        "n_too_late": f"count_if({is_too_late})",
    }

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            with_stream_time_df = stream_time.advance(
                batch_df, batch_id, "_event_ms", "_stream_ms"
            )
            windowed_df = assign_windows(with_stream_time_df, "_event_ms", window_size)
            table.upsert_merged(
                summarize(windowed_df, *group_cols, **aggregations), batch_id
            )

    timestamped_df = project(
        events_df, "partition_no", "log_offset", *keys, _event_ms=event_time_ms
    )
    job.each_batch(
        timestamped_df.filter("_event_ms IS NOT NULL"), update_counts, "counts"
    )
    return table
