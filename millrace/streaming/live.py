"""Helpers for inspecting the output of running streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.storage import create_scratch_folder
from millrace.streaming.job import Job


def start_memory_query(
    stream_df: DataFrame, view_name: str, output_mode: str = "append"
) -> StreamingQuery:
    """Expose a stream's output as the temp view ``view_name`` until the returned query stops.

    The view contains all rows emitted so far, or only the latest batch in ``complete`` mode. Rows
    are stored in the shared scratch folder, so output size is not limited by application memory.
    """
    folder = create_scratch_folder(stream_df.sparkSession, "view")
    table = AppendTable(folder / "rows")
    table.declare(stream_df.schema)
    table.read().createOrReplaceTempView(view_name)

    def update_view(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = table.append(batch_df, batch_id)
        (
            latest_df if output_mode == "complete" else table.read()
        ).createOrReplaceTempView(view_name)

    writer = (
        stream_df.writeStream.foreachBatch(update_view)
        .queryName(view_name)
        .outputMode(output_mode)
    )
    return writer.option("checkpointLocation", (folder / "checkpoint").path).start()


def preview(
    job: Job, stream_df: DataFrame, order_by: Sequence[str], limit: int, view_name: str
) -> DataFrame:
    """Expose a stream's first ``limit`` rows as the temp view ``view_name``, then stop the query."""
    table = KeyedTable(
        job.folder / "preview", lambda df: df.orderBy(*order_by).limit(limit)
    )
    limit_reached_batch_ids: list[int] = []

    def update_view(batch_df: DataFrame, batch_id: int) -> None:
        if limit_reached_batch_ids:
            return
        table.upsert(batch_df, batch_id)
        preview_df = table.read()
        preview_df.createOrReplaceTempView(view_name)
        if preview_df.count() >= limit:
            limit_reached_batch_ids.append(batch_id)

    query = job.each_batch(stream_df, update_view, "preview")
    while query is not None and not query.awaitTermination(0.1):
        # stop() interrupts the query, so wait for the batch that reached the limit to commit.
        if (
            limit_reached_batch_ids
            and (progress := query.lastProgress)
            and progress.batchId >= limit_reached_batch_ids[0]
        ):
            query.stop()
    table.read().createOrReplaceTempView(view_name)
    return job.spark.table(view_name)
