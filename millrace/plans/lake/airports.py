"""Jobs that read the airport table from a database and apply updates from landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import parse_as
from millrace.operators.changelog import get_latest_rows, merge
from millrace.operators.inference import (
    COLUMN_STATS_SCHEMA,
    describe_columns,
    infer_columns,
)
from millrace.operators.projection import project, summarize
from millrace.sinks.tables import AppendTable, DeduplicatedTable
from millrace.sources.database import JdbcTable
from millrace.sources.files import register_external_table, table_name
from millrace.sources.landing import parse_csv_records, select_csv_columns, select_files
from millrace.sources.tables import Tables, read_table
from millrace.storage import cached
from millrace.streaming.job import Job, Workspace

_DELIVERED_COLUMNS = ("iata", "airport", "city", "state", "country", "lat", "long")
_DELIVERY_ORDER = ("modified_at", "file_path", "row_no")


def airports_by_country(
    spark: SparkSession, data: Tables, *, source: JdbcTable | None = None
) -> DataFrame:
    """Count airports per country, reading from the JDBC table ``source`` if provided."""
    airports = (
        read_table(spark, data, "airports") if source is None else source.read(spark)
    )
    return summarize(airports, "country", n_airports="count(*)")


def airports_merge(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the landed airport files into the stored table, using the latest row per IATA code.

    The first run initializes the table from ``airports``. Each merge writes a new snapshot.
    """
    job = Job(spark, data, workspace, "airports_merge")
    snapshots = AppendTable(job.folder / "snapshots")
    snapshots.append(
        job.table("airports").selectExpr("*", "'inserted' AS merge_action"), 0
    )
    batch_id = snapshots.next_batch_id()

    files = select_files(job.raw_table("landed_files"), "airports/*.csv")
    source_rows = select_csv_columns(
        parse_csv_records(files, "modified_at"), _DELIVERED_COLUMNS
    )
    rejected_table = DeduplicatedTable(job.folder / "rejected", ["file_path", "row_no"])
    rejected_table.append(source_rows.filter("iata IS NULL"), batch_id)
    updates = project(
        get_latest_rows(
            source_rows.filter("iata IS NOT NULL"), ["iata"], _DELIVERY_ORDER
        ),
        "iata",
        "airport",
        "city",
        "country",
        state_code="state",
        latitude=parse_as("lat", "double"),
        longitude=parse_as("long", "double"),
    )
    target = snapshots.batch(batch_id - 1).drop("merge_action")
    return snapshots.append(merge(target, updates, ["iata"]), batch_id)


def airports_infer_schema(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    glob: str = "airports/*.csv",
    view: str = "landed_airports",
) -> DataFrame:
    """Load CSV files into a table with an inferred schema and return its column statistics.

    Column names come from the first file's header, and types are inferred from all values in all
    files. Each run writes and registers a new table, also exposed as the temporary view ``view``.
    """
    job = Job(spark, data, workspace, "airports_infer_schema")
    files = select_files(job.raw_table("landed_files"), glob)
    with cached(parse_csv_records(files).drop("header")) as rows:
        header = (
            rows.filter("row_no = 0").selectExpr("min_by(cells, file_path)").first()[0]
        )
        if header is None:
            return spark.createDataFrame([], COLUMN_STATS_SCHEMA)
        typed_rows = infer_columns(rows.filter("row_no > 0"), "cells", header)
        staging_dir = job.folder.draft()
        typed_rows.write.parquet(staging_dir.path)
    table_dir = staging_dir.publish_as(job.folder / f"load-{uuid.uuid4().hex}")
    name = table_name(view, table_dir)
    register_external_table(
        spark, name, table_dir.path, typed_rows.schema.toNullable().toDDL()
    )
    spark.table(name).createOrReplaceTempView(view)
    return describe_columns(spark.table(name))
