"""Jobs that load landed flight and plane files into tables for SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.decoding import DOCUMENT, Field, decode_delimited, parse_json
from millrace.operators.projection import extend
from millrace.sinks.tables import AppendTable
from millrace.sources.files import read_lines, register_external_table, table_name
from millrace.sources.landing import extract_file_lines, select_files
from millrace.sources.tables import Tables, repartition_for_parallelism
from millrace.storage import cached
from millrace.streaming.job import Job, Workspace

# Flight CSV schema, in file column order.
_FLIGHT_SCHEMA = """year int, month int, day_of_month int, day_of_week int, dep_time int,
    crs_dep_time int, arr_time int, crs_arr_time int, unique_carrier string, flight_num string,
    tail_num string, actual_elapsed_time int, crs_elapsed_time int, air_time int, arr_delay int,
    dep_delay int, origin string, dest string, distance int, taxi_in int, taxi_out int,
    cancelled string, cancellation_code string, diverted string, carrier_delay string,
    weather_delay string, nas_delay string, security_delay string, late_aircraft_delay string"""
FLIGHT_FIELDS = tuple(Field(*column.split()) for column in _FLIGHT_SCHEMA.split(","))

_PLANE_COLUMNS = (
    "tailnum type manufacturer issue_date model status aircraft_type engine_type year"
)
_PLANE_SCHEMA = ", ".join(f"{name} string" for name in _PLANE_COLUMNS.split())


def extract_flight_lines(files: DataFrame, data: Tables) -> DataFrame:
    """Return the lines of the landed flight files, repartitioned to avoid file size skew."""
    return repartition_for_parallelism(
        extract_file_lines(select_files(files, "flights/flights*.csv")),
        data,
        "landed_files",
    )


def _load_flights(job: Job, lines: DataFrame) -> AppendTable:
    table = AppendTable(job.folder / "flights", partition_by=["year", "month"])
    rejected_table = AppendTable(job.folder / "rejected")
    flight_columns = [field.name for field in FLIGHT_FIELDS]

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Rebalance by the partition columns to avoid writing a small file per task and month.
            flights = batch.filter("year IS NOT NULL").selectExpr(*flight_columns)
            table.append(flights.hint("rebalance", "year", "month"), batch_id)
            rejected_table.append(
                batch.filter("year IS NULL").selectExpr(*lines.columns), batch_id
            )

    decoded = decode_delimited(lines, "line", FLIGHT_FIELDS, ragged=True).drop(
        "rejection"
    )
    rejected_source_exprs = {
        name: f"if(year IS NULL, {name}, NULL)" for name in lines.columns
    }
    job.each_batch(extend(decoded, **rejected_source_exprs), append_batch)
    return table


def load_flight_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Run the ``flights_refine`` load on a directory of CSV files of any size."""
    with Job(spark, {}, Workspace(output_path), "flights_refine") as job:
        table = _load_flights(
            job, read_lines(spark, input_path, "flights*.csv", streaming=True)
        )
    return table.read()


def _load_landed_flights(
    spark: SparkSession, data: Tables, workspace: Workspace | None
) -> AppendTable:
    with Job(spark, data, workspace, "flights_refine") as job:
        return _load_flights(
            job, extract_flight_lines(job.raw_stream("landed_files"), data)
        )


def flights_refine(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Append new flight files to a table partitioned by year and month, and return the table.

    ``NA`` in numeric columns is parsed as null. Lines without a year, such as header rows, are
    written to the ``rejected`` table.
    """
    return _load_landed_flights(spark, data, workspace).read()


def flight_route_counts(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Register the refined flights as an external table, and count them per route in SQL."""
    flights = _load_landed_flights(spark, data, workspace)
    name = table_name("flights", flights.folder)
    flights.register(name)
    return spark.sql(
        f"SELECT origin, dest, count(*) AS n_flights FROM {name} GROUP BY ALL"
    )


def planes_by_year(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Register the landed plane records as an external JSON table, and count them per year in SQL.

    Spark's JSON reader also accepts arrays and trailing content after an object, so only lines
    containing exactly one JSON object are written, unmodified, to the table location.
    """
    with Job(spark, data, workspace, "planes_by_year") as job:
        table_dir = job.folder / "planes"
        lines = extract_file_lines(
            select_files(job.stream("landed_files"), "planes/*.json")
        )
        valid_lines = (
            parse_json(lines, "line").filter(DOCUMENT.is_object()).select("line")
        )
        job.start(
            valid_lines.writeStream.format("text").option("path", table_dir.path),
            "planes",
        )
    name = table_name("planes", table_dir)
    register_external_table(
        spark, name, table_dir.path, _PLANE_SCHEMA, "json", lineSep="\n"
    )
    return spark.sql(f"SELECT year, count(*) AS n_planes FROM {name} GROUP BY year")
