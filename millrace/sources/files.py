"""File sources that use input splits to read files of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import identifier, literal
from millrace.operators.projection import project
from millrace.sources.tables import create_file_stream_reader
from millrace.storage import Location

# Spark's built-in Avro file format. The short name "avro" only resolves with an extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV, JSON, Avro or Parquet files, inferring the schema if none is given."""
    if schema is None and file_format == "csv":
        options = {"header": "true", "inferSchema": "true", **options}
    return spark.read.load(
        path, AVRO if file_format == "avro" else file_format, schema, **options
    )


def read_lines(
    spark: SparkSession, path: str, glob: str = "*", *, streaming: bool = False
) -> DataFrame:
    """Return ``file_path`` and ``line`` for non-empty lines in text files, such as rotated logs.

    A stream reads each file only once, so a file must be complete before its name matches ``glob``.
    """
    reader = create_file_stream_reader(spark) if streaming else spark.read
    lines = reader.text(path, pathGlobFilter=glob).filter("value != ''")
    return project(
        lines, file_path="_metadata.file_path", line="make_valid_utf8(value)"
    )


def table_name(prefix: str, folder: Location) -> str:
    """Return a table name unique to ``folder``, so that workspaces can share a catalog."""
    return f"{prefix}_{hashlib.sha256(folder.uri.encode()).hexdigest()[:12]}"


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Register the files at ``path`` as the external table ``name`` and discover its partitions.

    An existing table keeps its definition and only picks up new files and partitions.
    """
    table = identifier(name)
    sql_options = (
        f"{key} {literal(value)}" for key, value in {**options, "path": path}.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING {file_format} "
        f"OPTIONS ({', '.join(sql_options)}) {partition_clause}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
