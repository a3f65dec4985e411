"""Helpers for building test inputs, locating test tables and comparing results against DuckDB."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import SCHEMAS


def tables(scale_factor: str) -> str:
    """Return the test table directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def get_main_tables_dir() -> str:
    """Return the table directory for full-result checks. Set ``TEST_TABLES`` to override it."""
    return tables(os.environ.get("TEST_TABLES", "sf0.01"))


def get_dirty_tables_dir() -> str:
    """Return the directory of tables with nulls and duplicates, falling back to the main one."""
    return tables("odd") if Path(tables("odd")).exists() else get_main_tables_dir()


@cache
def _get_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
    return connection


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    return _get_duckdb_connection(str(folder)).sql(sql).to_arrow_table()


def _strip_timezone(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    if isinstance(value, str) and value.startswith("{"):
        try:
            return json.dumps(
                json.loads(value, parse_float=_parse_json_number), sort_keys=True
            )
        except ValueError:
            return value
    return _strip_timezone(value)


def _parse_json_number(text: str) -> float | int:
    number = float(text)
    return int(number) if number.is_integer() else number


def to_row_multiset(table: pa.Table) -> Counter:
    """Return rows as a multiset, with canonical JSON objects and doubles rounded to 12 digits."""
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def sort_nulls_first(values: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sort_nulls_first(
        zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    )


def create_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples. Naive timestamps are treated as UTC."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in values]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def evaluate_expression(
    spark: SparkSession, expression: str, data_type: str, values: Iterable
) -> list:
    """Evaluate a SQL expression for each item in ``values``, exposed as column ``v``."""
    input_df = create_df(spark, f"number int, v {data_type}", enumerate(values))
    # Shuffle to force code generation; Spark would otherwise interpret a query over local rows.
    result_df = input_df.repartition(1).selectExpr("number", f"{expression} AS result")
    return [result for _, result in rows(result_df)]


def write_table(
    folder: Path, table_name: str, records: Iterable[dict], part: int = 0
) -> None:
    """Write records to an input table as a Parquet part file. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    append_input_file(
        folder, table_name, pa.Table.from_pylist(list(records), schema), part
    )


def append_input_file(
    folder: Path, table_name: str, table: pa.Table, part: int
) -> None:
    """Add a part file to an input table, setting its mtime so streams read the parts in order."""
    path = folder / f"{table_name}.parquet" / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}.tmp")
    pq.write_table(table, temp_path)
    os.utime(temp_path, (1_700_000_000 + part,) * 2)
    temp_path.rename(path)


def delete_last_commits(workspace: Path) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in workspace.glob("*/checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the block's batch and streaming physical plans."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions, plans = iter_executions(), []
    last_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    yield plans
    executions_desc = iter_executions()
    while (
        executions_desc.hasNext()
        and (execution := executions_desc.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())


def parse_sse_events(capture: bytes) -> list[tuple]:
    """Parse server-sent events line by line, as a client would, into (number, id, name, data)."""
    frames = []
    last_id = None
    event_name = ""
    data_lines = []
    text = capture.decode(errors="replace").removeprefix("\ufeff")
    for line in re.split("\r\n|\r|\n", text)[:-1]:
        field, _, value = line.partition(":")
        value = value.removeprefix(" ")
        if not line:
            if data_lines:
                frames.append(
                    (
                        len(frames) + 1,
                        last_id,
                        event_name or "message",
                        "\n".join(data_lines),
                    )
                )
            event_name, data_lines = "", []
        elif field == "data":
            data_lines.append(value)
        elif field == "event":
            event_name = value
        elif field == "id" and "\0" not in value:
            last_id = value
    return frames
