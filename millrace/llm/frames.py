"""Helpers to run NumPy code on bounded DataFrame slices and to join without shuffling text."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.arrays import runs
from millrace.operators.sizing import estimate_size_bytes
from millrace.session import apply_default_settings, register_pickle_by_value

BATCH_BYTES = 4 << 20
# A slice holds about this many bytes of text or list items, plus at most one row.
_SLICE_SIZE = 1 << 20
# Fixed overhead counted per row, which bounds the number of rows in a slice.
_ROW_SIZE = 512

MAX_BROADCAST_IDS = 1_000_000

# Tables in this size range may have too few row groups to keep all cores busy.
_SPREAD_BYTES = range(256 << 10, 64 << 20)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few input files across all cores. Large tables are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) in _SPREAD_BYTES and len(df.inputFiles()) < cores // 2:
        return df.repartition(cores)
    return df


def _configure_arrow_batch_size(df: DataFrame) -> None:
    register_pickle_by_value()
    # Several copies of each batch are held off-heap, where Spark does not account for them.
    apply_default_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )


def _release_memory() -> None:
    """Release unused memory so that a reused worker does not retain every operator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(
    values: pa.Array, size: int = _SLICE_SIZE, only: str | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive slices of bounded size from a string or list array.

    If ``only`` (an RE2 pattern) is set, non-matching texts are replaced by and sized as empty strings.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values)
    if only:
        matched = pc.match_substring_regex(values, only)
        sizes = pc.if_else(matched, sizes, 0)
    cumulative_sizes = np.cumsum(
        sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_SIZE
    )
    for start, length in zip(*runs(cumulative_sizes // size)):
        chunk = values.slice(start, length)
        yield pc.if_else(matched.slice(start, length), chunk, "") if only else chunk


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    func: Callable[..., Sequence],
    setup: Callable[[], object] | None = None,
    only: str | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of ``source``.

    Only ``source`` is serialized to Python, and nothing is shuffled. ``setup`` runs once per task,
    and its result becomes the first argument of ``func``. ``only`` is forwarded to ``iter_slices``.
    """
    _configure_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bound_func = functools.partial(func, setup()) if setup else func
        for batch in batches:
            for chunk in iter_slices(batch, only=only):
                yield _to_record_batch(
                    bound_func(chunk), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark as nondeterministic, or the optimizer duplicates the UDF in every filter on its result.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_column = temp_column_name()
    new_columns = {name: F.col(result_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_column, udf(source))
        .withColumns(new_columns)
        .drop(result_column)
    )


def filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter on the columns that ``score_fn`` derives from ``text``, returning rows unchanged."""
    row_column = temp_column_name()
    return (
        score_fn(docs.select("text", F.struct("*").alias(row_column)))
        .where(condition)
        .select(f"{row_column}.*")
    )


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and return the columns that it yields."""
    _configure_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def iter_adjacent_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal values in the integer columns ``keys``."""
    buffer, current_key = [], None
    for batch in batches:
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        group_ids = np.cumsum(np.diff(values, axis=0, prepend=values[:1]).any(axis=1))
        for start, length in zip(*runs(group_ids)):
            key = values[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            current_key = key
            buffer.append(batch.slice(start, length))
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few integer columns, if it has few enough rows.

    This avoids shuffling the text side of the join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
