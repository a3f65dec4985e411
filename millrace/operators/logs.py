"""Query partitioned logs by offset and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from millrace.functions.sql import is_in, literal
from millrace.operators.changelog import get_top_n_rows
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.operators.projection import summarize

PARTITION = ("topic", "partition_no")

Bound = datetime | int | None


def filter_log(
    log: DataFrame,
    topics: Sequence[str] | None = None,
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Filter records by topic and partition. A filter set to ``None`` matches all records."""
    if topics is not None:
        log = log.filter(is_in("topic", topics))
    if partitions is not None:
        log = log.filter(is_in("partition_no", partitions))
    return log


def _first_offset_at_or_after(timestamp: datetime) -> str:
    return f"min(log_offset) FILTER (WHERE record_ts >= {literal(timestamp)})"


def offsets_at(log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's offset range, record count and starting offset for ``timestamp``."""
    return summarize(
        log,
        *PARTITION,
        begin_offset="min(log_offset)",
        end_offset="max(log_offset) + 1",
        n_records="count(*)",
        offset_at_time=_first_offset_at_or_after(timestamp),
    )


def slice_log(log: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Return each partition's records from ``start`` (inclusive) to ``end`` (exclusive).

    A bound is an offset or a timestamp. A timestamp resolves to the partition's first offset at or
    after it, so the slice is contiguous even when record timestamps are out of order.
    """
    conditions, offset_exprs = ["true"], {}
    if isinstance(start, datetime):
        offset_exprs["_start"] = _first_offset_at_or_after(start)
        conditions.append("log_offset >= _start")
    elif start is not None:
        conditions.append(f"log_offset >= {int(start)}")
    if isinstance(end, datetime):
        offset_exprs["_end"] = _first_offset_at_or_after(end)
        conditions.append("(_end IS NULL OR log_offset < _end)")
    elif end is not None:
        conditions.append(f"log_offset < {int(end)}")
    if offset_exprs:
        min_timestamp = min(
            bound for bound in (start, end) if isinstance(bound, datetime)
        )
        offsets = summarize(
            log.filter(f"record_ts >= {literal(min_timestamp)}"),
            *PARTITION,
            **offset_exprs,
        )
        log = enrich(log, prepare_lookup_table(offsets), PARTITION)
    return log.filter(" AND ".join(conditions)).drop(*offset_exprs)


def tail(log: DataFrame, n: int) -> DataFrame:
    """Return the last ``n`` records per partition, ranked by descending offset in ``from_end``."""
    return get_top_n_rows(log, PARTITION, ["log_offset DESC"], n, "from_end")
