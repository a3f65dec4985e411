"""Skew-resistant running aggregates per key.

A plain window function sends all rows of a key to one task. Here hot keys are split into ranges
by sort order, and the window runs within each range. Each range is also aggregated to one
summary row; a prefix scan over the summaries gives every range its carry value from the
preceding ranges. Range boundaries are sampled, but they only affect load balancing: the result
is exact for any boundaries.

The input is read up to three times, so materialize or cache it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import identifier, literal, struct
from millrace.operators.projection import compute_once, extend, project, summarize
from millrace.operators.sizing import estimate_size_bytes, get_shuffle_partitions

Columns = Sequence[str]

# Minimum number of rows per range; the session setting overrides the default.
MIN_RANGE_ROWS_SETTING = "spark.millrace.minRangeRows"
MIN_RANGE_ROWS = 50_000

# Limits the boundaries collected to the driver and the broadcast size (one row per boundary).
MAX_RANGE_BOUNDARIES = 16_384
_SAMPLES_PER_BOUNDARY = 16
# Sampling is skipped if the input would not fill two ranges even at this row size.
_SMALL_ROW_BYTES = 8

_CUMULATIVE_WINDOW = " OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


@dataclass(frozen=True)
class _Scan:
    """SQL templates for the steps of a prefix scan. Each may reference earlier steps' results."""

    running: str
    summary: str
    carry: str
    result: str
    skips_nulls: bool = True

    def step(
        self, name: str, values: Iterable[str], window: str = ""
    ) -> dict[str, str]:
        """Return the step's SQL expression for each of ``values``, keyed by output column."""
        steps = ("value", "running", "summary", "carry")
        return {
            f"_{name}_{value}": getattr(self, name).format(
                window=window, **{step: f"_{step}_{value}" for step in steps}
            )
            for value in values
        }


_SUM = _Scan(
    running="sum({value})" + _CUMULATIVE_WINDOW,
    summary="sum({value})",
    carry="sum({summary})" + _CUMULATIVE_WINDOW,
    result="coalesce({running} + {carry}, {running}, {carry})",
)
_MAX = _Scan(
    running="max({value})" + _CUMULATIVE_WINDOW,
    summary="max({value})",
    carry="max({summary})" + _CUMULATIVE_WINDOW,
    result="greatest({running}, {carry})",
)
_LAST_NON_NULL = _Scan(
    running="last({value}, true)" + _CUMULATIVE_WINDOW,
    summary="max_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)",
    carry="last({summary}, true)" + _CUMULATIVE_WINDOW,
    result="coalesce({running}, {carry})",
)
# Wrap the value in a struct to distinguish a null previous value from no previous row.
_LAG = _Scan(
    running="lag(struct({value})) OVER ({window})",
    summary="max_by(struct({value}), _place)",
    carry="last({summary}, true)" + _CUMULATIVE_WINDOW,
    result="coalesce({running}, {carry}).{value}",
    skips_nulls=False,
)


def running_sum(
    rows: DataFrame, keys: Columns, order: Columns, /, **values: str
) -> DataFrame:
    """Add the cumulative sum per key of each of ``values``, including the current row."""
    return _scan(rows, keys, order, values, _SUM)


def running_count(
    rows: DataFrame, keys: Columns, order: Columns, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key."""
    return _scan(rows, keys, order, {output_col: "1L"}, _SUM)


def running_max(
    rows: DataFrame, keys: Columns, order: Columns, /, **values: str
) -> DataFrame:
    """Add the cumulative maximum per key of each of ``values``, including the current row."""
    return _scan(rows, keys, order, values, _MAX)


def last_known(
    rows: DataFrame, keys: Columns, order: Columns, /, **values: str
) -> DataFrame:
    """Add each of ``values``, forward-filling nulls with the key's last non-null value."""
    return _scan(rows, keys, order, values, _LAST_NON_NULL)


def previous_value(
    rows: DataFrame, keys: Columns, order: Columns, /, **values: str
) -> DataFrame:
    """Add each of ``values``, lagged by one row per key. Apply repeatedly for larger lags."""
    return _scan(rows, keys, order, values, _LAG)


def _scan(
    rows: DataFrame, keys: Columns, order: Columns, values: dict[str, str], scan: _Scan
) -> DataFrame:
    def apply_window(df: DataFrame, partition_cols: Columns) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
        return extend(df, **scan.step("running", values, window))

    sort_key = _place(rows, keys, order)
    bounds, n_bounds = _find_range_boundaries(project(rows, _place=sort_key))
    inputs = extend(rows, **{f"_value_{name}": value for name, value in values.items()})
    if n_bounds:
        partitioned = _assign_range_ids(
            extend(inputs, _place=sort_key), bounds, n_bounds
        )
        scanned = apply_window(partitioned.drop("_place"), [*keys, "_range"]).join(
            F.broadcast(
                _compute_carry_values(partitioned, bounds, n_bounds, values, scan)
            ),
            F.expr(f"_range = _cut_range AND {sort_key}.key = _cut_key"),
            "left",
        )
    else:
        scanned = extend(
            apply_window(inputs, keys), **{f"_carry_{col}": "NULL" for col in values}
        )
    columns = [identifier(column) for column in rows.columns if column not in values]
    return project(
        scanned, *columns, **dict(zip(values, scan.step("result", values).values()))
    )


def _place(rows: DataFrame, keys: Columns, order: Columns) -> str:
    """Build a composite sort key from ``keys`` and ``order`` that round-trips through JSON."""
    types = [data_type for _, data_type in rows.selectExpr(*keys, *order).dtypes]
    fields = [
        (f"part{index}", f"unix_micros({expr})" if data_type == "timestamp" else expr)
        for index, (expr, data_type) in enumerate(zip([*keys, *order], types))
    ]
    return struct(key=struct(**dict(fields[: len(keys)])), **dict(fields[len(keys) :]))


def _find_range_boundaries(df: DataFrame) -> tuple[str, int]:
    """Return a sorted constant SQL array of range boundaries for hot keys, and its length."""
    min_rows = int(
        df.sparkSession.conf.get(MIN_RANGE_ROWS_SETTING, str(MIN_RANGE_ROWS))
    )
    if estimate_size_bytes(df) <= 2 * min_rows * _SMALL_ROW_BYTES:
        return "", 0
    sample = df.sample(fraction=min(1.0, _SAMPLES_PER_BOUNDARY / min_rows), seed=1)
    max_samples = (
        min(8 * get_shuffle_partitions(df), MAX_RANGE_BOUNDARIES)
        * _SAMPLES_PER_BOUNDARY
    )
    subsample = sample.orderBy(F.rand(seed=2**32)).limit(max_samples)
    # A key is only worth splitting if it spans a full stride of the sorted sample.
    last = _SAMPLES_PER_BOUNDARY - 1
    bounds = extend(
        summarize(subsample, sorted="sort_array(collect_list(_place))"),
        cuts=f"""filter(sorted, (place, i) ->
            pmod(i, {_SAMPLES_PER_BOUNDARY}) = {last} AND place.key = sorted[i - {last}].key)""",
    )
    bounds_json, n_bounds, n_sampled = project(
        bounds, "to_json(cuts)", "size(cuts)", "size(sorted)"
    ).first()
    if n_sampled < 2 * _SAMPLES_PER_BOUNDARY:
        return "", 0
    data_type = bounds.schema["cuts"].dataType.simpleString()
    return (
        f"sort_array(from_json({literal(bounds_json)}, {literal(data_type)}))",
        n_bounds,
    )


def _assign_range_ids(rows: DataFrame, bounds: str, n_bounds: int) -> DataFrame:
    """Add ``_range``, the number of boundaries at or before each row, using binary search."""
    rows = extend(rows, _passed="0")
    for level in reversed(range(n_bounds.bit_length())):
        step = 1 << level
        at_or_after_bound = f"get({bounds}, _passed + {step - 1}) <= _place"
        rows = extend(rows, _passed=f"_passed + if({at_or_after_bound}, {step}, 0)")
    # Block predicate pushdown, which would double the filter expression's size at each step.
    return compute_once(rows, "_range", "_passed").drop("_passed")


def _compute_carry_values(
    df: DataFrame, bounds: str, n_bounds: int, values: Iterable[str], scan: _Scan
) -> DataFrame:
    """Return one row per boundary with its key's carry values for the next range."""
    preceding = df.filter(f"_place.key = get({bounds}, _range).key")
    if scan.skips_nulls:
        preceding = preceding.filter(
            " OR ".join(f"_value_{v} IS NOT NULL" for v in values)
        )
    # Placeholder rows propagate the carry value through ranges with no contributing rows.
    placeholders = project(
        df.sparkSession.range(n_bounds, numPartitions=1), _range="int(id)"
    )
    summaries = summarize(
        preceding.unionByName(placeholders, allowMissingColumns=True),
        "_range",
        _cut_key=f"get({bounds}, _range).key",
        **scan.step("summary", values),
    )
    carry_exprs = scan.step(
        "carry", values, window="PARTITION BY _cut_key ORDER BY _range"
    )
    return project(summaries, "_cut_key", _cut_range="_range + 1", **carry_exprs)
