"""Decode Avro messages framed with a schema ID, supporting multiple writer schemas per topic.

Frame headers are validated in Spark. A field's offset depends on all preceding bytes, so message
bodies are decoded in an Arrow UDF, which reads each field vectorized across the whole batch.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.functions.sql import case_when, is_in
from millrace.operators.projection import extend

FRAME_HEADER_BYTES = 5

# Matches well-formed UTF-8 byte sequences.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7f]|(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|(?:[\xe1-\xec\xee\xef]"
    r"|\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])[\x80-\xbf])*\z"
)
_MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1000


def decode_avro(
    df: DataFrame, value_col: str, schemas: Mapping[int, dict], record_type: str
) -> DataFrame:
    """Decode the framed messages in ``value_col``, adding ``status``, ``schema_id`` and ``record``.

    ``schemas`` maps schema IDs to Avro writer schemas. ``record_type`` declares the output fields
    in Spark DDL; they are matched by name and are null if missing from the writer schema.
    ``record`` is null unless the status is ``ok``; the other statuses are ``tombstone``,
    ``bad_frame``, ``unknown_schema`` and ``bad_body``. Raises ``ValueError`` before any stream
    starts if a schema is recursive or incompatible with ``record_type``.
    """
    spark_type = StructType.fromDDL(record_type)
    arrow_type = to_arrow_type(spark_type)

    def read_bodies(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        reader = _MessageBatchReader(bodies)
        schema_indices = pc.index_in(schema_ids, pa.array(list(schemas), pa.int32()))
        schema_indices = schema_indices.fill_null(len(schemas)).to_numpy()
        arrays = [
            reader.read(schema, np.flatnonzero(schema_indices == i), {}).cast(
                arrow_type
            )
            for i, schema in enumerate(schemas.values())
        ]
        return _interleave(
            arrays, schema_indices, reader.bad | (schema_indices == len(schemas))
        )

    try:
        read_bodies(pa.array([], pa.int32()), pa.array([], pa.binary()))
    except (KeyError, pa.ArrowException) as exc:
        raise ValueError(f"the schemas cannot be read as {record_type}: {exc}") from exc

    is_framed = f"octet_length({value_col}) >= {FRAME_HEADER_BYTES} AND substring({value_col}, 1, 1) = X'00'"
    unsigned_id = f"bigint(conv(hex(substring({value_col}, 2, 4)), 16, 10))"
    schema_id = (
        f"if({is_framed}, int(shiftright(shiftleft({unsigned_id}, 32), 32)), NULL)"
    )
    body = F.expr(f"coalesce(substring({value_col}, {FRAME_HEADER_BYTES + 1}), X'')")
    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on record.
    record = F.arrow_udf(read_bodies, spark_type).asNondeterministic()(
        "schema_id", body
    )
    decoded = extend(df, schema_id=schema_id).withColumn("record", record)
    status_checks = [
        (f"{value_col} IS NULL", "'tombstone'"),
        ("schema_id IS NULL", "'bad_frame'"),
        (f"NOT {is_in('schema_id', schemas)}", "'unknown_schema'"),
        ("record IS NULL", "'bad_body'"),
    ]
    return extend(decoded, status=case_when(status_checks, "'ok'"))


def _interleave(
    arrays: list[pa.Array], group_ids: np.ndarray, null_mask: np.ndarray
) -> pa.Array:
    """Merge per-group ``arrays``, given in ascending group ID order, back into row order."""
    indices = np.argsort(np.argsort(group_ids, kind="stable"))
    return pa.concat_arrays(arrays).take(pa.array(indices, mask=null_mask))


class _MessageBatchReader:
    """Vectorized Avro reader with one cursor per message. ``rows`` are ascending message indices.

    A malformed message is flagged in ``bad``; any further values read from it are undefined.
    """

    def __init__(self, bodies: pa.Array):
        _, offsets, data = pa.concat_arrays([bodies.cast(pa.large_binary())]).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        self._data = np.frombuffer(data.to_pybytes() + bytes(8), np.uint8)
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self.bad = np.zeros(len(bodies), bool)

    def _require(self, rows: np.ndarray, valid: np.ndarray) -> np.ndarray:
        self.bad[rows] |= ~valid
        return ~self.bad[rows]

    def _skip(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        starts = self._at[rows]
        valid = self._require(rows, (sizes >= 0) & (sizes <= self._end[rows] - starts))
        self._at[rows] += sizes * valid
        return starts

    def _integers(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, bits, 7):
            byte = self._data[self._skip(rows[pending], 1)].astype(np.uint64)
            zigzag[pending] |= (byte & 127) << shift
            if shift + 7 > bits:
                self._require(rows[pending], byte >> (bits - shift) == 0)
            pending = pending[byte > 127]
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _choices(self, rows: np.ndarray, count: int) -> np.ndarray:
        indices = self._integers(rows)
        return indices * self._require(rows, (indices >= 0) & (indices < count))

    def _bytes(self, rows: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        # Build a zero-copy view in which the values alternate with the gaps between them.
        offsets = np.append(
            np.column_stack([self._skip(rows, sizes), self._at[rows]]), len(self._data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        view = pa.Array.from_buffers(pa.large_binary(), 2 * len(rows), buffers)
        return view.take(2 * np.arange(len(rows)))

    def _items(
        self, item_schema: dict | list | str, rows: np.ndarray, named_types: dict
    ) -> pa.ListArray:
        """Read block-encoded arrays. A negative count is followed by the block size in bytes."""
        remaining = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        parent_chunks, values = [], []
        while not values or len(active):
            at_header = active[remaining[active] == 0]
            counts = self._integers(rows[at_header])
            header_rows = rows[at_header]
            self._integers(header_rows[counts < 0])
            bytes_left = self._end[header_rows] - self._at[header_rows]
            remaining[at_header] = np.abs(counts) * self._require(
                header_rows, np.abs(counts * 1.0) <= bytes_left
            )
            active = active[(remaining[active] > 0) & ~self.bad[rows[active]]]
            remaining[active] -= 1
            parent_chunks.append(active)
            values.append(self.read(item_schema, rows[active], named_types))
        parent_indices = np.concatenate(parent_chunks)
        offsets = pa.array(
            np.cumsum(np.bincount(parent_indices + 1, minlength=len(rows) + 1)),
            pa.int32(),
        )
        sorted_values = pa.concat_arrays(values).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(offsets, sorted_values)

    def read(
        self, schema: dict | list | str, rows: np.ndarray, named_types: dict
    ) -> pa.Array:
        """Read the next value from each of ``rows``, adding type definitions to ``named_types``."""
        match schema:
            case "null":
                return pa.nulls(len(rows))
            case "boolean":
                byte = self._data[self._skip(rows, 1)]
                return pa.array(self._require(rows, byte <= 1) & (byte == 1))
            case "int":
                return pa.array(self._integers(rows, 32).astype(np.int32))
            case "long":
                return pa.array(self._integers(rows))
            case "float" | "double":
                size = 4 if schema == "float" else 8
                raw = self._data[self._skip(rows, size)[:, None] + np.arange(size)]
                return pa.array(raw.view(f"<f{size}").ravel())
            case "bytes":
                return self._bytes(rows, self._integers(rows))
            case "string":
                raw = self.read("bytes", rows, named_types)
                valid = pc.match_substring_regex(raw, _UTF8_PATTERN).to_numpy(
                    zero_copy_only=False
                )
                return pc.if_else(self._require(rows, valid), raw, None).cast(
                    pa.string()
                )
            case str():
                return self.read(
                    named_types[schema.rpartition(".")[2]], rows, named_types
                )
            case list():
                branch_ids = self._choices(rows, len(schema))
                null_mask = np.array([branch == "null" for branch in schema])[
                    branch_ids
                ]
                non_null_branches = (
                    (i, branch) for i, branch in enumerate(schema) if branch != "null"
                )
                arrays = [
                    self.read(branch, rows[branch_ids == i], named_types)
                    for i, branch in non_null_branches
                ]
                if len({array.type for array in arrays}) > 1:
                    arrays = [array.cast(pa.string()) for array in arrays]
                return _interleave(
                    arrays, np.where(null_mask, len(schema), branch_ids), null_mask
                )
            case {"type": "array", "items": item_schema}:
                return self._items(item_schema, rows, named_types)
            case {"type": "map", "values": item_schema}:
                entry_fields = [
                    {"name": "key", "type": "string"},
                    {"name": "value", "type": item_schema},
                ]
                entries = self._items(
                    {"type": "record", "name": "", "fields": entry_fields},
                    rows,
                    named_types,
                )
                keys, items = entries.values.flatten()
                return pa.MapArray.from_arrays(
                    entries.offsets, keys.fill_null(""), items
                )
            case {"logicalType": "timestamp-millis"}:
                millis = self._integers(rows)
                out_of_range = (millis > _MAX_TIMESTAMP_MILLIS) | (
                    millis < -_MAX_TIMESTAMP_MILLIS
                )
                return pa.array(millis * 1000, mask=out_of_range)
            case {"type": "record", "fields": fields}:
                columns = [
                    self.read(field["type"], rows, named_types) for field in fields
                ]
                values = pa.StructArray.from_arrays(
                    columns, [field["name"] for field in fields]
                )
            case {"type": "enum", "symbols": symbols}:
                values = pa.array(symbols).take(self._choices(rows, len(symbols)))
            case {"type": "fixed", "size": size}:
                values = self._bytes(rows, size)
            case _:
                return self.read(schema["type"], rows, named_types)
        named_types[schema["name"].rpartition(".")[2]] = schema
        return values
