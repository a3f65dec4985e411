"""Partitioned, ordered topics of schema-ID-framed Avro records for downstream jobs to consume."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions import avro, avro_reading
from millrace.functions.records import partition_for
from millrace.functions.sql import identifier, literal
from millrace.operators.avro import decode_avro
from millrace.operators.projection import compute_once, extend, project
from millrace.sinks.tables import AppendTable
from millrace.storage import Location, cached
from millrace.streaming.running import TOTAL, RunningValue

_RECORD_SCHEMA = """topic string, origin string, partition_no int, log_offset bigint, record_ts timestamp,
    msg_key string, msg_value binary"""


@dataclass(frozen=True)
class AvroFormat:
    """An Avro message format, defined by a record ``name``, a schema ID and ``columns`` as DDL."""

    name: str
    schema_id: int
    columns: str

    @property
    def schema(self) -> dict:
        return avro.to_avro_schema(StructType.fromDDL(self.columns), self.name)

    def register(self, folder: Location) -> None:
        """Store the schema by ID in ``<folder>/schemas``. Fails if another schema has that ID."""
        text = json.dumps(self.schema, indent=2)
        file = folder / f"schemas/{self.schema_id}.avsc"
        if not file.exists():
            file.write_text(text)
        elif file.read_text() != text:
            raise ValueError(f"the id {self.schema_id} belongs to another schema")

    def message(self) -> str:
        """Return a SQL expression that encodes a row as a framed Avro message."""
        return avro.encode_framed_record(
            StructType.fromDDL(self.columns), self.schema_id
        )

    def decode(self, records: DataFrame) -> DataFrame:
        """Add the columns decoded from ``msg_value``. They are null if decoding fails."""
        schema = StructType.fromDDL(self.columns)
        if avro_reading.has_fixed_layout(schema):
            parsed = records
            input_columns = map(identifier, records.columns)
            for step in avro_reading.cells("msg_value", schema, self.schema_id):
                parsed = extend(parsed, **step)
            field_exprs = avro_reading.fields("msg_value", "_cells", schema)
            return project(
                compute_once(parsed, "_cells", "_walked"), *input_columns, **field_exprs
            )
        decoded = decode_avro(
            records, "msg_value", {self.schema_id: self.schema}, self.columns
        )
        return decoded.select(*records.columns, "record.*")


class AvroTopic:
    """A topic in ``<folder>/<name>``. A record's partition, offset and timestamp never change.

    Records are partitioned by key, or by origin if they have no key.
    """

    def __init__(
        self, folder: Location, name: str, values: AvroFormat, num_partitions: int = 8
    ):
        self.name, self.values = name, values
        self._folder = folder
        self._partitions = num_partitions
        self._records = AppendTable(folder / name)

    def create(self) -> AvroTopic:
        """Register the schema and initialize the topic so it can be read. Idempotent."""
        self.values.register(self._folder)
        self._records.declare(StructType.fromDDL(_RECORD_SCHEMA))
        return self

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        order_by: Sequence[str],
        *,
        cache: bool = True,
    ) -> None:
        """Publish a batch exactly once, with offsets increasing by ``order_by`` and across batches.

        ``df`` must have ``origin``, ``record_ts`` and ``msg_key`` in addition to the value columns.
        Rows are scanned several times but encoded only once, so pass ``cache=False`` if the input
        is already cached.
        """
        sort_columns = {f"_order{i}": expr for i, expr in enumerate(order_by)}
        records = project(
            df,
            "origin",
            "record_ts",
            "msg_key",
            msg_value=self.values.message(),
            partition_no=partition_for("msg_key", self._partitions, "origin"),
            **sort_columns,
        )
        end_offsets = RunningValue(
            self._folder / f"offsets/{self.name}",
            TOTAL,
            ["partition_no"],
            [*sort_columns],
        )
        with cached(records) if cache else nullcontext():
            self.relay(
                end_offsets.advance(records, batch_id, "1L", "log_offset"), batch_id
            )

    def relay(self, records: DataFrame, batch_id: int) -> None:
        """Copy another topic's records exactly once, preserving content, partitions and offsets."""
        with_topic = extend(records, topic=literal(self.name))
        self._records.append(
            with_topic.select(StructType.fromDDL(_RECORD_SCHEMA).names), batch_id
        )

    def read(self) -> DataFrame:
        """Read the stored records without decoding them."""
        return self._records.read()

    def follow(self) -> DataFrame:
        """Stream the records with their decoded value columns added."""
        return self.values.decode(self._records.follow())
