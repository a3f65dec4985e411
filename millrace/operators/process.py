"""Apply a user-defined Python handler to each record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from millrace.functions.sql import struct
from millrace.operators.decoding import ACCEPTED, NO_REJECTION
from millrace.operators.projection import extend

Handler = Callable[[dict], dict | None]


def process_records(
    records: DataFrame,
    columns: Sequence[str],
    handler: Handler,
    result_type: str | None = None,
) -> DataFrame:
    """Pass ``columns`` of each accepted record to ``handler`` as a dict.

    The return value is stored in the ``emitted`` struct, whose schema is the DDL ``result_type``
    or, by default, that of ``columns``. Returning ``None`` skips the record. If the handler
    raises or its result does not match the schema, the record is rejected and the job continues.
    Records are processed in Arrow batches. Task retries call the handler again, so it should
    have no side effects.
    """
    if "rejection" not in records.columns:
        records = extend(records, rejection=NO_REJECTION)
    schema = (
        StructType.fromDDL(result_type)
        if result_type
        else records.select(*columns).schema
    )
    spark_type = (
        StructType().add("emitted", schema.toNullable()).add("failure", StringType())
    )
    arrow_type = to_arrow_type(spark_type)

    def call_handler(record: dict | None) -> dict:
        try:
            return {"emitted": None if record is None else handler(record)}
        except Exception as error:
            return {"failure": repr(error)}

    def to_arrow_array(results: list[dict]) -> pa.Array:
        try:
            return pa.array(results, arrow_type)
        except (TypeError, ValueError, OverflowError) as error:
            if len(results) == 1:
                return pa.array([{"failure": repr(error)}], arrow_type)
            return pa.concat_arrays([to_arrow_array([result]) for result in results])

    @F.arrow_udf(spark_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        return to_arrow_array([call_handler(record) for record in batch.to_pylist()])

    handler_input = F.expr(f"if({ACCEPTED}, {struct(*columns)}, NULL)")
    failure = struct(reason="'handler_failed'", detail="_result.failure")
    return extend(
        records.withColumn("_result", process_batch(handler_input)),
        emitted="_result.emitted",
        rejection=f"if(_result.failure IS NULL, rejection, {failure})",
    ).drop("_result")
