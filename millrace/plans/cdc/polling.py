"""Query-based CDC that polls each table by modification timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from millrace.functions.sql import literal
from millrace.operators.projection import extend, project, union_all
from millrace.operators.routing import route_by_regex
from millrace.operators.transforms import chain, extract_field, value_to_key
from millrace.sinks.topics import to_records
from millrace.sources.database import Poller
from millrace.storage import Location

MODIFIED_COLUMN = "modifieddate"


def _to_topic_records(df: DataFrame, table_name: str) -> DataFrame:
    # Encode the timestamp as epoch microseconds to match log-based CDC messages.
    records = project(
        df,
        MODIFIED_COLUMN,
        topic=literal(f"priv.{table_name}"),
        msg_value=f"struct(* EXCEPT ({MODIFIED_COLUMN}), unix_micros({MODIFIED_COLUMN}) AS {MODIFIED_COLUMN})",
    )
    transforms = [
        ("make key", value_to_key("id")),
        ("unwrap key", extract_field("msg_key", "id")),
    ]
    routed = route_by_regex(chain(records, transforms), ".*", "$0.cdc.v1")
    return to_records(
        extend(
            routed, msg_value="to_json(msg_value, map('ignoreNullFields', 'false'))"
        ),
        [MODIFIED_COLUMN],
        topic="out_topic",
        key="string(msg_key)",
        value="msg_value",
    )


def poll_tables(
    tables: Mapping[str, DataFrame],
    folder: Location,
    poll_no: int,
    until: datetime,
    initial_high_water_mark: datetime | None = None,
) -> DataFrame:
    """Poll tables with ``id`` and ``modifieddate`` columns, tracking a high-water mark per table.

    Changed rows of ``<table>`` are published to ``priv.<table>.cdc.v1`` as JSON, keyed by ``id``.
    Returns the records produced by this poll.
    """

    def poll_table(name: str) -> DataFrame:
        poller = Poller(
            folder / name,
            MODIFIED_COLUMN,
            lambda df: _to_topic_records(df, name),
            initial_high_water_mark,
        )
        return poller.poll(tables[name], poll_no, until)

    return project(
        union_all(*map(poll_table, tables)),
        out_topic="topic",
        msg_key="msg_key",
        modified_at=MODIFIED_COLUMN,
        msg_value="msg_value",
    )
