"""Stateful running aggregates across micro-batches.

State is persisted in a table with one row per key. In each batch, the state row is prepended to
the key's new rows and the result is scanned like a static table. This spreads a hot key over many
tasks, whereas keyed streaming state would confine it to one. Rows within a batch may arrive in any
order. A row is late if it sorts before a row with the same key from an earlier batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.functions.sql import struct
from millrace.operators import ordered
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.operators.projection import extend, project, summarize
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.storage import Location


class RunningAggregate(NamedTuple):
    """A per-batch scan function and the SQL aggregate that reduces a key's rows to its state."""

    scan: Callable[..., DataFrame]
    state: str


TOTAL = RunningAggregate(ordered.running_sum, "sum(value)")
MAXIMUM = RunningAggregate(ordered.running_max, "max(value)")
PREVIOUS = RunningAggregate(ordered.previous_value, "max_by(value, place)")


def store_late_rows(folder: Location, late_df: DataFrame, batch_id: int) -> None:
    """Append late-arriving rows to a table and log their count, if there are any."""
    if late_count := AppendTable(folder).append(late_df, batch_id).count():
        logging.getLogger(__name__).warning(
            "%d late rows are kept in %s", late_count, folder
        )


class RunningValue:
    """Tracks the ``TOTAL``, ``MAXIMUM`` or ``PREVIOUS`` of a value per key across batches.

    If ``late`` is set, late rows are written to that folder. They still contribute to a total or a
    maximum as if they were next in order, but are excluded from ``PREVIOUS``: they neither provide
    nor receive a previous value.
    """

    def __init__(
        self,
        folder: Location,
        kind: RunningAggregate,
        keys: Sequence[str],
        order_by: Sequence[str],
        late: Location | None = None,
    ):
        self._kind = kind
        self._keys = list(keys)
        self._order = order_by
        self._late = late
        aggregations = {"value": kind.state}
        if kind is PREVIOUS or late:
            aggregations["place"] = "max(place)"
        self._state = KeyedTable(
            folder, lambda df: summarize(df, *keys, **aggregations)
        )

    def advance(
        self, batch_df: DataFrame, batch_id: int, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add the running ``value_expr`` as ``output_col``. Replaying a batch is idempotent."""
        keys, order_by = self._keys, self._order
        sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
        self._state.upsert(
            project(batch_df, *keys, place=sort_key, value=value_expr), batch_id
        )
        batch_keys_df = batch_df.select(*keys).distinct()
        prior_state_df = self._state.before(
            batch_id, lambda df: df.join(batch_keys_df, keys, "left_semi")
        )
        if prior_state_df is None:
            return self._kind.scan(batch_df, keys, order_by, **{output_col: value_expr})
        if self._late:
            enriched_df = enrich(
                batch_df,
                prepare_lookup_table(project(prior_state_df, *keys, _reached="place")),
                keys,
            )
            is_late = f"coalesce({sort_key} < _reached, false)"
            store_late_rows(
                self._late, enriched_df.filter(is_late).drop("_reached"), batch_id
            )
            if self._kind is PREVIOUS:
                batch_df = enriched_df.filter(f"NOT {is_late}").drop("_reached")
        combined_df = extend(
            batch_df, _is_new="true", **{output_col: value_expr}
        ).unionByName(
            project(prior_state_df, *keys, _is_new="false", **{output_col: "value"}),
            allowMissingColumns=True,
        )
        scanned_df = self._kind.scan(
            combined_df, keys, ["_is_new", *order_by], **{output_col: output_col}
        )
        return scanned_df.filter("_is_new").drop("_is_new")
