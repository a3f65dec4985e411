"""Profile the field paths and value types of JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.json import Json
from millrace.functions.sql import case_when, literal
from millrace.operators.projection import extend, project, summarize, union_all
from millrace.storage import store

JSON_TYPES = ("object", "array", "string", "number", "boolean")

_LEVELS_PER_PASS = 8

# Compact JSON tokens: field names (kept), strings (emptied) and numbers (truncated to one digit).
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = rf'({_STRING}:)|(?=(")){_STRING}|-?([0-9])[-+.0-9eE]*+'


def field_types(documents: DataFrame, keys: Sequence[str], json_col: str) -> DataFrame:
    """Count values nested in the compact JSON objects in ``json_col`` by key, path and type.

    Paths use ``.`` for nested fields and ``[]`` for array elements. Documents are first
    normalized to their structure and counted, so only distinct shapes are parsed.
    """
    shape = f"regexp_replace({json_col}, {literal(_TOKEN)}, '$1$2$2$3')"
    shapes = summarize(
        project(documents, *keys, shape=shape), *keys, "shape", n="count(*)"
    )
    pending = project(shapes, *keys, "shape", "n", field_path="string(NULL)")
    visited = []
    while True:
        nodes = store(_expand_nested_levels(pending, keys), "field-types")
        visited.append(nodes.filter("json_type IS NOT NULL AND field_path IS NOT NULL"))
        pending = nodes.filter("shape IS NOT NULL")
        if pending.isEmpty():
            break
    agg_exprs = {
        f"n_{name}s": f"sum(if(json_type = '{name}', n, 0))" for name in JSON_TYPES
    }
    counts = summarize(union_all(*visited), *keys, "field_path", **agg_exprs)
    return extend(
        counts, is_mixed=" + ".join(f"int({name} > 0)" for name in agg_exprs) + " > 1"
    )


def _expand_nested_levels(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten several levels. Visited nodes get a ``json_type``; deeper ones keep a ``shape``."""
    value = Json("value")
    json_type = case_when(
        [
            ("value IS NULL", "json_type"),
            ("members IS NOT NULL", "'object'"),
            ("elements IS NOT NULL", "'array'"),
            (f"{value.string()} IS NOT NULL", "'string'"),
            (f"{value.boolean()} IS NOT NULL", "'boolean'"),
            (value.is_present(), "'number'"),
        ]
    )
    nodes = project(
        pending,
        *keys,
        "n",
        "field_path",
        json_type="string(NULL)",
        value="parse_json(shape)",
    )
    for _ in range(_LEVELS_PER_PASS):
        parsed = project(nodes, "*", members=value.members(), elements=value.elements())
        # Position 0 represents the node itself; the remaining positions are its children.
        children = "coalesce(map_values(members), elements, array())"
        exploded = project(
            parsed,
            *keys,
            "n",
            "field_path",
            f"posexplode(concat(array(CAST(NULL AS variant)), {children})) AS (position, child)",
            names="map_keys(members)",
            own_type=json_type,
        )
        child_path = """if(names IS NULL,
            concat(field_path, '[]'), concat_ws('.', field_path, names[position - 1]))"""
        nodes = project(
            exploded,
            *keys,
            "n",
            field_path=f"if(position = 0, field_path, {child_path})",
            json_type="if(position = 0, own_type, NULL)",
            value="child",
        )
    serialized = extend(nodes, shape="to_json(value)")
    return summarize(serialized, *keys, "field_path", "json_type", "shape", n="sum(n)")
