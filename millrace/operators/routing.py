"""Topic filtering and record routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.functions.sql import case_when, is_in, literal
from millrace.functions.text import anchor_pattern, matches, escape_regex
from millrace.operators.decoding import DOCUMENT, parse_json, reject_where
from millrace.operators.projection import extend


def subscribe(messages: DataFrame, topic_filter: str) -> DataFrame:
    """Return the messages whose ``topic`` matches an MQTT topic filter.

    ``+`` matches a single level; a trailing ``#`` matches its parent level and all child levels.
    """
    levels = topic_filter.split("/")
    is_multi_level = levels[-1] == "#"
    base_levels = levels[:-1] if is_multi_level else levels
    if any(level != "+" and ("+" in level or "#" in level) for level in base_levels):
        raise ValueError(f"misplaced wildcard in {topic_filter!r}")
    if not base_levels:
        return messages
    pattern = "/".join(
        "[^/]*" if level == "+" else escape_regex(level) for level in base_levels
    )
    if is_multi_level:
        pattern += "(?s:/.*)?"
    # Unlike the regex, a prefix filter can be pushed down to the file scan.
    prefix = "/".join(base_levels).partition("+")[0]
    return messages.filter(
        f"startswith(topic, {literal(prefix)}) AND {matches('topic', pattern)}"
    )


def route_by_field(
    records: DataFrame, payload_col: str, path: str, allowed_topics: Sequence[str]
) -> DataFrame:
    """Set ``out_topic`` from a JSON field, keeping only records routed to ``allowed_topics``."""
    routed = extend(parse_json(records, payload_col), out_topic=DOCUMENT.string(path))
    return routed.filter(is_in("out_topic", allowed_topics)).drop(DOCUMENT.column)


def route_by_regex(records: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Set ``out_topic`` from ``topic``, applying ``replacement`` if ``pattern`` fully matches."""
    anchored = literal(anchor_pattern(pattern))
    return extend(
        records, out_topic=f"regexp_replace(topic, {anchored}, {literal(replacement)})"
    )


def route_by_template(records: DataFrame, column: str, template: str) -> DataFrame:
    """Set ``out_topic`` by substituting ``column`` for ``{}``, rejecting null or empty values."""
    prefix, _, suffix = template.partition("{}")
    routed = extend(
        records, out_topic=f"concat({literal(prefix)}, {column}, {literal(suffix)})"
    )
    return reject_where(
        routed, f"coalesce({column}, '') = ''", "unroutable", f"no {column}"
    )


def route_by_condition(records: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Set ``route`` to the name of the first matching condition. Unmatched records are dropped."""
    route = case_when((condition, literal(name)) for name, condition in routes.items())
    return extend(records, route=route).filter("route IS NOT NULL")
