"""Planar point-in-polygon tests and geofencing. ``x`` is longitude and ``y`` is latitude."""

from __future__ import annotations

from millrace.functions.text import NUMBER, matches

_POINT = rf"\s*+{NUMBER}\s++{NUMBER}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{2,}}+\)\s*+"
_POLYGON = rf"(?i)\s*+polygon\s*+\({_RING}(?:,{_RING})*+\)\s*+"


def is_polygon(wkt: str) -> str:
    """Check whether the string is a complete, non-empty WKT polygon."""
    return matches(wkt, _POLYGON)


def polygon_edges(wkt: str) -> str:
    """Extract the edges of all rings as ``(x1, y1, x2, y2)``, lower endpoint first.

    The input must already be validated with ``is_polygon``.
    """
    rings = rf"""
        transform(regexp_extract_all({wkt}, '\\(([^()]*)\\)'), ring ->
            transform(split(ring, ','), point -> named_struct(
                'y', double(regexp_extract(point, '(\\S+)\\s*$')),
                'x', double(regexp_extract(point, '(\\S+)')))))"""
    return f"""
        flatten(transform({rings}, ring ->
            zip_with(ring, array_append(slice(ring, 2, size(ring)), ring[0]), (a, b) ->
                named_struct(
                    'x1', least(a, b).x, 'y1', least(a, b).y,
                    'x2', greatest(a, b).x, 'y2', greatest(a, b).y))))"""


def bounding_box(edges: str) -> str:
    """Compute the minimum bounding box of the edges."""
    return f"""named_struct(
        'west', array_min(concat({edges}.x1, {edges}.x2)), 'south', array_min({edges}.y1),
        'east', array_max(concat({edges}.x1, {edges}.x2)), 'north', array_max({edges}.y2))"""


def covers(edges: str, bbox: str, x: str, y: str) -> str:
    """Check whether a point is on the polygon boundary, or inside by the even-odd rule.

    Uses ray casting: the aggregate counts the edges crossed by an eastward ray. The count becomes
    null, and stays null, if the point lies on an edge.
    """
    side = f"signum((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    crossings = f"""
        aggregate({edges}, 0, (crossed, e) -> CASE
            WHEN {y} < e.y1 OR {y} > e.y2 THEN crossed
            WHEN {side} > 0 THEN if({y} < e.y2, crossed + 1, crossed)
            WHEN {x} < least(e.x1, e.x2) OR {x} > greatest(e.x1, e.x2) OR {side} < 0 THEN crossed
        END)"""
    in_bbox = f"{x} >= {bbox}.west AND {x} <= {bbox}.east AND {y} >= {bbox}.south AND {y} <= {bbox}.north"
    return f"({in_bbox} AND coalesce({crossings} & 1, 1) = 1)"


def fence_status(is_inside: str) -> str:
    """Map a boolean to ``INSIDE`` or ``OUTSIDE``. Null input returns null."""
    return (
        f"CASE WHEN {is_inside} THEN 'INSIDE' WHEN NOT {is_inside} THEN 'OUTSIDE' END"
    )


def fence_transition(previous: str, current: str) -> str:
    """Return ``ENTERING`` or ``LEAVING`` if the status changed, otherwise the current status."""
    return f"""CASE
        WHEN {previous} = 'OUTSIDE' AND {current} = 'INSIDE' THEN 'ENTERING'
        WHEN {previous} = 'INSIDE' AND {current} = 'OUTSIDE' THEN 'LEAVING'
        ELSE {current} END"""
