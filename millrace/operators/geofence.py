"""Point-in-polygon tests for geofencing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import geo
from millrace.functions.sql import literal, struct
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.operators.projection import compute_once, extend

HAS_POSITION = " AND ".join(
    f"{column} IS NOT NULL AND NOT isnan({column})"
    for column in ("latitude", "longitude")
)


def prepare_fences(polygons: DataFrame, wkt_col: str) -> DataFrame:
    """Replace valid WKT polygons with edges and bounding boxes to avoid reparsing per position."""
    with_edges = compute_once(polygons, "edges", geo.polygon_edges(wkt_col)).drop(
        wkt_col
    )
    return prepare_lookup_table(extend(with_edges, box=geo.bounding_box("edges")))


def locate_in_fences(
    positions: DataFrame, fences: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join positions to prepared geofences and add an ``inside`` flag."""
    joined = enrich(positions.filter(HAS_POSITION), fences, on, "inner")
    is_inside = geo.covers("edges", "box", "longitude", "latitude")
    return extend(joined, inside=is_inside).drop("edges", "box")


def in_zone_condition(spark: SparkSession, wkt: str) -> str:
    """Build a SQL predicate that tests whether a position is inside a constant polygon."""
    wkt_literal = literal(wkt)
    query = f"SELECT if({geo.is_polygon(wkt_literal)}, {geo.polygon_edges(wkt_literal)}, NULL) FROM VALUES (0)"
    parsed = spark.sql(query).first()[0]
    if parsed is None:
        raise ValueError(f"not a WKT polygon: {wkt!r}")
    edge_coords = (
        {name: literal(value) for name, value in edge.asDict().items()}
        for edge in parsed
    )
    edges = f"array({', '.join(struct(**coords) for coords in edge_coords)})"
    return geo.covers(edges, geo.bounding_box(edges), "longitude", "latitude")
