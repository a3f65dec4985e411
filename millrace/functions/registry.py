"""Registry that exposes the library's functions as SQL UDFs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.functions import geo, records, text, times


def _fence_status_sql() -> str:
    predicate = geo.covers("edges", geo.bounding_box("edges"), "longitude", "latitude")
    is_inside = f"exists(array({geo.polygon_edges('wkt')}), edges -> {predicate})"
    return f"if({geo.is_polygon('wkt')}, {geo.fence_status(is_inside)}, NULL)"


# Function name -> (parameters, return type, body).
SQL_FUNCTIONS = {
    "delete_whitespace": ("value STRING", "STRING", text.delete_whitespace("value")),
    "base64_to_text": ("value STRING", "STRING", text.base64_to_text("value")),
    "unquote_key": ("value STRING", "STRING", records.unquote_key("value")),
    "long_key": ("value BINARY", "BIGINT", records.long_key("value")),
    "parse_instant": ("value STRING", "TIMESTAMP", times.parse_instant("value")),
    "format_time": (
        "epoch_ms BIGINT, pattern STRING, zone STRING",
        "STRING",
        f"date_format(from_utc_timestamp({times.from_epoch('epoch_ms', 'millis')}, zone), pattern)",
    ),
    "fence_status": (
        "latitude DOUBLE, longitude DOUBLE, wkt STRING",
        "STRING",
        _fence_status_sql(),
    ),
    "fence_transition": (
        "earlier STRING, later STRING",
        "STRING",
        geo.fence_transition("earlier", "later"),
    ),
}


def define_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Create a temporary SQL function in this session.

    Spark inlines the body into each query, so it works in both batch and streaming queries and
    runs as fast as the underlying built-in functions.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) "
        f"RETURNS {return_type} RETURN {body}"
    )


def register_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions from ``SQL_FUNCTIONS``, or all of them by default."""
    for name in names or SQL_FUNCTIONS:
        define_function(spark, name, *SQL_FUNCTIONS[name])
