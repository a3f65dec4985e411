"""Tracking record schema and unsafe event definition shared by the fleet jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.streaming.avro_topics import AvroFormat

REFINED_TOPIC = "vehicle_tracking_refined"

_TRACKING_SCHEMA = """source_system string, event_ms bigint, vehicle_id bigint, driver_id bigint,
    route_id bigint, event_type string, latitude double, longitude double, correlation_id string"""
TRACKING_FIELDS = tuple(column.split()[0] for column in _TRACKING_SCHEMA.split(","))
TRACKING_FORMAT = AvroFormat("VehicleTracking", 1, _TRACKING_SCHEMA)

ARRIVAL_ORDER = ("record_ts", "log_offset", "partition_no")

SAFE_EVENT_TYPE = "Normal"
IS_UNSAFE = f"event_type != '{SAFE_EVENT_TYPE}'"


def unsafe_events(tracking: DataFrame) -> DataFrame:
    """Return records whose event type is neither null nor ``Normal`` (matched exactly)."""
    return tracking.filter(IS_UNSAFE)
