"""Sensor message jobs: validation, error logging and time-series storage."""
