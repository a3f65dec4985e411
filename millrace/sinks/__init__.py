"""Idempotent sinks for topics, tables, archives and files, so batches are safe to retry."""
