"""Batch and streaming sources for tables, topics, landing-zone files and databases."""
