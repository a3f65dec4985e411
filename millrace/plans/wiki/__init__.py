"""Jobs for a multi-wiki recent changes feed, delivered as server-sent events."""
