"""Polling, log-based and outbox change data capture (CDC) from a customer database."""
