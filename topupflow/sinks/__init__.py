"""Idempotent sinks: retrying a write never duplicates rows."""
