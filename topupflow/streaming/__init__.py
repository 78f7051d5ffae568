"""Structured Streaming jobs that consume the message topic and keep tables up to date."""
