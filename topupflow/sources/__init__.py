"""Readers for the archive, the message topic, the log folder and the province dictionary."""
