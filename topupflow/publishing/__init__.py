"""Publish reports and streaming totals to existing tables owned and read by other systems."""
