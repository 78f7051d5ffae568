"""Scheduled jobs that read logs or the archive and maintain tables."""
