"""Composite jobs: the response-log ingest and the season-stats refresh."""
