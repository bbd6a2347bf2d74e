"""DataFrame operators of the ingest, the stored tables and the analytics."""
