"""Batch jobs that write output: the report, CSV ingestion and incremental loads."""
