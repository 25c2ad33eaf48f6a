"""Structured Streaming jobs that ingest trip files from landing directories."""
