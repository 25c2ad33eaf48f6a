"""Readers and writers: Parquet tables, CSV folders, stored tables and object stores."""
