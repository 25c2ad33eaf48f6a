"""Cab trip analytics on Apache Spark: cleaning, reporting, loading, streaming and models."""

__version__ = "0.1.0"
