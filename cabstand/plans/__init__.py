"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

A plan only handles orchestration: it reads the tables and dates that its analysis needs and applies
the standard report's limits. If a plan has a SQL equivalent, it is in ``sql/<plan>.sql``.
"""
