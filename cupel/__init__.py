"""Validated bronze, silver and gold tables from CSV files and change feeds, on plain Apache Spark."""

__version__ = "0.1.0"
