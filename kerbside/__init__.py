"""Kerbside: trip-event ingestion, bronze/silver/gold tables and ride analytics on Spark."""

__version__ = "0.1.0"
