"""Data sources and sinks: topics, input files and tables."""
