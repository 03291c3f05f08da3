"""Shared column expressions. They run in the JVM and support both batch and streaming jobs."""
