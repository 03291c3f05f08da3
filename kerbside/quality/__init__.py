"""Data quality checks for producer output and consistency across layers."""
