"""Text corpus preparation for LLM training: extract, filter, deduplicate, mix and pack.

Operators take DataFrames and read only the columns listed in their docstrings. Operators that add
columns overwrite any existing column with the same name.
"""
