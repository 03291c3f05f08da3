"""Models trained on ride data. Each is persisted as a small table and read back for scoring."""
