"""Row-level and aggregate column expressions."""
