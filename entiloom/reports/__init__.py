"""Read-only operational reports on a sync. Each takes DataFrames and returns a DataFrame."""
