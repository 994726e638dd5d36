"""Source partitioning strategies and partition filters."""
