"""Column functions for timestamps, numbers, JSON documents and name trigrams."""
