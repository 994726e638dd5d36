"""Shared test utilities: fixtures, synthetic tables and row-by-row reference models of the jobs."""
