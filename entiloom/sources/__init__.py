"""Data sources: Spark tables and files, SQL databases and custom connectors."""
