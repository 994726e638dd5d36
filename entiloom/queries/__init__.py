"""Predefined jobs over a folder of exported tables; each is a function of ``(spark, folder)``.

The folder contains one ``<table>.parquet`` per table and is treated as read-only. A job that
modifies tables runs in a new workspace under ``spark.checkpoint.dir``, seeded from the exported
tables, and returns what it wrote there. If a job can be expressed in SQL, ``sql/<job>.sql`` holds
the equivalent DuckDB query, and the tests compare the two results.
"""
