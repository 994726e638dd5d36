"""Preserve a caller's columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Give every column of ``df`` a temporary name to avoid collisions, and append ``working_columns``."""
    return df.select("*", *working_columns.values()).toDF(
        *(f"aside_{i}" for i in range(len(df.columns))), *working_columns
    )


def restore_columns(original_df: DataFrame) -> list[Column]:
    """Return expressions that alias the columns stashed from ``original_df`` back to their original names."""
    return [col(f"aside_{i}").alias(name) for i, name in enumerate(original_df.columns)]
