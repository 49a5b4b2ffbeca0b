"""Quarantine invalid rows with a rejection reason instead of silently dropping them."""

from pyspark.sql import Column, DataFrame

from gridloom.sources.folders import replace_table


def quarantine_invalid_rows(df: DataFrame, reason: Column, path: str) -> DataFrame:
    """Write invalid rows to a Parquet quarantine table and return the valid rows.

    ``reason`` is null for valid rows. For invalid rows it is a short string, which is stored in the
    ``reason`` column.
    """
    replace_table(df.filter(reason.isNotNull()).withColumn("reason", reason), path)
    return df.filter(reason.isNull())
