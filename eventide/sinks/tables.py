"""Parquet result tables.

A job's result is written once and handed on as a fresh scan of the written
files. That cuts the lineage (a lost executor never forces a recompute from
the raw feed) and lets later readers prune partitions and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a scan of what was written.

    ``partition_by`` routes rows into one folder per value in the same pass,
    which is how a job writes several outputs (valid rows and rejects, or one
    folder per route) without scanning its input twice.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Scan a table written from ``df`` with ``df``'s schema and column order."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
