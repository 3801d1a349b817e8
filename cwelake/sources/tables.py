"""Reading the input tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
