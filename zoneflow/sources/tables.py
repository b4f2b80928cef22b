"""Input tables stored as one Parquet dataset per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a registered table by name, partition column included."""
    return spark.table(name)
