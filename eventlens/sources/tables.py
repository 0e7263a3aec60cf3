"""Batch reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ["product_events", "event_messages", "products", "price_changes", "ip_ranges", "metric_points"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding one Parquet file per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Batch scan of the event table at ``path``; ``delta`` where installed."""
    return spark.read.format(format).load(path)
