"""Readers for the Parquet tables the order system lands.

A table named ``name`` lives at ``<base_dir>/<name>.parquet``. Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def customer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records as loaded from CRM exports, copies included."""
    return read_table(spark, base_dir, "customer_records")


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines, one per ``<order>`` element of the order feed."""
    return read_table(spark, base_dir, "order_lines")


def order_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered XML order documents: ``file_path, received_at, content``."""
    return read_table(spark, base_dir, "order_feed_files")


def customer_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered customer CSV documents: ``file_path, received_at, content``."""
    return read_table(spark, base_dir, "customer_csv_files")


INPUT_TABLES = ["customer_records", "order_lines", "order_feed_files", "customer_csv_files"]
