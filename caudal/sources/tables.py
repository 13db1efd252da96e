"""Read the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.feeds import Feed

TABLES = ("oil_raw", "gas_raw", "file_inventory", "file_manifest", "run_log", "field_catalog")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Raw text lines of a feed as landed, with the file that held each line."""
    return read_table(spark, root, f"{feed.domain}_raw")
