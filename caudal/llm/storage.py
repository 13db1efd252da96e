"""Stored intermediate tables of one computation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from caudal.session import fresh_folder


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder under the shared root, removed at the end of the block.

    What leaves the block must no longer read the folder, for example after `checkpoint()`.
    """
    folder = fresh_folder(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, the shuffle files of a query go as soon as it has ended.

    Otherwise they stay until the driver collects its garbage, and those of many steps add up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
