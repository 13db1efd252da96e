"""Disk use of computations in many steps."""

import time

from pyspark.sql import functions as F

from caudal.llm.storage import short_lived_shuffles


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_shuffle_files_go_when_their_query_has_ended(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, outside = _shuffle_files(spark), spark.conf.get(setting)
    with short_lived_shuffles(spark):
        counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint()
        assert counts.count() == 7
        for _ in range(50):  # they are deleted in the background
            if not _shuffle_files(spark) - before:
                break
            time.sleep(0.1)
        assert not _shuffle_files(spark) - before
    assert spark.conf.get(setting) == outside and counts.count() == 7
