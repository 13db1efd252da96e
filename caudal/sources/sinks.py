"""Table writes: full rebuilds, incremental appends and clustered layouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rebuild_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_incremental(df: DataFrame, path: str) -> None:
    """Insert a batch into an incremental table; rows are never updated."""
    df.write.mode("append").parquet(path)


def write_clustered(df: DataFrame, path: str, cluster_cols: Sequence[str],
                    mode: str = "append", partition_col: str | None = None) -> None:
    """Write rows sorted by `cluster_cols` (date first) within each task.

    Sorted files give narrow Parquet min/max statistics, so date and field
    filters skip row groups. The sort needs no shuffle and no sampling pass
    (a range repartition would recompute the whole input to sample it).
    `partition_col` adds directory partitions (for example a year column).
    """
    writer = df.sortWithinPartitions(*cluster_cols).write.mode(mode)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


PERIOD = "periodo"


def write_by_date(df: DataFrame, path: str, mode: str = "append", unit: str = "year",
                  cluster_cols: Sequence[str] = ("campo", "operador"), in_periods: bool = False) -> None:
    """Store rows in one folder per `unit` of `fecha`, clustered by field and operator inside it.

    The rows are shuffled by period first, so that a folder gets few files; a period that holds
    a large share of the rows is split over several tasks. `in_periods` tells that rows of one period
    are near each other already, as in landed files and in tables of such folders: each task then
    writes one file per period that it holds, without a shuffle.
    """
    rows = df.withColumn(PERIOD, F.trunc("fecha", unit))
    ((rows if in_periods else rows.hint("rebalance", PERIOD))
     .sortWithinPartitions(PERIOD, *cluster_cols).write.mode(mode).partitionBy(PERIOD).parquet(path))


def read_by_date(spark: SparkSession, path: str, start: date | None = None, end: date | None = None,
                 unit: str = "year", merge_schema: bool = False, months: Sequence[date] | None = None) -> DataFrame:
    """Rows of a table of `write_by_date` with `start <= fecha < end`; other periods are not read.

    `months`, a list of first days, limits the rows to those calendar months.
    """
    df = spark.read.option("mergeSchema", merge_schema).parquet(path)
    period = F.col(PERIOD).cast("date")
    if start is not None:
        df = df.where((period >= F.trunc(F.lit(start), unit)) & (F.col("fecha") >= F.lit(start)))
    if end is not None:
        df = df.where((period < F.lit(end)) & (F.col("fecha") < F.lit(end)))
    if months is not None:
        df = df.where(period.isin(sorted({m.replace(month=1) if unit == "year" else m for m in months}))
                      & F.trunc("fecha", "month").isin(list(months)))
    return df.drop(PERIOD)


def append_new_columns(df: DataFrame, path: str) -> DataFrame:
    """Append a batch whose schema may add columns to the table at `path`.

    Earlier rows read NULL in the added columns and no column is dropped:
    the batch is aligned by name with the stored schema and the table is
    read with schema merging.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.option("mergeSchema", "true").parquet(path)
        aligned = stored.limit(0).unionByName(df, allowMissingColumns=True)
        df = aligned.select([c for c in aligned.columns])
    df.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` holds a Parquet data file; what a failed write left behind is no table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        if name.endswith(".parquet") and "/_temporary/" not in name:
            return True
    return False
