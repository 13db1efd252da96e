"""CSV files read by Spark's own reader: staging scans with detected types and the field catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed, lower-cased, inner white space as '_'."""
    return df.toDF(*[re.sub(r"\s+", "_", c.strip()).lower() for c in df.columns])


def scan_inferred_csv(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """A CSV folder with detected column types, as a staging view for reconciliation.

    Type detection reads the data (or a `sampling_ratio` share of it) once
    before the scan; dates in day/month/year form are recognised.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("samplingRatio", sampling_ratio).option("dateFormat", "d/M/yyyy")
            .csv(path).withColumn("source_filename", F.col("_metadata.file_path")))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The field catalog CSV (basin, location, field), values as text.

    A UTF-8 byte-order mark before the header is dropped by the reader, so the
    first column is named `cuenca`, not '\\ufeffcuenca'.
    """
    df = (spark.read.option("header", True).option("encoding", "UTF-8")
          .schema("cuenca string, ubicacion string, campo string").option("enforceSchema", False)
          .csv(path))
    return df
