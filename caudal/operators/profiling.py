"""Profiles of the raw feeds: date forms, failed values per file, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.parsing import trim_space

from caudal.feeds import Feed
from caudal.functions import date_class, normalize_name, parse_date, parse_decimal


def date_format_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw date texts counted by the form they take."""
    return (raw.groupBy(date_class("fecha").alias("date_class")).agg(F.count("*").alias("rows"))
            .select(F.lit(feed.domain).alias("domain"), "date_class", "rows"))


def invalid_values_per_file(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per file: raw lines, bad dates, bad primary values, dropped, loaded, lost secondaries."""
    bad_date = parse_date("fecha").isNull()
    bad_primary = parse_decimal(feed.primary).isNull()
    dropped = bad_date | bad_primary
    lost = F.lit(False)
    for m in feed.secondary:
        lost = lost | (F.col(m).isNotNull() & parse_decimal(m).isNull())
    out = raw.groupBy("source_filename").agg(
        F.count("*").alias("raw_rows"), F.count_if(bad_date).alias("bad_date"),
        F.count_if(bad_primary).alias("bad_primary"), F.count_if(dropped).alias("dropped_rows"),
        F.count_if(~dropped & lost).alias("lost_secondary"))
    return out.select(F.lit(feed.domain).alias("domain"), "source_filename", "raw_rows",
                      "bad_date", "bad_primary", "dropped_rows",
                      (F.col("raw_rows") - F.col("dropped_rows")).alias("loaded_rows"),
                      "lost_secondary")


def raw_column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Per raw column: rows, NULLs, blanks and distinct non-NULL values.

    The table is unpivoted to (column, value) so that one grouped
    aggregation with map-side combining counts every column's distinct
    values, rather than one distinct aggregate per column.
    """
    cols = raw.columns
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = raw.select(F.expr(f"stack({len(cols)}, {stack}) as (column_name, value)"))
    per_value = long.groupBy("column_name", "value").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("value").isNotNull() & (trim_space("value") == "")).alias("blank"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum("blank").cast("bigint").alias("blank_count"),
        F.count("value").cast("bigint").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "null_count",
             "blank_count", "distinct_values")


def name_spellings(raws: list[DataFrame], columns: list[str]) -> DataFrame:
    """Distinct non-NULL raw values of the name columns with their normalised form."""
    long = None
    for raw in raws:
        stack = ", ".join(f"'{c}', {c}" for c in columns)
        part = raw.select(F.expr(f"stack({len(columns)}, {stack}) as (column_name, raw_value)"))
        long = part if long is None else long.unionByName(part)
    return (long.where(F.col("raw_value").isNotNull()).distinct()
            .withColumn("normalized", normalize_name("raw_value")))


def field_name_variants(raws: list[DataFrame]) -> DataFrame:
    """Normalised field names with two or more raw spellings, and their raw rows."""
    per_value = None
    for raw in raws:
        part = (raw.where(F.col("campo").isNotNull()).groupBy("campo")
                .agg(F.count("*").alias("n")))
        per_value = part if per_value is None else per_value.unionByName(part)
    per_value = per_value.groupBy("campo").agg(F.sum("n").alias("n"))
    return (per_value.withColumn("normalized", normalize_name("campo"))
            .groupBy("normalized").agg(F.count("*").cast("bigint").alias("spellings"),
                                       F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("normalized").isNotNull() & (F.col("spellings") >= 2)))
