"""Load validation: reconciliation of staging and bronze, and spot checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.feeds import Feed


def reconcile_load(staging: DataFrame, feed: Feed) -> DataFrame:
    """Row counts, date range and NULL counts of staging against bronze.

    Bronze is staging filtered to rows with a date and a primary measure,
    so both sides are computed in one aggregation pass over staging.
    """
    kept = F.col("fecha").isNotNull() & F.col(feed.primary).isNotNull()
    aggs = [F.count("*").alias("s_rows"), F.count_if(kept).alias("b_rows"),
            F.min("fecha").alias("s_min"), F.max("fecha").alias("s_max"),
            F.min(F.when(kept, F.col("fecha"))).alias("b_min"),
            F.max(F.when(kept, F.col("fecha"))).alias("b_max")]
    for m in feed.measures:
        aggs += [F.count_if(F.col(m).isNull()).alias(f"s_null_{m}"),
                 F.count_if(kept & F.col(m).isNull()).alias(f"b_null_{m}")]
    wide = staging.agg(*aggs)
    metrics = [("rows", "s_rows", "b_rows"), ("min_fecha", "s_min", "b_min"),
               ("max_fecha", "s_max", "b_max")]
    metrics += [(f"null_{m}", f"s_null_{m}", f"b_null_{m}") for m in feed.measures]

    def text(c: str) -> str:
        return f"cast({c} as string)"

    stack = ", ".join(f"'{name}', {text(s)}, {text(b)}" for name, s, b in metrics)
    long = wide.select(F.expr(f"stack({len(metrics)}, {stack}) as (metric, staging_value, bronze_value)"))
    return long.withColumn("matches", F.col("staging_value").eqNullSafe(F.col("bronze_value")))


def unpivot_measures(df: DataFrame, measures: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (row, measure): the kept columns, measure_name and value."""
    stack = ", ".join(f"'{m}', {m}" for m in measures)
    return df.select(*keep, F.expr(f"stack({len(measures)}, {stack}) as (measure_name, value)"))


def negative_measures(typed: DataFrame, feed: Feed, limit: int = 50) -> DataFrame:
    """Up to `limit` negative measure values of a feed, in a fixed order (top-k)."""
    keys = ["fecha", "cuenca", "ubicacion", "campo", "operador", "source_filename"]
    values = unpivot_measures(typed, feed.measures, keys).where(F.col("value") < 0)
    order = [F.col(c).asc_nulls_first() for c in (*keys, "measure_name", "value")]
    return (values.orderBy(*order).limit(limit)
            .select(F.lit(feed.domain).alias("domain"), *keys, "measure_name", "value"))


def smallest_positive(typed: DataFrame, measures: Sequence[str], k: int = 20) -> DataFrame:
    """The `k` smallest positive values of each measure, ranked without gaps.

    Each task keeps the first `k` rows of a measure as it reads them; nothing is sorted or shuffled in full.
    """
    from pyspark.sql import Window
    keep = ["fecha", "campo", "operador", "source_filename"]
    order = [F.col("value").asc(), *[F.col(c).asc_nulls_first() for c in keep]]
    firsts = [unpivot_measures(typed, [m], keep).where(F.col("value") > 0).orderBy(*order).limit(k) for m in measures]
    ranked = reduce(DataFrame.unionByName, firsts).withColumn(
        "rank", F.row_number().over(Window.partitionBy("measure_name").orderBy(*order)))
    return ranked.select("measure_name", F.col("rank").cast("int"), "value", *keep)


def historical_sample(typed: DataFrame, feed: Feed, before: date = date(1975, 1, 1),
                      limit: int = 10) -> DataFrame:
    """The first `limit` rows dated before `before`, in a fixed order."""
    cols = ["fecha", "cuenca", "ubicacion", "campo", "operador", "source_filename",
            feed.primary, *feed.secondary]
    return (typed.where(F.col("fecha") < F.lit(before)).select(*cols)
            .orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(limit))


def balance_files(claimed: DataFrame, raw: DataFrame, bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per claimed file, its raw lines against the rows stored for it in bronze, quarantine and manifest.

    `claimed` holds the run's committed manifest rows; the other tables are counted per `source_filename`.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("source_filename").agg(F.count("*").alias(name))

    out = claimed.select("domain", "source_filename", F.coalesce("row_count_loaded", F.lit(0)).cast("bigint").alias("manifest_rows"))
    for df, name in ((raw, "raw_lines"), (bronze, "stored_rows"), (quarantine, "quarantined_rows")):
        out = out.join(counted(df, name), "source_filename", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return out.select("domain", "source_filename", "raw_lines", "stored_rows", "quarantined_rows", "manifest_rows",
                      ((F.col("raw_lines") == F.col("stored_rows") + F.col("quarantined_rows"))
                       & (F.col("stored_rows") == F.col("manifest_rows"))).alias("complete"))
