"""Approximate aggregates for cheap monitoring at scale.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
combined map-side, so a heavy operator or basin never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_fields_per_operator(typed_oil: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and an estimate of distinct fields per operator."""
    return (typed_oil.where(F.col("operador").isNotNull()).groupBy("operador").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.approx_count_distinct("campo", relative_sd).cast("double").alias("fields_estimate")))


def approx_quantiles_by_basin(typed_oil: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of oil values per basin.

    Each estimate is a value of the basin whose rank is within n / accuracy
    of the exact rank.
    """
    q = F.percentile_approx("petroleo_mbd", list(QUANTILES), accuracy)
    out = (typed_oil.where(F.col("cuenca").isNotNull()).groupBy("cuenca")
           .agg(F.count("*").cast("bigint").alias("n"), q.alias("q")))
    return out.select("cuenca", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
