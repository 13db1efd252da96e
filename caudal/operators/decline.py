"""Exponential decline fits and forecasts of field oil production.

The fit of ln(oil) = a + b t is ordinary least squares computed from
per-field sums in two aggregation passes (means, then centred moments), so
it runs as plain grouped aggregations with no per-field Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.analytics import month_index


def decline_fit(monthly_oil: DataFrame, min_months: int = 12) -> DataFrame:
    """Initial rate exp(a), monthly decline -b and r2 per field with enough positive months."""
    pts = (monthly_oil.where(F.col("oil_month") > 0)
           .select("campo", month_index(F.col("anio"), F.col("mes")).alias("m"),
                   F.ln(F.col("oil_month").cast("double")).alias("y")))
    means = pts.groupBy("campo").agg(
        F.count("*").alias("months"), F.min("m").alias("m0"), F.avg("m").alias("mm"),
        F.avg("y").alias("my"), F.min("y").alias("ylo"), F.max("y").alias("yhi"))
    means = means.where(F.col("months") >= min_months)
    moments = pts.join(means, "campo").groupBy("campo", "months", "m0", "mm", "my", "ylo", "yhi").agg(
        F.sum((F.col("m") - F.col("mm")) * (F.col("y") - F.col("my"))).alias("sty"),
        F.sum((F.col("m") - F.col("mm")) ** 2).alias("stt"),
        F.sum((F.col("y") - F.col("my")) ** 2).alias("syy"))
    b = F.col("sty") / F.col("stt")
    a = F.col("my") - b * (F.col("mm") - F.col("m0"))
    r2 = F.when(F.col("ylo") != F.col("yhi"),
                F.col("sty") * F.col("sty") / (F.col("stt") * F.col("syy")))
    return moments.select("campo", F.col("months").cast("bigint"), F.exp(a).alias("initial_rate"),
                          (-b).alias("decline_rate"), r2.alias("r2"),
                          F.col("m0").alias("first_month"))


def forecast(monthly_oil: DataFrame, horizon: int = 12, min_months: int = 12) -> DataFrame:
    """Oil of the `horizon` months after each field's last reported month.

    Fields with a decline fit follow it; others carry the mean of the months
    reported in their last twelve calendar months forward. Each field yields exactly `horizon` rows.
    """
    m = month_index(F.col("anio"), F.col("mes"))
    last = monthly_oil.groupBy("campo").agg(F.max(m).alias("last_m"))
    recent = (monthly_oil.join(last, "campo").where(m > F.col("last_m") - 12)
              .groupBy("campo").agg(F.avg(F.col("oil_month").cast("double")).alias("level")))
    fit = decline_fit(monthly_oil, min_months)
    base = last.join(recent, "campo").join(fit, "campo", "left")
    steps = base.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("last_m") + F.col("h")
    by_fit = F.col("initial_rate") * F.exp(-F.col("decline_rate") * (target - F.col("first_month")))
    return steps.select(
        "campo", F.floor(target / 12).cast("bigint").alias("anio"),
        (target % 12 + 1).cast("bigint").alias("mes"), F.col("h").cast("int").alias("horizon"),
        F.when(F.col("initial_rate").isNotNull(), by_fit).otherwise(F.col("level")).alias("forecast_oil"),
        F.when(F.col("initial_rate").isNotNull(), F.lit("exponential_decline"))
        .otherwise(F.lit("recent_mean")).alias("method"))
