"""Volumes from reported daily rates, and catalog entries proposed from production rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.feeds import DIMENSIONS, Feed
from caudal.functions import normalize_name
from caudal.operators.silver import latest_delivery
from caudal.session import shared_root


def current_rates(bronze: DataFrame, feed: Feed) -> DataFrame:
    """One daily rate per grain with normalised names, from its newest delivery.

    Gas counts with its nitrogen, oil by its primary measure alone.
    """
    newest = latest_delivery(bronze.withColumns({c: normalize_name(c) for c in DIMENSIONS}), feed)
    rate = F.col(feed.primary)
    if feed.domain == "gas":
        rate = rate + F.coalesce(F.col("nitrogeno_mmpcd"), F.lit(0).cast("decimal(28,9)"))
    return newest.select("fecha", *DIMENSIONS, rate.alias("rate"))


def monthly_volumes(rates: DataFrame, keys: list[str]) -> DataFrame:
    """Volume per `keys` and month: the mean rate times the days of the month.

    So one report or many cover a month once. A row without a field is a field of its own;
    such rows of one month come as one volume, the sum of theirs. `keys` must hold `campo`.
    """
    by_month = rates.groupBy(*keys, F.trunc("fecha", "month").alias("month")).agg(
        F.sum("rate").cast("double").alias("total"), F.count("*").alias("reports"))
    rate = F.when(F.col("campo").isNull(), F.col("total")).otherwise(F.col("total") / F.col("reports"))
    return by_month.select(*keys, "month", (rate * F.day(F.last_day("month"))).alias("volume"))


def annual_volumes(rates: dict[str, DataFrame]) -> DataFrame:
    """Volumes per year and operator, one column per feed; NULL where a feed has none."""
    parts = None
    for domain, df in rates.items():
        part = monthly_volumes(df, ["campo", "operador"]).select(
            F.year("month").cast("bigint").alias("anio"), "operador",
            *[F.when(F.lit(d == domain), F.col("volume")).alias(f"{d}_volume") for d in rates])
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("anio", "operador").agg(*[F.sum(f"{d}_volume").alias(f"{d}_volume") for d in rates])


def propose_entries(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """A catalog entry for every field of `rows` that `catalog` lacks under any spelling.

    Basin and location are each the most frequent one of the field's rows, the first in code point
    order on a tie. Rows are counted per spelling, once, and that table is stored: a field with
    many rows is combined before every shuffle, and names are normalised once per spelling.
    """
    shared_root(rows.sparkSession)  # checkpoint folder for the counted spellings
    names = ["campo", "cuenca", "ubicacion"]
    span = [F.min("first_fecha").alias("first_fecha"), F.max("last_fecha").alias("last_fecha")]
    spelled = rows.where("campo is not null").groupBy(*names).agg(
        F.count("*").alias("rows"), F.min("fecha").alias("first_fecha"), F.max("fecha").alias("last_fecha")).checkpoint()
    places = (spelled.withColumns({c: normalize_name(c) for c in names}).where("campo is not null")
              .groupBy(*names).agg(F.sum("rows").alias("rows"), *span))
    known = catalog.select(normalize_name("campo").alias("campo")).where("campo is not null").distinct()
    missing = places.join(known, "campo", "left_anti")

    out = missing.groupBy("campo").agg(F.sum("rows").cast("bigint").alias("rows"), *span)
    for c in ("cuenca", "ubicacion"):
        counted = missing.where(F.col(c).isNotNull()).groupBy("campo", c).agg(F.sum("rows").alias("n"))
        out = out.join(counted.groupBy("campo").agg(F.min_by(c, F.struct(-F.col("n"), F.col(c))).alias(c)), "campo", "left")
    return out.select("campo", "cuenca", "ubicacion", "rows", "first_fecha", "last_fecha")
