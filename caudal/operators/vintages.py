"""What was known when: figures as of each month of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.feeds import Feed
from caudal.functions import utc_day
from caudal.operators.silver import MONTH_GRAIN, by_month


def annual_by_vintage(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Per month of deliveries and year of production: the sum of the primary measure and the grains known.

    Of each grain, the newest delivery of a month holds from that month until another one replaces
    it. So every delivery that counts is a signed change to its year, and the changes' running sums
    are the figures: each row is read and shuffled once, however many months there are.
    """
    measures = [feed.primary, *feed.secondary]
    newest = F.max(F.struct("file_modified_at", "source_filename", *measures)).getField(feed.primary)
    held = (by_month(bronze).withColumn("vintage", F.trunc(utc_day(F.col("file_modified_at")), "month"))
            .groupBy(*MONTH_GRAIN, "vintage").agg(newest.alias("value")))
    before = F.lag("value").over(Window.partitionBy(*MONTH_GRAIN).orderBy("vintage"))
    changes = held.select("vintage", F.year("fecha").cast("bigint").alias("anio"), before.isNull().cast("bigint").alias("new"),
                          (F.col("value") - F.coalesce(before, F.lit(0).cast("decimal(28,9)"))).alias("change"))
    monthly = changes.groupBy("anio", "vintage").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    year = Window.partitionBy("anio").orderBy("vintage")
    # one row per year and month of deliveries is left, so all of them fit one window
    last = F.max("vintage").over(Window.partitionBy(F.lit(0)))
    known = monthly.select("anio", "vintage", F.sum("change").over(year).cast("decimal(38,9)").alias("oil"),
                           F.sum("new").over(year).alias("grains"),
                           F.coalesce(F.add_months(F.lead("vintage").over(year), -1), last).alias("until"))
    months = F.explode(F.sequence("vintage", "until", F.expr("interval 1 month")))
    return known.select(months.alias("vintage"), "anio", "oil", "grains")


def restatements(old: DataFrame, new: DataFrame, keys: list[str], figures: dict[str, str]) -> DataFrame:
    """Rows of `new` that `old` lacks or holds with other figures; NULL keys match NULL keys.

    `figures` maps each compared column to the name under which both values are shown.
    """
    before = old.select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(c).alias(f"old_{n}") for c, n in figures.items()], F.lit(True).alias("_known"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    equal = F.lit(True)
    for c, n in figures.items():
        equal = equal & F.col(c).eqNullSafe(F.col(f"old_{n}"))
    both = [x for c, n in figures.items() for x in (F.col(f"old_{n}"), F.col(c).alias(f"new_{n}"))]
    return (new.join(before, same, "left").where(F.col("_known").isNull() | ~equal)
            .select(*keys, F.when(F.col("_known").isNull(), "new").otherwise("restated").alias("change"), *both))
