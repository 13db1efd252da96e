"""Production reports over the unified table and the summaries.

Windows in this module are partitioned by field or basin over monthly
rows, so each window partition holds at most one row per calendar month of
history, however many raw rows a field has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.feeds import GRAIN
from caudal.functions.joins import broadcast_if_small
from caudal.operators.gold import SUM_TYPE, calendar_keys


def month_index(anio: F.Column, mes: F.Column) -> F.Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return anio * 12 + (mes - 1)


def month_start(index: F.Column) -> F.Column:
    """First day of the month with the given month index."""
    return F.make_date((F.floor(index / 12)).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM_TYPE)


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def field_monthly_production(unified: DataFrame) -> DataFrame:
    """Oil, gas and condensate per month, basin, location, field and operator.

    A group lies within one month, so its reported days are the bits set by its rows' days.
    """
    keys = ["anio", "mes", "cuenca", "ubicacion", "campo", "operador"]
    days = F.bit_count(F.bit_or(F.expr("shiftleft(1, day(fecha) - 1)")))
    return calendar_keys(unified).groupBy(*keys).agg(
        _sum("petroleo_mbd").alias("oil"), _sum("produccion_gas_total_mmpcd").alias("gas"), _sum("condensado_mbd").alias("condensate"),
        days.cast("bigint").alias("reported_days"), F.count("*").cast("bigint").alias("rows"))


def oil_month(unified: DataFrame) -> DataFrame:
    """Oil per field and month (all operators, basins and locations); NULL months left out."""
    return (calendar_keys(unified).where(F.col("campo").isNotNull())
            .groupBy("campo", "anio", "mes").agg(_sum("petroleo_mbd").alias("oil_month"))
            .where(F.col("oil_month").isNotNull()))


def field_production_span(unified: DataFrame) -> DataFrame:
    """First and last date, months reported, operators and totals per field.

    Rows are first combined per field, operator and year, with one bit for each month reported.
    """
    span = [F.min("first_fecha").alias("first_fecha"), F.max("last_fecha").alias("last_fecha"),
            _sum("total_oil").alias("total_oil"), _sum("total_gas").alias("total_gas")]
    years = calendar_keys(unified).where(F.col("campo").isNotNull()).groupBy("campo", "operador", "anio").agg(
        F.min("fecha").alias("first_fecha"), F.max("fecha").alias("last_fecha"), F.bit_or(F.expr("shiftleft(1, month(fecha))")).alias("months"),
        _sum("petroleo_mbd").alias("total_oil"), _sum("produccion_gas_total_mmpcd").alias("total_gas"))
    per_year = years.groupBy("campo", "anio").agg(F.bit_or("months").alias("months"), F.collect_set("operador").alias("operators"), *span)
    return per_year.groupBy("campo").agg(
        F.sum(F.bit_count("months")).cast("bigint").alias("months_reported"),
        F.size(F.array_distinct(F.flatten(F.collect_set("operators")))).cast("bigint").alias("operators"), *span).select(
        "campo", "first_fecha", "last_fecha", "months_reported", "operators", "total_oil", "total_gas")


def reporting_gaps(unified: DataFrame) -> DataFrame:
    """Runs of calendar months without a report between a field's first and last report."""
    months = (calendar_keys(unified).where(F.col("campo").isNotNull())
              .select("campo", month_index(F.col("anio"), F.col("mes")).alias("m")).distinct())
    w = Window.partitionBy("campo").orderBy("m")
    gaps = months.withColumn("prev", F.lag("m").over(w)).where(F.col("m") - F.col("prev") > 1)
    return gaps.select("campo", month_start(F.col("prev") + 1).alias("gap_start"),
                       month_start(F.col("m") - 1).alias("gap_end"),
                       (F.col("m") - F.col("prev") - 1).cast("int").alias("months_missing"))


def gas_oil_ratio_monthly(unified: DataFrame) -> DataFrame:
    """Monthly gas-to-oil ratio per field."""
    out = (calendar_keys(unified).where(F.col("campo").isNotNull())
           .groupBy("campo", "anio", "mes")
           .agg(_sum("petroleo_mbd").alias("oil"),
                _sum("gas_natural_sin_nitrogeno_mmpcd").alias("gas")))
    return out.withColumn("gor", _ratio(F.col("gas"), F.col("oil")))


def basin_year_over_year(annual: DataFrame) -> DataFrame:
    """Oil per basin and year with the previous year's oil and the relative change."""
    per_year = annual.groupBy("cuenca", "anio").agg(_sum("total_petroleo_anual").alias("oil"))
    w = Window.partitionBy("cuenca").orderBy("anio")
    prev_year, prev_oil = F.lag("anio").over(w), F.lag("oil").over(w)
    out = per_year.withColumn("prev_oil", F.when(prev_year == F.col("anio") - 1, prev_oil))
    # decimal(37,9) operands keep the difference exact at nine decimals
    diff = F.col("oil").cast("decimal(37,9)") - F.col("prev_oil").cast("decimal(37,9)")
    return out.withColumn("change", _ratio(diff, F.col("prev_oil")))


def feed_match_by_year(unified: DataFrame) -> DataFrame:
    """Matched, oil-only and gas-only unified rows, and rows with a NULL key, per year."""
    oil = F.col("petroleo_mbd").isNotNull()
    gas = F.col("gas_natural_sin_nitrogeno_mmpcd").isNotNull()
    null_key = F.lit(False)
    for c in ("cuenca", "ubicacion", "campo", "operador"):
        null_key = null_key | F.col(c).isNull()
    return calendar_keys(unified).groupBy("anio").agg(
        F.count_if(oil & gas).cast("bigint").alias("matched"),
        F.count_if(oil & ~gas).cast("bigint").alias("oil_only"),
        F.count_if(~oil & gas).cast("bigint").alias("gas_only"),
        F.count_if(null_key).cast("bigint").alias("null_key_rows"))


def revised_value_changes(typed_oil: DataFrame) -> DataFrame:
    """Grains whose oil value differs between deliveries.

    A grain's smallest and greatest value tell whether it was revised; files and values are
    then counted for revised grains only, as distinct counts multiply the rows they shuffle.
    """
    revised = (typed_oil.groupBy(*GRAIN).agg(F.min("petroleo_mbd").alias("_low"), F.max("petroleo_mbd").alias("_high"))
               .where("_low < _high").select(*[F.col(c).alias(f"_{c}") for c in GRAIN]))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GRAIN])
    return (typed_oil.join(broadcast_if_small(revised), same, "left_semi").groupBy(*GRAIN).agg(
        F.count_distinct("source_filename").cast("bigint").alias("files"),
        F.count_distinct("petroleo_mbd").cast("bigint").alias("values"),
        F.min("petroleo_mbd").alias("min_value"), F.max("petroleo_mbd").alias("max_value")))


def robust_outlier_months(monthly_oil: DataFrame, min_months: int = 12,
                          threshold: float = 5.0) -> DataFrame:
    """Field-months whose robust z-score (median and MAD) exceeds the threshold.

    Median and MAD are exact percentiles per field; a field holds at most one
    value per calendar month, which bounds what each group keeps in memory.
    """
    x = F.col("oil_month").cast("double")
    stats = (monthly_oil.groupBy("campo")
             .agg(F.count("*").alias("n"), F.median(x).alias("median"))
             .where(F.col("n") >= min_months))
    dev = monthly_oil.join(stats, "campo").withColumn("dev", F.abs(x - F.col("median")))
    mad = dev.groupBy("campo").agg(F.median("dev").alias("mad"))
    z = dev.join(mad, "campo").where(F.col("mad") > 0).withColumn(
        "robust_z", (x - F.col("median")) / (F.lit(1.4826) * F.col("mad")))
    return (z.where(F.abs(F.col("robust_z")) > threshold)
            .select("campo", "anio", "mes", "oil_month", "median", "mad", "robust_z"))


def operator_takeovers(unified: DataFrame) -> DataFrame:
    """Months in which a new operator appears on a field while an earlier one leaves.

    A field's operators of one month are a short list, which is compared with the list of
    the field's previous reported month. Repeats are dropped before a field's rows meet in one task.
    """
    reported = (calendar_keys(unified).where(F.col("campo").isNotNull() & F.col("operador").isNotNull())
                .select("campo", "anio", "mes", "operador").distinct())
    months = reported.repartition("campo").groupBy("campo", "anio", "mes").agg(F.collect_list("operador").alias("now"))
    before = F.lag("now").over(Window.partitionBy("campo").orderBy("anio", "mes"))
    changed = months.withColumn("before", before).where(F.size(F.array_except("before", "now")) > 0)
    return changed.select("campo", "anio", "mes", F.explode(F.array_except("now", "before")).alias("new_operator"),
                          F.size("before").cast("bigint").alias("previous_operators"))


def share_by_year(annual: DataFrame, key: str) -> DataFrame:
    """Each `key` value's share of national oil per year."""
    per = annual.groupBy("anio", key).agg(_sum("total_petroleo_anual").alias("oil"))
    national = annual.groupBy("anio").agg(_sum("total_petroleo_anual").alias("national"))
    out = per.where(F.col("oil").isNotNull()).join(national, "anio")
    return out.select("anio", key, "oil", _ratio(F.col("oil"), F.col("national")).alias("share"))


def top_fields_by_year(unified: DataFrame, k: int = 10) -> DataFrame:
    """The `k` largest oil fields of each year (local top-k before the shuffle)."""
    per = (calendar_keys(unified).where(F.col("campo").isNotNull())
           .groupBy("anio", "campo").agg(_sum("petroleo_mbd").alias("oil"))
           .where(F.col("oil").isNotNull()))
    w = Window.partitionBy("anio").orderBy(F.col("oil").desc(), F.col("campo").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("anio", F.col("rank").cast("int"), "campo", "oil")


def field_cumulative_production(monthly_oil: DataFrame) -> DataFrame:
    """Running cumulative oil of each field, month by month."""
    m = month_index(F.col("anio"), F.col("mes"))
    w = Window.partitionBy("campo").orderBy(m).rowsBetween(Window.unboundedPreceding, 0)
    return monthly_oil.withColumn("oil_cumulative", F.sum("oil_month").over(w).cast(SUM_TYPE))


def rolling_12_month_oil(monthly_oil: DataFrame) -> DataFrame:
    """Trailing twelve calendar months of oil per field, and how many were reported."""
    m = month_index(F.col("anio"), F.col("mes"))
    w = Window.partitionBy("campo").orderBy(m).rangeBetween(-11, 0)
    return monthly_oil.select("campo", "anio", "mes",
                              F.sum("oil_month").over(w).cast(SUM_TYPE).alias("oil_12m"),
                              F.count("*").over(w).cast("int").alias("months_reported"))


def grain_duplicates(unified: DataFrame) -> DataFrame:
    """Grain tuples (NULLs grouped together) that occur more than once."""
    return (unified.groupBy(*GRAIN).agg(F.count("*").cast("bigint").alias("n"))
            .where(F.col("n") > 1))


def catalog_duplicate_fields(catalog: DataFrame) -> DataFrame:
    """Catalog fields listed more than once, and their distinct (basin, location) pairs."""
    return (catalog.where(F.col("campo").isNotNull()).groupBy("campo").agg(
        F.count("*").cast("bigint").alias("n"),
        F.count_distinct(F.struct("cuenca", "ubicacion")).cast("bigint").alias("variants"))
        .where(F.col("n") > 1))


def catalog_coverage_by_year(conformed: DataFrame) -> DataFrame:
    """Share of unified rows per year whose field is in the catalog."""
    out = calendar_keys(conformed).groupBy("anio").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(F.col("in_catalog")).cast("bigint").alias("in_catalog"))
    return out.withColumn("coverage", _ratio(F.col("in_catalog"), F.col("rows")))


def liquids_balance_by_year(typed_oil: DataFrame) -> DataFrame:
    """Per year, how often reported liquids equal oil plus condensate (NULL condensate as 0).

    Rows without a liquids value are left out; `max_abs_gap` is the largest
    absolute difference between liquids and oil plus condensate.
    """
    expected = F.col("petroleo_mbd") + F.coalesce(F.col("condensado_mbd"), F.lit(0).cast("decimal(28,9)"))
    gap = F.abs(F.col("liquidos_mbd") - expected)
    rows = calendar_keys(typed_oil.where(F.col("liquidos_mbd").isNotNull()))
    return rows.groupBy("anio").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(gap == 0).cast("bigint").alias("balanced"),
        F.count_if(gap != 0).cast("bigint").alias("unbalanced"),
        F.max(gap).cast(SUM_TYPE).alias("max_abs_gap"))
