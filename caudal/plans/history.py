"""Figures over time: how deliveries changed them, and published tables brought up to date."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.feeds import FEEDS, OIL, Feed
from caudal.functions import timestamp_literal
from caudal.functions.joins import broadcast_if_small
from caudal.operators import bronze, gold, silver
from caudal.operators.vintages import annual_by_vintage, restatements
from caudal.plans.loads import NOW, RUN_ID, read_bronze
from caudal.plans.reports import MONTHLY_SUMMARY_DEDUPLICATED_SQL
from caudal.plans.sql import LAYERS_CTE
from caudal.plans.warehouse import Warehouse
from caudal.session import use_utc
from caudal.sources.sinks import rebuild_table, write_by_date
from caudal.sources.tables import raw_lines, read_table

ANNUAL_OIL_BY_VINTAGE_SQL = f"""with {LAYERS_CTE},
listed as (select t.*, i.updated, date_trunc('month', i.updated)::date as v from oil_typed t join file_inventory i on i.uri = t.source_filename),
vintages as (select unnest(generate_series(min(v), max(v), interval 1 month))::date as vintage from listed),
ranked as (select vintage, fecha, petroleo_mbd, row_number() over (
    partition by vintage, fecha, cuenca, ubicacion, campo, operador order by updated desc, source_filename desc,
    petroleo_mbd desc nulls last, liquidos_mbd desc nulls last, condensado_mbd desc nulls last) as rn
  from vintages join listed on v <= vintage)
select vintage, year(fecha)::bigint as anio, sum(petroleo_mbd)::decimal(38,9) as oil, count(*)::bigint as grains
from ranked where rn = 1 group by all"""


def listed_files(spark: SparkSession, data: str) -> DataFrame:
    """Every listed file with its time of delivery."""
    return read_table(spark, data, "file_inventory").select(
        F.col("uri").alias("source_filename"), F.col("updated").alias("file_modified_at"))


def annual_oil_by_vintage(spark: SparkSession, data: str) -> DataFrame:
    """Each year's oil as it was known at the end of every month of deliveries."""
    use_utc(spark)
    lines = bronze.restrict_to_claimed(raw_lines(spark, data, OIL), broadcast_if_small(listed_files(spark, data)))
    return annual_by_vintage(bronze.typed_rows(lines, OIL, carry=("file_modified_at",)), OIL)


# ---------------------------------------------------------------- restated monthly figures

MONTH = ["anio", "mes"]
FIGURES = {"total_petroleo_mes": "oil", "total_gas_mes": "gas", "total_condensado_mes": "condensate"}

_OLD = MONTHLY_SUMMARY_DEDUPLICATED_SQL.replace(
    "file_inventory", "(select * from file_inventory where updated <= TIMESTAMPTZ '2025-06-01 12:00:00+00')")
RESTATED_MONTHLY_FIGURES_SQL = f"""with old as ({_OLD}), new as ({MONTHLY_SUMMARY_DEDUPLICATED_SQL})
select n.anio, n.mes, n.cuenca, n.ubicacion, n.operador, case when o.anio is null then 'new' else 'restated' end as change,
  o.total_petroleo_mes as old_oil, n.total_petroleo_mes as new_oil, o.total_gas_mes as old_gas, n.total_gas_mes as new_gas,
  o.total_condensado_mes as old_condensate, n.total_condensado_mes as new_condensate
from new n left join old o on o.anio = n.anio and o.mes = n.mes and o.cuenca is not distinct from n.cuenca
  and o.ubicacion is not distinct from n.ubicacion and o.operador is not distinct from n.operador
where o.anio is null or o.total_petroleo_mes is distinct from n.total_petroleo_mes
  or o.total_gas_mes is distinct from n.total_gas_mes or o.total_condensado_mes is distinct from n.total_condensado_mes"""


def append_delivery(spark: SparkSession, wh: Warehouse, feed: Feed, raw: DataFrame, files: DataFrame,
                    run_id: str, now: datetime) -> None:
    """Append the typed lines of `files(source_filename, file_modified_at)` to bronze."""
    write_by_date(bronze.bronze_rows(raw, broadcast_if_small(files), feed, run_id, now), wh.path(f"{feed.domain}_bronze"))


def monthly_figures(spark: SparkSession, wh: Warehouse, months: list[date] | None = None) -> DataFrame:
    """The monthly summary of stored bronze, newest delivery of each grain; of `months` only, if given."""
    return gold.monthly_figures(silver.latest_unified(*(read_bronze(spark, wh, f, months=months) for f in FEEDS.values())))


def write_months(monthly: DataFrame, path: str) -> None:
    """Store monthly figures in one folder per month; folders of other months stay as they are.

    A month has few rows but a file of its own, so the months are dealt to a fixed number of tasks.
    """
    tasks = int(monthly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (monthly.repartition(tasks, *MONTH).sortWithinPartitions(*MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(path))


def read_months(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def update_months(spark: SparkSession, wh: Warehouse, run_id: str) -> DataFrame:
    """Bring the stored monthly figures up to date after the deliveries of `run_id`; return what changed.

    Only months with rows of that run are read, computed and written again.
    """
    month = F.trunc("fecha", "month").alias("month")
    touched = None
    for feed in FEEDS.values():
        part = read_bronze(spark, wh, feed).where(F.col("run_id") == run_id).select(month)
        touched = part if touched is None else touched.unionByName(part)
    months = [r["month"] for r in touched.distinct().collect()]  # at most every month of the calendar
    monthly, changes = wh.path("monthly"), f"{wh.root}/gold/restated/run_id={run_id}"
    fresh = monthly_figures(spark, wh, months)
    old = read_months(spark, monthly, fresh).where(F.make_date("anio", "mes", F.lit(1)).isin(months))
    new = rebuild_table(fresh, f"{wh.root}/gold/computed")
    restatements(old, new, gold.MONTHLY_KEYS, FIGURES).write.parquet(changes)
    write_months(new, monthly)
    return spark.read.parquet(changes)


def restated_monthly_figures(spark: SparkSession, data: str) -> DataFrame:
    """Monthly figures that are new or differ after a month of deliveries, from a stored table brought up to date."""
    use_utc(spark)
    wh, files = Warehouse.fresh(spark, "restated"), listed_files(spark, data)
    published = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
    late = F.col("file_modified_at") > timestamp_literal(published)
    for feed in FEEDS.values():
        append_delivery(spark, wh, feed, raw_lines(spark, data, feed), files.where(~late), RUN_ID, published)
    write_months(monthly_figures(spark, wh), wh.path("monthly"))
    for feed in FEEDS.values():
        append_delivery(spark, wh, feed, raw_lines(spark, data, feed), files.where(late), "run-0002", NOW)
    return update_months(spark, wh, "run-0002")
