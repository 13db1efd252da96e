"""Production reports, catalog checks and deduplicated views over the unified data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.feeds import GAS, OIL
from caudal.functions.joins import broadcast_if_small
from caudal.operators import analytics, bronze, decline, gold, graph, silver
from caudal.plans.layers import MONTHLY_FROM, MONTHLY_SELECT, silver_frames, unified_frame, unified_keys, unified_sums_frame
from caudal.plans.sql import LAYERS_CTE, normalize_sql, unify_sql
from caudal.plans.warehouse import Warehouse
from caudal.session import shared_root, use_utc
from caudal.sources.sinks import rebuild_table
from caudal.sources.tables import raw_lines, read_table


def _unified(spark: SparkSession, data: str) -> DataFrame:
    use_utc(spark)
    return unified_frame(spark, data)


def _sums(spark: SparkSession, data: str) -> DataFrame:
    """The unified table summed per grain: enough for reports that count no rows."""
    use_utc(spark)
    return unified_sums_frame(spark, data)


def _annual(spark: SparkSession, data: str) -> DataFrame:
    return gold.annual_summary(_sums(spark, data))


def _monthly_oil(spark: SparkSession, data: str) -> DataFrame:
    return analytics.oil_month(_sums(spark, data))


# ---------------------------------------------------------------- field reports

FIELD_MONTHLY_PRODUCTION_SQL = f"""with {LAYERS_CTE}
select year(fecha)::bigint as anio, month(fecha)::bigint as mes, cuenca, ubicacion, campo, operador,
  sum(petroleo_mbd)::decimal(38,9) as oil, sum(produccion_gas_total_mmpcd)::decimal(38,9) as gas,
  sum(condensado_mbd)::decimal(38,9) as condensate, count(distinct fecha)::bigint as reported_days,
  count(*)::bigint as rows
from unified group by all"""


def field_monthly_production(spark: SparkSession, data: str) -> DataFrame:
    """Monthly oil and gas per field and operator, with reported days."""
    return analytics.field_monthly_production(_unified(spark, data))


FIELD_PRODUCTION_SPAN_SQL = f"""with {LAYERS_CTE}
select campo, min(fecha) as first_fecha, max(fecha) as last_fecha,
  count(distinct year(fecha) * 12 + month(fecha))::bigint as months_reported,
  count(distinct operador)::bigint as operators, sum(petroleo_mbd)::decimal(38,9) as total_oil,
  sum(produccion_gas_total_mmpcd)::decimal(38,9) as total_gas
from unified where campo is not null group by campo"""


def field_production_span(spark: SparkSession, data: str) -> DataFrame:
    """First and last report, months reported, operators and totals per field."""
    return analytics.field_production_span(_sums(spark, data))


REPORTING_GAPS_SQL = f"""with {LAYERS_CTE},
m as (select distinct campo, year(fecha) * 12 + month(fecha) - 1 as m from unified where campo is not null),
l as (select campo, m, lag(m) over (partition by campo order by m) as prev from m)
select campo, make_date(((prev + 1) // 12)::int, ((prev + 1) % 12 + 1)::int, 1) as gap_start,
  make_date(((m - 1) // 12)::int, ((m - 1) % 12 + 1)::int, 1) as gap_end,
  (m - prev - 1)::int as months_missing
from l where m - prev > 1"""


def reporting_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Calendar months without a report between a field's first and last report."""
    use_utc(spark)
    return analytics.reporting_gaps(unified_keys(spark, data))


GAS_OIL_RATIO_MONTHLY_SQL = f"""with {LAYERS_CTE},
g as (select campo, year(fecha)::bigint as anio, month(fecha)::bigint as mes,
  sum(petroleo_mbd)::decimal(38,9) as oil, sum(gas_natural_sin_nitrogeno_mmpcd)::decimal(38,9) as gas
  from unified where campo is not null group by all)
select *, case when oil <> 0 then gas::double / oil::double end as gor from g"""


def gas_oil_ratio_monthly(spark: SparkSession, data: str) -> DataFrame:
    """Monthly gas-to-oil ratio per field."""
    return analytics.gas_oil_ratio_monthly(_sums(spark, data))


FIELD_CUMULATIVE_PRODUCTION_SQL = f"""with {LAYERS_CTE}
select campo, anio, mes, oil_month,
  sum(oil_month) over (partition by campo order by anio, mes rows between unbounded preceding and current row)::decimal(38,9) as oil_cumulative
from oil_month"""


def field_cumulative_production(spark: SparkSession, data: str) -> DataFrame:
    """Running cumulative oil of each field, month by month."""
    return analytics.field_cumulative_production(_monthly_oil(spark, data))


ROLLING_12_MONTH_OIL_SQL = f"""with {LAYERS_CTE},
x as (select *, anio * 12 + mes - 1 as m from oil_month)
select campo, anio, mes,
  sum(oil_month) over w::decimal(38,9) as oil_12m, (count(*) over w)::int as months_reported
from x window w as (partition by campo order by m range between 11 preceding and current row)"""


def rolling_12_month_oil(spark: SparkSession, data: str) -> DataFrame:
    """Trailing twelve-month oil per field."""
    return analytics.rolling_12_month_oil(_monthly_oil(spark, data))


ROBUST_OUTLIER_MONTHS_SQL = f"""with {LAYERS_CTE},
s as (select campo, count(*) as n, median(oil_month::double) as median from oil_month group by campo having count(*) >= 12),
d as (select o.*, s.median, abs(o.oil_month::double - s.median) as dev from oil_month o join s using (campo)),
mad as (select campo, median(dev) as mad from d group by campo),
z as (select d.*, mad.mad, (d.oil_month::double - d.median) / (1.4826 * mad.mad) as robust_z
      from d join mad using (campo) where mad.mad > 0)
select campo, anio, mes, oil_month, median, mad, robust_z from z where abs(robust_z) > 5"""


def robust_outlier_months(spark: SparkSession, data: str) -> DataFrame:
    """Field-months far from the field's usual level by median and MAD."""
    return analytics.robust_outlier_months(_monthly_oil(spark, data))


FIELD_DECLINE_FIT_SQL = f"""with {LAYERS_CTE},
p as (select campo, anio * 12 + mes - 1 as m, ln(oil_month::double) as y from oil_month where oil_month > 0),
f as (select campo, count(*) as months, min(m) as m0, regr_slope(y, m) as b, regr_intercept(y, m) as a0,
  regr_r2(y, m) as r2, min(y) as ylo, max(y) as yhi from p group by campo having count(*) >= 12)
select campo, months::bigint as months, exp(a0 + b * m0) as initial_rate, -b as decline_rate,
  case when ylo <> yhi then r2 end as r2
from f"""


def field_decline_fit(spark: SparkSession, data: str) -> DataFrame:
    """Exponential decline fit of each field's monthly oil."""
    return decline.decline_fit(_monthly_oil(spark, data)).drop("first_month")


def production_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Oil of the next twelve months per field, from its decline or its recent level."""
    wh = Warehouse.fresh(spark, "forecast")
    return decline.forecast(rebuild_table(_monthly_oil(spark, data), f"{wh.root}/gold/petroleo_mensual"))  # read several times


# ---------------------------------------------------------------- operators and fields

OPERATOR_FIELD_CLUSTERS_SQL = f"""with recursive {LAYERS_CTE},
e as (select distinct campo, operador from unified where campo is not null and operador is not null),
nodes as (select distinct campo from unified where campo is not null),
ff as (select distinct a.campo as f, b.campo as g from e a join e b using (operador)),
reach(f, g) as (select campo, campo from nodes union select r.f, ff.g from reach r join ff on r.g = ff.f),
c as (select f as campo, min(g) as component from reach group by f),
fc as (select component, count(*) as fields from c group by component),
oc as (select component, count(distinct operador) as operators from c join e using (campo) group by component)
select c.campo, c.component, fc.fields::bigint as fields, coalesce(oc.operators, 0)::bigint as operators
from c join fc using (component) left join oc using (component)"""


def operator_field_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Fields and operators linked through shared operation, as connected components."""
    use_utc(spark)
    shared_root(spark)  # checkpoint folder for the label rounds
    return graph.field_operator_components(unified_keys(spark, data))


OPERATOR_TAKEOVERS_SQL = f"""with {LAYERS_CTE},
fm as (select distinct campo, year(fecha) * 12 + month(fecha) - 1 as m, operador from unified
       where campo is not null and operador is not null),
months as (select campo, m, lag(m) over (partition by campo order by m) as prev_m
           from (select distinct campo, m from fm)),
pm as (select months.campo, months.m, fm.operador from months join fm on fm.campo = months.campo and fm.m = months.prev_m),
gone as (select distinct campo, m from pm where not exists (
           select 1 from fm where fm.campo = pm.campo and fm.m = pm.m and fm.operador = pm.operador)),
pc as (select campo, m, count(*) as previous_operators from pm group by all)
select fm.campo, (fm.m // 12)::bigint as anio, (fm.m % 12 + 1)::bigint as mes, fm.operador as new_operator,
  pc.previous_operators::bigint as previous_operators
from fm join gone on gone.campo = fm.campo and gone.m = fm.m
join pc on pc.campo = fm.campo and pc.m = fm.m
where not exists (select 1 from pm where pm.campo = fm.campo and pm.m = fm.m and pm.operador = fm.operador)"""


def operator_takeovers(spark: SparkSession, data: str) -> DataFrame:
    """Changes of operator on each field over time."""
    use_utc(spark)
    return analytics.operator_takeovers(unified_keys(spark, data))


def _share_sql(key: str) -> str:
    return f"""with {LAYERS_CTE},
p as (select anio, {key}, sum(total_petroleo_anual)::decimal(38,9) as oil from annual group by all),
n as (select anio, sum(total_petroleo_anual) as national from annual group by anio)
select p.anio, p.{key}, p.oil, case when n.national <> 0 then p.oil::double / n.national::double end as share
from p join n using (anio) where p.oil is not null"""


OPERATOR_SHARE_BY_YEAR_SQL = _share_sql("operador")
LOCATION_SHARE_BY_YEAR_SQL = _share_sql("ubicacion")


def operator_share_by_year(spark: SparkSession, data: str) -> DataFrame:
    """Each operator's share of national oil per year."""
    return analytics.share_by_year(_annual(spark, data), "operador")


def location_share_by_year(spark: SparkSession, data: str) -> DataFrame:
    """Share of national oil by location per year."""
    return analytics.share_by_year(_annual(spark, data), "ubicacion")


BASIN_YEAR_OVER_YEAR_SQL = f"""with {LAYERS_CTE},
b as (select cuenca, anio, sum(total_petroleo_anual)::decimal(38,9) as oil from annual group by all),
l as (select b.*, p.oil as prev_oil from b left join b p
      on p.cuenca is not distinct from b.cuenca and p.anio = b.anio - 1)
select cuenca, anio, oil, prev_oil,
  case when prev_oil <> 0 then (oil - prev_oil)::double / prev_oil::double end as change
from l"""


def basin_year_over_year(spark: SparkSession, data: str) -> DataFrame:
    """Year-over-year change of oil per basin."""
    return analytics.basin_year_over_year(_annual(spark, data))


TOP_FIELDS_BY_YEAR_SQL = f"""with {LAYERS_CTE},
p as (select year(fecha)::bigint as anio, campo, sum(petroleo_mbd)::decimal(38,9) as oil
      from unified where campo is not null group by all having sum(petroleo_mbd) is not null),
r as (select *, row_number() over (partition by anio order by oil desc, campo) as rank from p)
select anio, rank::int as rank, campo, oil from r where rank <= 10"""


def top_fields_by_year(spark: SparkSession, data: str) -> DataFrame:
    """The ten largest oil fields of each year."""
    return analytics.top_fields_by_year(_sums(spark, data))


FEED_MATCH_BY_YEAR_SQL = f"""with {LAYERS_CTE}
select year(fecha)::bigint as anio,
  count_if(petroleo_mbd is not null and gas_natural_sin_nitrogeno_mmpcd is not null)::bigint as matched,
  count_if(petroleo_mbd is not null and gas_natural_sin_nitrogeno_mmpcd is null)::bigint as oil_only,
  count_if(petroleo_mbd is null and gas_natural_sin_nitrogeno_mmpcd is not null)::bigint as gas_only,
  count_if(cuenca is null or ubicacion is null or campo is null or operador is null)::bigint as null_key_rows
from unified group by 1"""


def feed_match_by_year(spark: SparkSession, data: str) -> DataFrame:
    """Matched, oil-only and gas-only unified rows per year."""
    return analytics.feed_match_by_year(_unified(spark, data))


UNIFIED_GRAIN_DUPLICATES_SQL = f"""with {LAYERS_CTE}
select fecha, cuenca, ubicacion, campo, operador, count(*)::bigint as n from unified group by all having count(*) > 1"""


def unified_grain_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Grain tuples that occur more than once in the unified table."""
    return analytics.grain_duplicates(_unified(spark, data))


REVISED_VALUE_CHANGES_SQL = f"""with {LAYERS_CTE}
select fecha, cuenca, ubicacion, campo, operador, count(distinct source_filename)::bigint as files,
  count(distinct petroleo_mbd)::bigint as "values", min(petroleo_mbd) as min_value, max(petroleo_mbd) as max_value
from oil_typed group by all having count(distinct petroleo_mbd) >= 2"""


def revised_value_changes(spark: SparkSession, data: str) -> DataFrame:
    """Grains whose oil value differs between delivered files."""
    use_utc(spark)
    return analytics.revised_value_changes(bronze.typed_rows(raw_lines(spark, data, OIL), OIL))


DROP_RECENT_ZEROS_SQL = f"""with {LAYERS_CTE}
select * from unified where not (fecha >= date '1975-01-01'
  and coalesce(petroleo_mbd, 0) = 0 and coalesce(liquidos_mbd, 0) = 0 and coalesce(condensado_mbd, 0) = 0
  and coalesce(gas_natural_sin_nitrogeno_mmpcd, 0) = 0 and coalesce(nitrogeno_mmpcd, 0) = 0)"""


def drop_recent_zeros(spark: SparkSession, data: str) -> DataFrame:
    """Unified rows without the true-zero rows of recent periods."""
    return silver.drop_recent_zeros(_unified(spark, data))


# ---------------------------------------------------------------- catalog

CATALOG_DUPLICATE_FIELDS_SQL = """
select campo, count(*)::bigint as n, count(distinct (cuenca, ubicacion))::bigint as variants
from field_catalog where campo is not null group by campo having count(*) > 1"""


def catalog_duplicate_fields(spark: SparkSession, data: str) -> DataFrame:
    """Catalog fields listed more than once."""
    use_utc(spark)
    return analytics.catalog_duplicate_fields(read_table(spark, data, "field_catalog"))


_CONFORM_CTE = """conformed as (
  select u.*, u.campo in (select campo from field_catalog where campo is not null) as in_catalog0
  from unified u),
conformed2 as (select * exclude (in_catalog0), coalesce(in_catalog0, false) as in_catalog from conformed)"""

CONFORM_TO_CATALOG_SQL = f"with {LAYERS_CTE}, {_CONFORM_CTE} select * from conformed2"


def _conformed(spark: SparkSession, data: str) -> DataFrame:
    fields = silver.catalog_fields(read_table(spark, data, "field_catalog"))
    return silver.conform_to_catalog(_unified(spark, data), broadcast_if_small(fields))


def conform_to_catalog(spark: SparkSession, data: str) -> DataFrame:
    """Unified rows flagged in or out of the catalog, written to separate tables."""
    wh = Warehouse.fresh(spark, "conform")
    flagged = rebuild_table(_conformed(spark, data), f"{wh.root}/silver/produccion_marcada")  # merged once for both tables
    flagged.where(F.col("in_catalog")).drop("in_catalog").write.mode("overwrite").parquet(wh.path("catalog_in"))
    flagged.where(~F.col("in_catalog")).drop("in_catalog").write.mode("overwrite").parquet(wh.path("catalog_out"))
    known = spark.read.parquet(wh.path("catalog_in")).withColumn("in_catalog", F.lit(True))
    unknown = spark.read.parquet(wh.path("catalog_out")).withColumn("in_catalog", F.lit(False))
    return known.unionByName(unknown)


CATALOG_COVERAGE_BY_YEAR_SQL = f"""with {LAYERS_CTE}, {_CONFORM_CTE}
select year(fecha)::bigint as anio, count(*)::bigint as rows, count_if(in_catalog)::bigint as in_catalog,
  count_if(in_catalog)::double / count(*)::double as coverage
from conformed2 group by 1"""


def catalog_coverage_by_year(spark: SparkSession, data: str) -> DataFrame:
    """Share of unified rows whose field is in the catalog, per year."""
    return analytics.catalog_coverage_by_year(_conformed(spark, data))


ENRICH_FROM_CATALOG_SQL = f"""with {LAYERS_CTE},
loc as (select campo, min(cuenca) as cat_cuenca, min(ubicacion) as cat_ubicacion
        from field_catalog where campo is not null group by campo
        having count(distinct (cuenca, ubicacion)) = 1)
select u.fecha, coalesce(u.cuenca, loc.cat_cuenca) as cuenca, coalesce(u.ubicacion, loc.cat_ubicacion) as ubicacion,
  u.campo, u.operador, u.petroleo_mbd, u.liquidos_mbd, u.condensado_mbd,
  u.gas_natural_sin_nitrogeno_mmpcd, u.nitrogeno_mmpcd, u.produccion_liquidos_total_mbd, u.produccion_gas_total_mmpcd
from unified u left join loc on loc.campo = u.campo"""


def enrich_from_catalog(spark: SparkSession, data: str) -> DataFrame:
    """Unified rows with missing basin and location filled from unambiguous catalog fields."""
    locations = silver.unambiguous_locations(read_table(spark, data, "field_catalog"))
    return silver.enrich_from_catalog(_unified(spark, data), broadcast_if_small(locations))


# ---------------------------------------------------------------- deduplicated and normalised views

def _latest_sql(typed: str, domain: str, measures: tuple[str, ...]) -> str:
    order = ", ".join(f"{m} desc nulls last" for m in measures)
    cols = ", ".join(measures)
    return f"""
  select fecha, cuenca, ubicacion, campo, operador, {cols}, source_filename, file_modified_at from (
    select t.*, i.updated as file_modified_at, row_number() over (
      partition by fecha, cuenca, ubicacion, campo, operador
      order by i.updated desc, t.source_filename desc, {order}) as rn
    from {typed} t join file_inventory i on i.uri = t.source_filename) where rn = 1"""


LATEST_OIL_DELIVERY_SQL = f"with {LAYERS_CTE} {_latest_sql('oil_typed', 'oil', OIL.measures)}"


def _listed_typed(spark: SparkSession, data: str, feed) -> DataFrame:
    """Typed rows of listed files, each with its file's listed modification time."""
    listed = read_table(spark, data, "file_inventory").select(
        F.col("uri").alias("source_filename"), F.col("updated").alias("file_modified_at"))
    typed = bronze.typed_rows(raw_lines(spark, data, feed), feed)
    return typed.join(broadcast_if_small(listed), "source_filename")


def latest_oil_delivery(spark: SparkSession, data: str) -> DataFrame:
    """Oil bronze deduplicated to the newest delivery of every grain."""
    use_utc(spark)
    return silver.latest_delivery(_listed_typed(spark, data, OIL), OIL)


MONTHLY_SUMMARY_DEDUPLICATED_SQL = f"""with {LAYERS_CTE},
lo as ({_latest_sql('oil_typed', 'oil', OIL.measures)}),
lg as ({_latest_sql('gas_typed', 'gas', GAS.measures)}),
so as (select fecha, cuenca, ubicacion, campo, operador, coalesce(petroleo_mbd, 0)::decimal(28,9) as petroleo_mbd,
  coalesce(liquidos_mbd, 0)::decimal(28,9) as liquidos_mbd, coalesce(condensado_mbd, 0)::decimal(28,9) as condensado_mbd from lo),
sg as (select fecha, cuenca, ubicacion, campo, operador,
  coalesce(gas_natural_sin_nitrogeno_mmpcd, 0)::decimal(28,9) as gas_natural_sin_nitrogeno_mmpcd,
  coalesce(nitrogeno_mmpcd, 0)::decimal(28,9) as nitrogeno_mmpcd from lg),
du as ({unify_sql('so', 'sg')}),
m as ({MONTHLY_FROM.format(source='du')})
{MONTHLY_SELECT}"""


def monthly_summary_deduplicated(spark: SparkSession, data: str) -> DataFrame:
    """The monthly summary after keeping only the newest delivery of every grain in both feeds."""
    use_utc(spark)
    return gold.monthly_summary(silver.latest_unified(_listed_typed(spark, data, OIL), _listed_typed(spark, data, GAS)))


def _normalized_silver_sql(src: str, measures: tuple[str, ...]) -> str:
    keys = ", ".join(f"{normalize_sql(c)} as {c}" for c in ("cuenca", "ubicacion", "campo", "operador"))
    return f"select fecha, {keys}, {', '.join(measures)} from {src}"


UNIFIED_NORMALIZED_KEYS_SQL = f"""with {LAYERS_CTE},
no as ({_normalized_silver_sql('oil_silver', OIL.measures)}),
ng as ({_normalized_silver_sql('gas_silver', GAS.measures)})
{unify_sql('no', 'ng')}"""


def unified_normalized_keys(spark: SparkSession, data: str) -> DataFrame:
    """Oil and gas merged after normalising names, so spelling variants match."""
    use_utc(spark)
    oil, gas = silver_frames(spark, data)
    return silver.unify_feeds(silver.normalize_keys(oil), silver.normalize_keys(gas))





# ---------------------------------------------------------------- sketches

def approx_fields_per_operator(spark: SparkSession, data: str) -> DataFrame:
    """Rows and an estimate of distinct fields per operator (HyperLogLog++, 1% error)."""
    use_utc(spark)
    from caudal.operators.sketches import approx_fields_per_operator as sketch
    return sketch(bronze.typed_rows(raw_lines(spark, data, OIL), OIL))


def approx_oil_quantiles_by_basin(spark: SparkSession, data: str) -> DataFrame:
    """Approximate median, p90 and p99 of oil values per basin."""
    use_utc(spark)
    from caudal.operators.sketches import approx_quantiles_by_basin
    return approx_quantiles_by_basin(bronze.typed_rows(raw_lines(spark, data, OIL), OIL))


# ---------------------------------------------------------------- liquids balance

LIQUIDS_BALANCE_BY_YEAR_SQL = f"""with {LAYERS_CTE},
g as (select year(fecha)::bigint as anio,
  abs(liquidos_mbd - (petroleo_mbd + coalesce(condensado_mbd, 0))) as gap
  from oil_typed where liquidos_mbd is not null)
select anio, count(*)::bigint as rows, count_if(gap = 0)::bigint as balanced,
  count_if(gap <> 0)::bigint as unbalanced, max(gap)::decimal(38,9) as max_abs_gap
from g group by anio"""


def liquids_balance_by_year(spark: SparkSession, data: str) -> DataFrame:
    """Per year, typed oil rows whose liquids equal oil plus condensate, and the largest gap."""
    use_utc(spark)
    return analytics.liquids_balance_by_year(bronze.typed_rows(raw_lines(spark, data, OIL), OIL))
