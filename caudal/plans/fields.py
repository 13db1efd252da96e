"""Reports on normalised names: annual volumes per operator, and entries that the field catalog lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.feeds import FEEDS, GAS, OIL, Feed
from caudal.functions.joins import broadcast_if_small
from caudal.operators import bronze, volumes
from caudal.plans.history import listed_files
from caudal.plans.sql import LAYERS_CTE, normalize_sql
from caudal.session import use_utc
from caudal.sources.tables import raw_lines, read_table


def _rates_sql(typed: str, rate: str, measures: tuple[str, ...]) -> str:
    """Newest delivery of every grain with normalised names, as (fecha, names, rate)."""
    names = ", ".join(f"{normalize_sql(f't.{c}')} as {c}" for c in ("cuenca", "ubicacion", "campo", "operador"))
    order = ", ".join(f"{m} desc nulls last" for m in measures)
    return f"""select * exclude (rn) from (select fecha, cuenca, ubicacion, campo, operador, ({rate})::double as rate, row_number() over (
  partition by fecha, cuenca, ubicacion, campo, operador order by updated desc, source_filename desc, {order}) as rn
from (select t.fecha, {names}, t.source_filename, i.updated, {', '.join(f't.{m}' for m in measures)}
      from {typed} t join file_inventory i on i.uri = t.source_filename)) where rn = 1"""


RATES_CTE = f"""{LAYERS_CTE},
oil_rates as ({_rates_sql('oil_typed', 'petroleo_mbd', OIL.measures)}),
gas_rates as ({_rates_sql('gas_typed', 'gas_natural_sin_nitrogeno_mmpcd + coalesce(nitrogeno_mmpcd, 0)', GAS.measures)})"""

ANNUAL_PRODUCTION_VOLUMES_SQL = f"""with {RATES_CTE},
both_feeds as (select 'oil' as feed, *, row_number() over () as i from oil_rates
  union all select 'gas', *, row_number() over () from gas_rates),
months as (select feed, campo, operador, date_trunc('month', fecha) as m, case when campo is null then i end as own,
    avg(rate) * day(last_day(any_value(fecha))) as volume from both_feeds group by all)
select year(m)::bigint as anio, operador, sum(volume) filter (feed = 'oil') as oil_volume,
  sum(volume) filter (feed = 'gas') as gas_volume from months group by all"""


def listed_rates(spark: SparkSession, data: str, feed: Feed) -> DataFrame:
    """Current daily rates of a feed, from the raw lines of listed files."""
    lines = bronze.restrict_to_claimed(raw_lines(spark, data, feed), broadcast_if_small(listed_files(spark, data)))
    return volumes.current_rates(bronze.typed_rows(lines, feed, carry=("file_modified_at",)), feed)


def annual_production_volumes(spark: SparkSession, data: str) -> DataFrame:
    """Oil and gas volumes per year and operator: reported rates times the days they stand for."""
    use_utc(spark)
    return volumes.annual_volumes({domain: listed_rates(spark, data, feed) for domain, feed in FEEDS.items()})


_PLACE = """select campo, {c} from (select campo, {c}, row_number() over (partition by campo order by count(*) desc, {c}) as rn
  from named where {c} is not null group by campo, {c}) where rn = 1"""
PROPOSE_CATALOG_ENTRIES_SQL = f"""with {LAYERS_CTE},
named as (select fecha, {', '.join(f'{normalize_sql(c)} as {c}' for c in ('cuenca', 'ubicacion', 'campo'))}
  from (select fecha, cuenca, ubicacion, campo from oil_typed union all select fecha, cuenca, ubicacion, campo from gas_typed)),
basins as ({_PLACE.format(c='cuenca')}), locations as ({_PLACE.format(c='ubicacion')})
select n.campo, any_value(b.cuenca) as cuenca, any_value(l.ubicacion) as ubicacion, count(*) as rows,
  min(fecha) as first_fecha, max(fecha) as last_fecha
from named n left join basins b on b.campo = n.campo left join locations l on l.campo = n.campo
where n.campo is not null and n.campo not in (select {normalize_sql('campo')} from field_catalog where {normalize_sql('campo')} is not null)
group by n.campo"""


def typed_places(spark: SparkSession, data: str) -> DataFrame:
    """Date, basin, location and field of every typed row of both feeds."""
    oil, gas = (bronze.typed_rows(raw_lines(spark, data, f), f).select("fecha", "cuenca", "ubicacion", "campo") for f in (OIL, GAS))
    return oil.unionByName(gas)


def propose_catalog_entries(spark: SparkSession, data: str) -> DataFrame:
    """A catalog entry for every producing field that the field catalog lacks."""
    use_utc(spark)
    return volumes.propose_entries(typed_places(spark, data), read_table(spark, data, "field_catalog"))
