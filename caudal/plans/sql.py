"""Reference SQL fragments (DuckDB dialect) stating what the typed and merged
layers contain, over the landed tables registered as views by name.

The job modules compose them into one SQL text per query; tests run those
texts in DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations


def date_sql(c: str) -> str:
    t = f"trim({c})"
    return (f"(case when regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"then try_strptime({t}, '%d/%m/%Y')::date "
            f"when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"then try_strptime({t}, '%Y-%m-%d')::date end)")


def decimal_sql(c: str) -> str:
    t = f"trim({c})"
    return (f"(case when regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"then try_cast({t} as decimal(28,9)) end)")


def normalize_sql(c: str) -> str:
    s = f"upper(trim(regexp_replace(replace(replace(strip_accents({c}), '.', ''), ',', ''), '\\s+', ' ', 'g')))"
    return f"nullif({s}, '')"


OIL_ALL_SQL = f"""
select {date_sql('fecha')} as fecha, cuenca, ubicacion, campo, operador,
  {decimal_sql('petroleo_mbd')} as petroleo_mbd,
  {decimal_sql('liquidos_mbd')} as liquidos_mbd,
  {decimal_sql('condensado_mbd')} as condensado_mbd,
  source_filename
from oil_raw"""

GAS_ALL_SQL = f"""
select {date_sql('fecha')} as fecha, cuenca, ubicacion, campo, operador,
  {decimal_sql('gas_natural_sin_nitrogeno_mmpcd')} as gas_natural_sin_nitrogeno_mmpcd,
  {decimal_sql('nitrogeno_mmpcd')} as nitrogeno_mmpcd,
  source_filename
from gas_raw"""

def unify_sql(oil: str, gas: str) -> str:
    """Full outer merge of two silver relations on the grain with plain equality."""
    return f"""
  select coalesce(o.fecha, g.fecha) as fecha, coalesce(o.cuenca, g.cuenca) as cuenca,
    coalesce(o.ubicacion, g.ubicacion) as ubicacion, coalesce(o.campo, g.campo) as campo,
    coalesce(o.operador, g.operador) as operador,
    o.petroleo_mbd, o.liquidos_mbd, o.condensado_mbd,
    g.gas_natural_sin_nitrogeno_mmpcd, g.nitrogeno_mmpcd,
    (coalesce(o.petroleo_mbd, 0) + coalesce(o.condensado_mbd, 0))::decimal(29,9) as produccion_liquidos_total_mbd,
    (coalesce(g.gas_natural_sin_nitrogeno_mmpcd, 0) + coalesce(g.nitrogeno_mmpcd, 0))::decimal(29,9) as produccion_gas_total_mmpcd
  from {oil} o full outer join {gas} g
    on o.fecha = g.fecha and o.cuenca = g.cuenca and o.ubicacion = g.ubicacion
   and o.campo = g.campo and o.operador = g.operador"""


def _listed(domain: str) -> str:
    return (f" and source_filename in (select uri from file_inventory"
            f" where uri like '%/staging/energia/{domain}/production/%.csv')")


def layers_cte(listed_only: bool) -> str:
    """Typed, silver, unified, annual and per-field monthly oil rows as CTEs.

    With `listed_only`, bronze holds only lines of listed, routed files: the
    result of loading every file into an empty warehouse.
    """
    oil_where = _listed("oil") if listed_only else ""
    gas_where = _listed("gas") if listed_only else ""
    return f"""
oil_all as ({OIL_ALL_SQL}),
gas_all as ({GAS_ALL_SQL}),
oil_typed as (select * from oil_all where fecha is not null and petroleo_mbd is not null{oil_where}),
gas_typed as (select * from gas_all where fecha is not null and gas_natural_sin_nitrogeno_mmpcd is not null{gas_where}),
oil_silver as (
  select fecha, cuenca, ubicacion, campo, operador,
    coalesce(petroleo_mbd, 0)::decimal(28,9) as petroleo_mbd,
    coalesce(liquidos_mbd, 0)::decimal(28,9) as liquidos_mbd,
    coalesce(condensado_mbd, 0)::decimal(28,9) as condensado_mbd
  from oil_typed),
gas_silver as (
  select fecha, cuenca, ubicacion, campo, operador,
    coalesce(gas_natural_sin_nitrogeno_mmpcd, 0)::decimal(28,9) as gas_natural_sin_nitrogeno_mmpcd,
    coalesce(nitrogeno_mmpcd, 0)::decimal(28,9) as nitrogeno_mmpcd
  from gas_typed),
unified as ({unify_sql("oil_silver", "gas_silver")}),
annual as (
  select year(fecha)::bigint as anio, cuenca, ubicacion, operador,
    sum(petroleo_mbd)::decimal(38,9) as total_petroleo_anual,
    sum(produccion_gas_total_mmpcd)::decimal(38,9) as total_gas_anual,
    sum(condensado_mbd)::decimal(38,9) as total_condensado_anual
  from unified group by all),
oil_month as (
  select campo, year(fecha)::bigint as anio, month(fecha)::bigint as mes,
    sum(petroleo_mbd)::decimal(38,9) as oil_month
  from unified where campo is not null group by all having sum(petroleo_mbd) is not null)"""


# every raw line typed as if each file were loaded once
LAYERS_CTE = layers_cte(False)
# lines of listed, routed files only
LOADED_LAYERS_CTE = layers_cte(True)


def exact_average_sql(total: str, days: str) -> str:
    """total / days rounded to 9 decimals half away from zero, in integer arithmetic."""
    scaled = f"cast(abs({total}) * 1000000000 as hugeint)"
    q = f"cast((2 * {scaled} + {days}) // (2 * {days}) as decimal(29,0)) * 0.000000001"
    return f"(sign({total}) * {q})::decimal(38,9)"
