"""Validation, monitoring and profiling jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.feeds import DIMENSIONS, GAS, OIL
from caudal.operators import bronze, control, profiling, validation
from caudal.plans.loads import NOW
from caudal.plans.sql import LAYERS_CTE, date_sql, decimal_sql, normalize_sql
from caudal.plans.warehouse import Warehouse
from caudal.session import use_utc
from caudal.sources.tables import raw_lines, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- quarantine

QUARANTINE_REJECTED_ROWS_SQL = f"""
select 'oil' as domain, source_filename, fecha, cuenca, ubicacion, campo, operador,
  petroleo_mbd as primary_raw,
  case when {date_sql('fecha')} is null then 'bad_date' else 'bad_primary_measure' end as reason
from oil_raw where {date_sql('fecha')} is null or {decimal_sql('petroleo_mbd')} is null
union all
select 'gas', source_filename, fecha, cuenca, ubicacion, campo, operador,
  gas_natural_sin_nitrogeno_mmpcd,
  case when {date_sql('fecha')} is null then 'bad_date' else 'bad_primary_measure' end
from gas_raw where {date_sql('fecha')} is null or {decimal_sql('gas_natural_sin_nitrogeno_mmpcd')} is null"""


def quarantine_rejected_rows(spark: SparkSession, data: str) -> DataFrame:
    """Raw lines that typing drops, with raw text and reason, appended to quarantine."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "quarantine")
    rows = _union([bronze.quarantine_rows(raw_lines(spark, data, f), f) for f in (OIL, GAS)])
    rows.write.mode("append").parquet(wh.path("quarantine"))
    return spark.read.parquet(wh.path("quarantine"))


# ---------------------------------------------------------------- spot checks

def _neg_sql(domain: str, typed: str, measures: tuple[str, ...]) -> str:
    unp = " union all ".join(
        f"select fecha, cuenca, ubicacion, campo, operador, source_filename, '{m}' as measure_name, "
        f"{m} as value from {typed}" for m in measures)
    order = ", ".join(f"{c} nulls first" for c in
                      ("fecha", "cuenca", "ubicacion", "campo", "operador", "source_filename",
                       "measure_name", "value"))
    return (f"(select '{domain}' as domain, * from ({unp}) where value < 0 "
            f"order by {order} limit 50)")


NEGATIVE_MEASURE_VALUES_SQL = (f"with {LAYERS_CTE} " + _neg_sql("oil", "oil_typed", OIL.measures)
                               + " union all " + _neg_sql("gas", "gas_typed", GAS.measures))


def negative_measure_values(spark: SparkSession, data: str) -> DataFrame:
    """Up to fifty negative measure values per feed."""
    use_utc(spark)
    return _union([validation.negative_measures(
        bronze.typed_rows(raw_lines(spark, data, f), f), f) for f in (OIL, GAS)])


def _smallest_sql() -> str:
    parts = []
    for typed, feed in (("oil_typed", OIL), ("gas_typed", GAS)):
        for m in feed.measures:
            parts.append(f"select '{m}' as measure_name, {m} as value, fecha, campo, operador, "
                         f"source_filename from {typed} where {m} > 0")
    body = " union all ".join(parts)
    return f"""with {LAYERS_CTE}, v as ({body}),
r as (select *, row_number() over (partition by measure_name order by value,
  fecha nulls first, campo nulls first, operador nulls first, source_filename nulls first) as rank from v)
select measure_name, rank::int as rank, value, fecha, campo, operador, source_filename from r where rank <= 20"""


SMALLEST_POSITIVE_VALUES_SQL = _smallest_sql()


def smallest_positive_values(spark: SparkSession, data: str) -> DataFrame:
    """The twenty smallest positive values of each measure of both feeds."""
    use_utc(spark)
    return _union([validation.smallest_positive(
        bronze.typed_rows(raw_lines(spark, data, f), f), f.measures) for f in (OIL, GAS)])


HISTORICAL_SAMPLE_SQL = f"""with {LAYERS_CTE}
select fecha, cuenca, ubicacion, campo, operador, source_filename, petroleo_mbd, liquidos_mbd, condensado_mbd
from oil_typed where fecha < date '1975-01-01'
order by fecha nulls first, cuenca nulls first, ubicacion nulls first, campo nulls first,
  operador nulls first, source_filename nulls first, petroleo_mbd nulls first,
  liquidos_mbd nulls first, condensado_mbd nulls first
limit 10"""


def historical_sample(spark: SparkSession, data: str) -> DataFrame:
    """Ten early oil rows, dated before 1975."""
    use_utc(spark)
    return validation.historical_sample(bronze.typed_rows(raw_lines(spark, data, OIL), OIL), OIL)


# ---------------------------------------------------------------- reconciliation

def _reconcile_sql(all_cte: str, feed) -> str:
    kept = f"fecha is not null and {feed.primary} is not null"
    rows = [
        f"select 'rows' as metric, count(*)::varchar as staging_value, count_if({kept})::varchar as bronze_value from {all_cte}",
        f"select 'min_fecha', min(fecha)::varchar, min(case when {kept} then fecha end)::varchar from {all_cte}",
        f"select 'max_fecha', max(fecha)::varchar, max(case when {kept} then fecha end)::varchar from {all_cte}",
    ]
    rows += [f"select 'null_{m}', count_if({m} is null)::varchar, count_if({kept} and {m} is null)::varchar "
             f"from {all_cte}" for m in feed.measures]
    body = " union all ".join(rows)
    return (f"with {LAYERS_CTE}, r as ({body}) "
            f"select *, staging_value is not distinct from bronze_value as matches from r")


RECONCILE_OIL_LOAD_SQL = _reconcile_sql("oil_all", OIL)
RECONCILE_GAS_LOAD_SQL = _reconcile_sql("gas_all", GAS)


def reconcile_oil_load(spark: SparkSession, data: str) -> DataFrame:
    """Staging against bronze for oil: rows, date range, NULLs per measure."""
    use_utc(spark)
    return validation.reconcile_load(bronze.type_rows(raw_lines(spark, data, OIL), OIL), OIL)


def reconcile_gas_load(spark: SparkSession, data: str) -> DataFrame:
    """Staging against bronze for gas: rows, date range, NULLs per measure."""
    use_utc(spark)
    return validation.reconcile_load(bronze.type_rows(raw_lines(spark, data, GAS), GAS), GAS)


# ---------------------------------------------------------------- monitoring

MANIFEST_STATUS_SUMMARY_SQL = """
select domain, status, count(*)::bigint as files, coalesce(sum(row_count_loaded), 0)::bigint as rows_loaded,
  min(claimed_at) as first_claimed_at, max(claimed_at) as last_claimed_at,
  max(processed_at) as last_processed_at
from file_manifest group by domain, status"""


def manifest_status_summary(spark: SparkSession, data: str) -> DataFrame:
    """Files, loaded rows and latest activity per feed and status."""
    use_utc(spark)
    return control.manifest_status_summary(read_table(spark, data, "file_manifest"))


STALE_CLAIMS_SQL = """
with m as (select distinct * from file_manifest where status = 'processing'),
x as (select m.*, i.updated, i.uri is not null as listed,
  floor((epoch_us(TIMESTAMPTZ '2025-07-01 12:00:00+00') - epoch_us(m.claimed_at)) / 60000000.0)::bigint as lease_minutes
  from m left join file_inventory i on i.uri = m.source_filename)
select domain, source_filename, claimed_at, lease_minutes, lease_minutes > 60 as expired, listed,
  coalesce(listed and updated > file_modified_at, false) as newer_file
from x"""


def stale_claims(spark: SparkSession, data: str) -> DataFrame:
    """Open claims with lease age, expiry and newer-file takeover at the load clock."""
    use_utc(spark)
    state = read_table(spark, data, "file_manifest").dropDuplicates(["domain", "source_filename"])
    return control.stale_claims(state, read_table(spark, data, "file_inventory"), NOW)


RUN_LOG_DAILY_LOAD_SQL = """
with r as (select distinct * from run_log)
select (event_timestamp at time zone 'UTC')::date as day, domain, count(distinct run_id)::bigint as runs,
  sum(files_claimed)::bigint as files_claimed, sum(files_processed)::bigint as files_processed,
  sum(files_rejected)::bigint as files_rejected, sum(rows_loaded)::bigint as rows_loaded,
  count_if(files_claimed = 0)::bigint as empty_runs
from r group by all"""


def run_log_daily_load(spark: SparkSession, data: str) -> DataFrame:
    """Daily load activity per feed; a repeated log row counts once."""
    use_utc(spark)
    return control.run_log_daily_load(read_table(spark, data, "run_log"))


def _unreachable_sql(domain: str) -> str:
    return f"""
select '{domain}' as domain, r.source_filename,
  case when i.uri is null then 'unlisted' else 'unrouted' end as reason, count(*)::bigint as raw_rows
from {domain}_raw r left join file_inventory i on i.uri = r.source_filename
where i.uri is null or r.source_filename not like '%/staging/energia/{domain}/production/%.csv'
group by all"""


UNLISTED_AND_UNROUTED_FILES_SQL = _unreachable_sql("oil") + " union all " + _unreachable_sql("gas")


def unlisted_and_unrouted_files(spark: SparkSession, data: str) -> DataFrame:
    """Files whose raw lines no load can reach, and why."""
    use_utc(spark)
    inventory = read_table(spark, data, "file_inventory")
    return _union([control.unreachable_files(raw_lines(spark, data, f), inventory, f)
                   for f in (OIL, GAS)])


# ---------------------------------------------------------------- profiles

def _date_class_sql(c: str) -> str:
    t = f"trim({c})"
    dmy = f"regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    iso = f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    return (f"case when {c} is null then 'null' "
            f"when {dmy} and try_strptime({t}, '%d/%m/%Y') is not null then 'dmy' "
            f"when {iso} and try_strptime({t}, '%Y-%m-%d') is not null then 'iso' "
            f"when {dmy} or {iso} then 'impossible' else 'unrecognized' end")


DATE_FORMAT_PROFILE_SQL = (
    f"select 'oil' as domain, {_date_class_sql('fecha')} as date_class, count(*)::bigint as rows "
    f"from oil_raw group by all union all "
    f"select 'gas', {_date_class_sql('fecha')}, count(*)::bigint from gas_raw group by all")


def date_format_profile(spark: SparkSession, data: str) -> DataFrame:
    """Raw date texts of both feeds counted by form."""
    use_utc(spark)
    return _union([profiling.date_format_profile(raw_lines(spark, data, f), f) for f in (OIL, GAS)])


def _invalid_sql(feed) -> str:
    bad_date = f"{date_sql('fecha')} is null"
    bad_primary = f"{decimal_sql(feed.primary)} is null"
    lost = " or ".join(f"({m} is not null and {decimal_sql(m)} is null)" for m in feed.secondary)
    return f"""
select '{feed.domain}' as domain, source_filename, count(*)::bigint as raw_rows,
  count_if({bad_date})::bigint as bad_date, count_if({bad_primary})::bigint as bad_primary,
  count_if({bad_date} or {bad_primary})::bigint as dropped_rows,
  (count(*) - count_if({bad_date} or {bad_primary}))::bigint as loaded_rows,
  count_if(not ({bad_date} or {bad_primary}) and ({lost}))::bigint as lost_secondary
from {feed.domain}_raw group by source_filename"""


INVALID_VALUES_PER_FILE_SQL = _invalid_sql(OIL) + " union all " + _invalid_sql(GAS)


def invalid_values_per_file(spark: SparkSession, data: str) -> DataFrame:
    """Per delivered file: lines failing typing, dropped, loaded and losing a secondary value."""
    use_utc(spark)
    return _union([profiling.invalid_values_per_file(raw_lines(spark, data, f), f)
                   for f in (OIL, GAS)])


def _profile_sql(table: str, columns) -> str:
    return " union all ".join(
        f"select '{table}' as table_name, '{c}' as column_name, count(*)::bigint as rows, "
        f"count_if({c} is null)::bigint as null_count, count_if(trim({c}) = '')::bigint as blank_count, "
        f"count(distinct {c})::bigint as distinct_values from {table}" for c in columns)


RAW_COLUMN_PROFILE_SQL = (_profile_sql("oil_raw", (*OIL.raw_columns, "source_filename")) + " union all "
                          + _profile_sql("gas_raw", (*GAS.raw_columns, "source_filename")))


def raw_column_profile(spark: SparkSession, data: str) -> DataFrame:
    """NULLs, blanks and distinct values of every raw column of both feeds."""
    use_utc(spark)
    return _union([profiling.raw_column_profile(raw_lines(spark, data, f), f"{f.domain}_raw")
                   for f in (OIL, GAS)])


def _names_sql() -> str:
    parts = [f"select '{c}' as column_name, {c} as raw_value from {t}"
             for t in ("oil_raw", "gas_raw") for c in DIMENSIONS]
    return (f"select distinct column_name, raw_value, {normalize_sql('raw_value')} as normalized "
            f"from ({' union all '.join(parts)}) where raw_value is not null")


NORMALIZE_NAMES_SQL = _names_sql()


def normalize_names(spark: SparkSession, data: str) -> DataFrame:
    """Every raw basin, location, field and operator spelling with its normalised name."""
    use_utc(spark)
    return profiling.name_spellings([raw_lines(spark, data, f) for f in (OIL, GAS)], DIMENSIONS)


FIELD_NAME_VARIANTS_SQL = f"""
with v as (select campo, count(*) as n from (select campo from oil_raw union all select campo from gas_raw)
           where campo is not null group by campo)
select {normalize_sql('campo')} as normalized, count(*)::bigint as spellings, sum(n)::bigint as rows
from v group by 1 having normalized is not null and count(*) >= 2"""


def field_name_variants(spark: SparkSession, data: str) -> DataFrame:
    """Fields spelled in several ways across both feeds."""
    use_utc(spark)
    return profiling.field_name_variants([raw_lines(spark, data, f) for f in (OIL, GAS)])

