"""Incremental loads: claim landing files, type them into bronze, commit, log.

One load of a feed runs four actions against the warehouse, in order:
append the claims to the manifest, append typed rows of the claimed files
to bronze (and rejected lines to the quarantine), append the commits to the manifest,
append one run-log row. A
stop between any two leaves a state that the next run resumes from: open
claims keep their lease, expired ones are taken again (at-least-once).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.feeds import GAS, OIL, Feed
from caudal.functions.joins import broadcast_if_small
from caudal.operators import bronze
from caudal.operators.manifest import (
    RUN_LOG_SCHEMA, ManifestStore, claim_files, claimed_files, commit_manifest,
    route_files, rows_per_file, run_log_row,
)
from caudal.operators.validation import balance_files
from caudal.plans.sql import LAYERS_CTE
from caudal.plans.warehouse import Warehouse
from caudal.session import use_utc
from caudal.sources.deliveries import (
    added_columns, check_headers, delivered_lines, file_inventory, read_deliveries,
)
from caudal.sources.sinks import read_by_date, table_exists, write_by_date
from caudal.sources.tables import raw_lines, read_table

RUN_ID = "run-0001"
# Versions appended since the last manifest snapshot before a load compacts it.
COMPACT_AFTER_VERSIONS = 64
# Up to this many claimed files are named in the scan's filter.
MAX_NAMED_FILES = 1000
NOW = datetime(2025, 7, 1, 12, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class LoadResult:
    run_id: str
    bronze_path: str


def bronze_schema(feed: Feed) -> str:
    """DDL of a feed's bronze table."""
    types = {"fecha": "date", "file_modified_at": "timestamp", "ingestion_timestamp_utc": "timestamp"}
    return ", ".join(f"{c} {types.get(c, 'decimal(28,9)' if c in feed.measures else 'string')}"
                     for c in feed.bronze_columns)


def read_bronze(spark: SparkSession, wh: Warehouse, feed: Feed, months: list[date] | None = None) -> DataFrame:
    """A feed's bronze table, or only the given months (first days) of it; empty before its first load."""
    path = wh.path(f"{feed.domain}_bronze")
    if not table_exists(spark, path):
        return spark.createDataFrame([], bronze_schema(feed))
    return read_by_date(spark, path, merge_schema=feed.accepts_new_columns, months=months)


def _open_claims(spark: SparkSession, wh: Warehouse, feed: Feed, inventory: DataFrame, run_id: str,
                 now: datetime) -> tuple[ManifestStore, DataFrame]:
    """Claim the files this run may load; the stored claims are what it then reads."""
    store = ManifestStore(spark, wh.path("manifest"))
    store.append(claim_files(inventory, store.state(), feed, run_id, now))
    return store, claimed_files(store.state(), feed.domain, run_id)


def _append_lines(wh: Warehouse, feed: Feed, lines: DataFrame, claimed: DataFrame, run_id: str, now: datetime,
                  keep_rejects: bool, added: list[str]) -> None:
    """Append typed lines to bronze and, with `keep_rejects`, the lines that typing drops to the quarantine."""
    files = broadcast_if_small(claimed.select("source_filename", "file_modified_at"))
    write_by_date(bronze.bronze_rows(lines, files, feed, run_id, now, added), wh.path(f"{feed.domain}_bronze"), in_periods=True)
    if keep_rejects:
        rejected = bronze.quarantine_rows(bronze.restrict_to_claimed(lines, files), feed)
        rejected.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(wh.path("quarantine"))


def _close_run(spark: SparkSession, wh: Warehouse, feed: Feed, store: ManifestStore, claimed: DataFrame,
               run_id: str, now: datetime, checked: DataFrame | None = None) -> None:
    """Commit every claimed file from the stored bronze rows and log the run."""
    counts = rows_per_file(read_bronze(spark, wh, feed), run_id)
    store.append(commit_manifest(claimed, counts, now, checked))
    log = run_log_row(store.state(), feed.domain, run_id, now)
    log.write.mode("append").parquet(wh.path("run_log"))
    if store.versions_since_snapshot(feed.domain) > COMPACT_AFTER_VERSIONS:
        store.compact(feed.domain)


def _lines_of(raw: DataFrame, claimed: DataFrame) -> DataFrame:
    """`raw`, limited by a filter that the scan can apply where few files are claimed."""
    names = [r["source_filename"] for r in claimed.select("source_filename").limit(MAX_NAMED_FILES + 1).collect()]
    return raw if len(names) > MAX_NAMED_FILES else raw.where(F.col("source_filename").isin(names))


def ingest_feed(spark: SparkSession, wh: Warehouse, feed: Feed, inventory: DataFrame, raw: DataFrame,
                run_id: str, now: datetime, stop_before_commit: bool = False,
                keep_rejects: bool = False) -> LoadResult:
    """One incremental load of `feed` into `wh` from a table of landed text lines.

    `raw` names the file of each line in `source_filename`; only lines of claimed files load.
    `keep_rejects` stores the lines that typing drops, with their raw text and the reason.
    `stop_before_commit` ends the run after the bronze append, as a crash there would.
    """
    store, claimed = _open_claims(spark, wh, feed, inventory, run_id, now)
    _append_lines(wh, feed, _lines_of(raw, claimed), claimed, run_id, now, keep_rejects, [])
    if not stop_before_commit:
        _close_run(spark, wh, feed, store, claimed, run_id, now)
    return LoadResult(run_id, wh.path(f"{feed.domain}_bronze"))


def ingest_deliveries(spark: SparkSession, wh: Warehouse, feed: Feed, listed: DataFrame,
                      read: Callable[[DataFrame], DataFrame], run_id: str, now: datetime,
                      stop_before_commit: bool = False) -> LoadResult:
    """One incremental load of `feed` into `wh` from whole CSV files.

    `listed(uri, updated)` names every stored file; `read` returns the claimed ones with their
    `content`. Hash, size and header of each are checked and stored first. A file whose header lacks
    or repeats a column fails alone. Lines that typing drops go to the quarantine, and columns that
    the feed does not know are kept as text if its bronze table accepts them.
    """
    inventory = listed.select("uri", "updated", F.lit(None).cast("string").alias("md5_hash"))
    store, claimed = _open_claims(spark, wh, feed, inventory, run_id, now)
    files = read(claimed.select(F.col("source_filename").alias("uri"), F.col("file_modified_at").alias("updated")))
    (check_headers(files, feed).withColumns({"domain": F.lit(feed.domain), "run_id": F.lit(run_id)})
     .write.mode("append").parquet(wh.path("deliveries")))
    checked = spark.read.parquet(wh.path("deliveries")).where((F.col("domain") == feed.domain) & (F.col("run_id") == run_id))
    added = added_columns(checked, feed) if feed.accepts_new_columns else []
    _append_lines(wh, feed, delivered_lines(files, checked, feed, added), claimed, run_id, now, True, added)
    if not stop_before_commit:
        _close_run(spark, wh, feed, store, claimed, run_id, now, checked)
    return LoadResult(run_id, wh.path(f"{feed.domain}_bronze"))


def ingest_landing_files(spark: SparkSession, wh: Warehouse, feed: Feed, landing_root: str,
                         run_id: str, now: datetime) -> LoadResult:
    """One incremental load straight from the CSV files stored under `landing_root`."""
    use_utc(spark)
    return ingest_deliveries(spark, wh, feed, file_inventory(spark, landing_root),
                             lambda claimed: read_deliveries(spark, landing_root, claimed), run_id, now)


def prepared_warehouse(spark: SparkSession, data: str, label: str,
                       seed_manifest: bool = True) -> Warehouse:
    """A fresh warehouse whose manifest starts from the landed manifest table."""
    wh = Warehouse.fresh(spark, label)
    if seed_manifest:
        ManifestStore(spark, wh.path("manifest")).seed(read_table(spark, data, "file_manifest"))
    return wh


def run_log_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    if table_exists(spark, wh.path("run_log")):
        return spark.read.parquet(wh.path("run_log"))
    return spark.createDataFrame([], RUN_LOG_SCHEMA)


def _load(spark: SparkSession, data: str, feed: Feed, label: str) -> tuple[Warehouse, LoadResult]:
    use_utc(spark)
    wh = prepared_warehouse(spark, data, label)
    inventory = read_table(spark, data, "file_inventory")
    result = ingest_feed(spark, wh, feed, inventory, raw_lines(spark, data, feed), RUN_ID, NOW)
    return wh, result


def _this_run(spark: SparkSession, wh: Warehouse, feed: Feed, run_id: str) -> DataFrame:
    return read_bronze(spark, wh, feed).where(F.col("run_id") == run_id).select(*feed.bronze_columns)


# ---------------------------------------------------------------- claims

def _claim_sql(domain: str, run_id: str, clock: str, manifest: str = "m") -> str:
    return f"""
select '{domain}' as domain, inv.uri as source_filename, inv.updated as file_modified_at,
  inv.md5_hash, 'processing' as status, '{run_id}' as run_id, TIMESTAMPTZ '{clock}' as claimed_at,
  p.processed_at, p.row_count_loaded, null::varchar as error_message,
  case when p.source_filename is null then 'new' else 'reclaim' end as claim
from file_inventory inv
left join (select * from {manifest} where domain = '{domain}') p on p.source_filename = inv.uri
where inv.uri like '%/staging/energia/{domain}/production/%.csv'
  and (p.source_filename is null or p.file_modified_at < inv.updated
       or p.status in ('failed', 'rejected', 'processed_with_errors')
       or (p.status = 'processing'
           and floor((epoch_us(TIMESTAMPTZ '{clock}') - epoch_us(p.claimed_at)) / 60000000.0) > 60))"""


_CLOCK = "2025-07-01 12:00:00+00"
_MANIFEST_CTE = "m as (select distinct * from file_manifest)"
_CLAIM_COLUMNS = ("domain, source_filename, file_modified_at, md5_hash, status, run_id, "
                  "claimed_at, claim")

CLAIM_OIL_FILES_SQL = (f"with {_MANIFEST_CTE}, c as ({_claim_sql('oil', RUN_ID, _CLOCK)}) "
                       f"select {_CLAIM_COLUMNS} from c")
CLAIM_GAS_FILES_SQL = (f"with {_MANIFEST_CTE}, c as ({_claim_sql('gas', RUN_ID, _CLOCK)}) "
                       f"select {_CLAIM_COLUMNS} from c")


def _claims(spark: SparkSession, data: str, feed: Feed) -> DataFrame:
    use_utc(spark)
    state = read_table(spark, data, "file_manifest").dropDuplicates(["domain", "source_filename"])
    claims = claim_files(read_table(spark, data, "file_inventory"), state, feed, RUN_ID, NOW)
    return claims.select(*_CLAIM_COLUMNS.split(", "))


def claim_oil_files(spark: SparkSession, data: str) -> DataFrame:
    """Oil files the next run claims at the load clock, and why ('new' or 'reclaim')."""
    return _claims(spark, data, OIL)


def claim_gas_files(spark: SparkSession, data: str) -> DataFrame:
    """Gas files the next run claims at the load clock, and why ('new' or 'reclaim')."""
    return _claims(spark, data, GAS)


ROUTE_LANDING_FILES_SQL = """
select uri, updated,
  case when uri like '%/staging/energia/oil/production/%.csv' then 'oil'
       when uri like '%/staging/energia/gas/production/%.csv' then 'gas' end as domain
from file_inventory"""


def route_landing_files(spark: SparkSession, data: str) -> DataFrame:
    """Every stored object with the feed that may load it, or NULL."""
    use_utc(spark)
    return route_files(read_table(spark, data, "file_inventory"), [OIL, GAS])


# ---------------------------------------------------------------- loads

def _load_sql(domain: str, typed: str, measures: str) -> str:
    return f"""with {LAYERS_CTE}, {_MANIFEST_CTE}, c as ({_claim_sql(domain, RUN_ID, _CLOCK)})
select t.fecha, t.cuenca, t.ubicacion, t.campo, t.operador, {measures}, t.source_filename,
  c.file_modified_at, '{RUN_ID}' as run_id, TIMESTAMPTZ '{_CLOCK}' as ingestion_timestamp_utc
from {typed} t join c on t.source_filename = c.source_filename"""


INGEST_OIL_FEED_SQL = _load_sql("oil", "oil_typed", "t.petroleo_mbd, t.liquidos_mbd, t.condensado_mbd")
INGEST_GAS_FEED_SQL = _load_sql("gas", "gas_typed", "t.gas_natural_sin_nitrogeno_mmpcd, t.nitrogeno_mmpcd")


def ingest_oil_feed(spark: SparkSession, data: str) -> DataFrame:
    """One incremental oil load; returns the bronze rows it appended."""
    wh, result = _load(spark, data, OIL, "ingest-oil")
    return _this_run(spark, wh, OIL, result.run_id)


def ingest_gas_feed(spark: SparkSession, data: str) -> DataFrame:
    """One incremental gas load; returns the bronze rows it appended."""
    wh, result = _load(spark, data, GAS, "ingest-gas")
    return _this_run(spark, wh, GAS, result.run_id)


def _committed_sql(domain: str, typed: str) -> str:
    return f"""{LAYERS_CTE}, {_MANIFEST_CTE}, c as ({_claim_sql(domain, RUN_ID, _CLOCK)}),
loaded as (select source_filename, count(*) as n from {typed} group by 1),
committed as (
  select c.domain, c.source_filename, c.file_modified_at, c.md5_hash,
    case when coalesce(l.n, 0) > 0 then 'processed' else 'processed_with_errors' end as status,
    c.run_id, c.claimed_at, TIMESTAMPTZ '{_CLOCK}' as processed_at,
    coalesce(l.n, 0)::bigint as row_count_loaded,
    case when coalesce(l.n, 0) > 0 then null else 'ALL_ROWS_REJECTED_OR_EMPTY' end as error_message
  from c left join loaded l on l.source_filename = c.source_filename)"""


def _summary_sql(domain: str, typed: str) -> str:
    return f"""with {_committed_sql(domain, typed)}
select '{RUN_ID}' as run_id, '{domain}' as domain, count(*)::bigint as files_claimed,
  count_if(status = 'processed')::bigint as files_processed,
  count_if(status = 'processed_with_errors')::bigint as files_rejected,
  coalesce(sum(row_count_loaded), 0)::bigint as rows_loaded, 'SUCCESS' as run_status,
  TIMESTAMPTZ '{_CLOCK}' as event_timestamp
from committed"""


OIL_RUN_SUMMARY_SQL = _summary_sql("oil", "oil_typed")
GAS_RUN_SUMMARY_SQL = _summary_sql("gas", "gas_typed")

MANIFEST_AFTER_OIL_RUN_SQL = f"""with {_committed_sql('oil', 'oil_typed')}
select * from committed
union all
select * from m where not exists (
  select 1 from committed k where k.domain = m.domain and k.source_filename = m.source_filename)"""


def oil_run_summary(spark: SparkSession, data: str) -> DataFrame:
    """The run-log row appended by one oil load."""
    wh, result = _load(spark, data, OIL, "oil-run")
    return run_log_rows(spark, wh).where(F.col("run_id") == result.run_id)


def gas_run_summary(spark: SparkSession, data: str) -> DataFrame:
    """The run-log row appended by one gas load."""
    wh, result = _load(spark, data, GAS, "gas-run")
    return run_log_rows(spark, wh).where(F.col("run_id") == result.run_id)


def manifest_after_oil_run(spark: SparkSession, data: str) -> DataFrame:
    """The whole manifest after one oil load."""
    wh, _ = _load(spark, data, OIL, "oil-manifest")
    return ManifestStore(spark, wh.path("manifest")).state()


RERUN_OIL_UNCHANGED_SQL = f"""with {_committed_sql('oil', 'oil_typed')}
select 'run-0002' as run_id, 'oil' as domain, count(*)::bigint as files_claimed,
  0::bigint as files_processed, count(*)::bigint as files_rejected, 0::bigint as rows_loaded,
  'SUCCESS' as run_status, TIMESTAMPTZ '{_CLOCK}' as event_timestamp
from committed where status = 'processed_with_errors'"""


def rerun_oil_unchanged(spark: SparkSession, data: str) -> DataFrame:
    """Run-log row of a second oil load right after the first, nothing changed."""
    wh, _ = _load(spark, data, OIL, "oil-rerun")
    inventory = read_table(spark, data, "file_inventory")
    ingest_feed(spark, wh, OIL, inventory, raw_lines(spark, data, OIL), "run-0002", NOW)
    return run_log_rows(spark, wh).where(F.col("run_id") == "run-0002")


def _balance_sql(domain: str, typed: str) -> str:
    return f"""select '{domain}' as domain, c.source_filename, count(r.source_filename) as raw_lines,
  any_value(coalesce(t.n, 0)) as stored_rows, count(r.source_filename) - any_value(coalesce(t.n, 0)) as quarantined_rows,
  any_value(coalesce(t.n, 0)) as manifest_rows, true as complete
from ({_claim_sql(domain, RUN_ID, _CLOCK)}) c left join {domain}_raw r on r.source_filename = c.source_filename
left join (select source_filename, count(*) as n from {typed} group by 1) t on t.source_filename = c.source_filename
group by c.source_filename"""


RECONCILE_STORED_BRONZE_SQL = (f"with {LAYERS_CTE}, {_MANIFEST_CTE} {_balance_sql('oil', 'oil_typed')} "
                               f"union all {_balance_sql('gas', 'gas_typed')}")


def stored_balance(spark: SparkSession, wh: Warehouse, feed: Feed, raw: DataFrame, run_id: str) -> DataFrame:
    """The balance of every file that `run_id` claimed, from the tables as they are stored now."""
    mine = (F.col("domain") == feed.domain) & (F.col("run_id") == run_id)
    return balance_files(ManifestStore(spark, wh.path("manifest")).state().where(mine), raw,
                         read_bronze(spark, wh, feed).where(F.col("run_id") == run_id),
                         spark.read.parquet(wh.path("quarantine")).where(mine))


def reconcile_stored_bronze(spark: SparkSession, data: str) -> DataFrame:
    """Per claimed file of both feeds: raw lines against stored bronze, quarantine and manifest rows."""
    use_utc(spark)
    wh = prepared_warehouse(spark, data, "balance")
    inventory, raw = read_table(spark, data, "file_inventory"), {f: raw_lines(spark, data, f) for f in (OIL, GAS)}
    for feed, lines in raw.items():
        ingest_feed(spark, wh, feed, inventory, lines, RUN_ID, NOW, keep_rejects=True)
    oil, gas = (stored_balance(spark, wh, feed, lines, RUN_ID) for feed, lines in raw.items())
    return oil.unionByName(gas)


_LATER = "2025-07-01 14:00:00+00"
RECOVER_INTERRUPTED_OIL_LOAD_SQL = f"""with {LAYERS_CTE}, {_MANIFEST_CTE},
c1 as ({_claim_sql('oil', RUN_ID, _CLOCK)}),
m2 as (
  select domain, source_filename, file_modified_at, md5_hash, status, run_id, claimed_at,
    processed_at, row_count_loaded, error_message from c1
  union all
  select * from m where not exists (
    select 1 from c1 where c1.domain = m.domain and c1.source_filename = m.source_filename)),
c2 as ({_claim_sql('oil', 'run-0002', _LATER, 'm2')})
select t.*, c1.file_modified_at, '{RUN_ID}' as run_id, TIMESTAMPTZ '{_CLOCK}' as ingestion_timestamp_utc
from oil_typed t join c1 on t.source_filename = c1.source_filename
union all
select t.*, c2.file_modified_at, 'run-0002', TIMESTAMPTZ '{_LATER}'
from oil_typed t join c2 on t.source_filename = c2.source_filename"""


def recover_interrupted_oil_load(spark: SparkSession, data: str) -> DataFrame:
    """Bronze after a load that stopped before its commit and a later complete load."""
    use_utc(spark)
    wh = prepared_warehouse(spark, data, "oil-recover")
    inventory = read_table(spark, data, "file_inventory")
    raw = raw_lines(spark, data, OIL)
    ingest_feed(spark, wh, OIL, inventory, raw, RUN_ID, NOW, stop_before_commit=True)
    later = datetime(2025, 7, 1, 14, 0, tzinfo=timezone.utc)
    ingest_feed(spark, wh, OIL, inventory, raw, "run-0002", later)
    return read_bronze(spark, wh, OIL).select(*OIL.bronze_columns)
