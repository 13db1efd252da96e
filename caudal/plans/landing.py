"""Loads of landed CSV files: bronze rows, a receipt for every file, and a refresh of the monthly figures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.feeds import GAS, OIL, Feed
from caudal.operators import bronze, gold
from caudal.operators.manifest import ManifestStore, route_files
from caudal.plans.layers import rebuild_unified
from caudal.plans.loads import NOW, RUN_ID, ingest_deliveries, prepared_warehouse, read_bronze
from caudal.plans.warehouse import Warehouse
from caudal.session import use_utc
from caudal.sources.sinks import rebuild_table, write_by_date
from caudal.sources.tables import raw_lines, read_table


def load_landing_table(spark: SparkSession, data: str, wh: Warehouse, feed: Feed, run_id: str = RUN_ID,
                       now: datetime = NOW, stop_before_commit: bool = False) -> None:
    """Load the claimed files of the `landing_files` table, which holds whole CSV files as text."""
    files = read_table(spark, data, "landing_files")
    ingest_deliveries(spark, wh, feed, files.select("uri", "updated"),
                      lambda claimed: files.join(claimed.select("uri"), "uri", "left_semi"), run_id, now, stop_before_commit)


def scan_raw_csv_files(spark: SparkSession, data: str) -> DataFrame:
    """Oil bronze after one load of the landed CSV files; a bad header stops only its own file."""
    use_utc(spark)
    wh = prepared_warehouse(spark, data, "csv-oil")
    load_landing_table(spark, data, wh, OIL)
    rows = read_bronze(spark, wh, OIL)
    if "observaciones" not in rows.columns:
        rows = rows.withColumn("observaciones", F.lit(None).cast("string"))
    keys, lineage = OIL.bronze_columns[:-4], OIL.bronze_columns[-4:]
    return rows.select(*keys, "observaciones", *lineage)


def delivery_receipts(spark: SparkSession, wh: Warehouse, files: DataFrame, run_id: str) -> DataFrame:
    """What a run made of each of `files(uri, updated, content)`, from the stored manifest, bronze and quarantine."""
    mine = F.col("run_id") == run_id
    state = ManifestStore(spark, wh.path("manifest")).state().where(mine).select(
        "domain", F.col("source_filename").alias("uri"), "md5_hash", "status", "row_count_loaded")
    rejected = (spark.read.parquet(wh.path("quarantine")).where(mine)
                .groupBy("domain", F.col("source_filename").alias("uri")).agg(F.count("*").alias("rejected")))
    known = route_files(files, [OIL, GAS]).select("uri", "domain")
    sizes = files.select("uri", F.octet_length("content").cast("bigint").alias("size_bytes"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (known.join(sizes, "uri").join(state, ["domain", "uri"], "left").join(rejected, ["domain", "uri"], "left")
            .select(F.col("uri").alias("source_filename"), "domain", "size_bytes", "md5_hash",
                    F.when(F.col("domain").isNull(), F.lit("not_routed"))
                    .otherwise(F.coalesce("status", F.lit("not_claimed"))).alias("outcome"),
                    count("row_count_loaded").alias("lines_loaded"), count("rejected").alias("lines_quarantined")))


def landing_delivery_receipt(spark: SparkSession, data: str) -> DataFrame:
    """One row per landed file of either feed: skipped, loaded, empty or failed, with its hash and line counts."""
    use_utc(spark)
    wh = prepared_warehouse(spark, data, "csv-receipt")
    for feed in (OIL, GAS):
        load_landing_table(spark, data, wh, feed)
    return delivery_receipts(spark, wh, read_table(spark, data, "landing_files"), RUN_ID)


def fill_bronze(spark: SparkSession, wh: Warehouse, feed: Feed, raw: DataFrame, run_id: str, now: datetime) -> None:
    """Start a warehouse from lines that are already known: every typed one goes to bronze."""
    typed = bronze.typed_rows(raw, feed).withColumn("file_modified_at", F.lit(None).cast("timestamp"))
    write_by_date(bronze.stamp_lineage(typed, run_id, now).select(*feed.bronze_columns), wh.path(f"{feed.domain}_bronze"), in_periods=True)


def publish_monthly(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rebuild silver, the unified table and the monthly summary from the newest load of every file."""
    rows = {f.domain: bronze.newest_loads(read_bronze(spark, wh, f)) for f in (OIL, GAS)}
    unified = rebuild_unified(spark, wh, rows)["unified"]
    monthly = rebuild_table(gold.monthly_figures(unified), wh.path("monthly"))
    return gold.ordered_summary(monthly, gold.MONTHLY_KEYS)


def refresh_from_landing_files(spark: SparkSession, data: str) -> DataFrame:
    """The monthly summary after a filled warehouse has taken in newly landed CSV files of both feeds."""
    use_utc(spark)
    wh = prepared_warehouse(spark, data, "landing-refresh")
    for feed in (OIL, GAS):
        fill_bronze(spark, wh, feed, raw_lines(spark, data, feed), "run-0000", NOW - timedelta(days=1))
        load_landing_table(spark, data, wh, feed)
    return publish_monthly(spark, wh)
