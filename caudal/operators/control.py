"""Monitoring of the manifest, the run log and the reach of the landing files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.feeds import LEASE_MINUTES, Feed
from caudal.functions import timestamp_literal, utc_day, whole_minutes_between


def manifest_status_summary(state: DataFrame) -> DataFrame:
    """Files, loaded rows and latest activity per domain and status."""
    return state.groupBy("domain", "status").agg(
        F.count("*").cast("bigint").alias("files"),
        F.coalesce(F.sum("row_count_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.min("claimed_at").alias("first_claimed_at"),
        F.max("claimed_at").alias("last_claimed_at"),
        F.max("processed_at").alias("last_processed_at"))


def stale_claims(state: DataFrame, inventory: DataFrame, now: datetime,
                 lease_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Open claims with their lease age, expiry and whether a newer file takes over."""
    open_claims = state.where(F.col("status") == "processing")
    listed = inventory.select(F.col("uri").alias("source_filename"), "updated",
                              F.lit(True).alias("_listed"))
    j = open_claims.join(listed, "source_filename", "left")
    minutes = whole_minutes_between(F.col("claimed_at"), timestamp_literal(now)).cast("bigint")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    return j.select(
        "domain", "source_filename", "claimed_at", minutes.alias("lease_minutes"),
        (minutes > lease_minutes).alias("expired"), is_listed.alias("listed"),
        (is_listed & F.coalesce(F.col("updated") > F.col("file_modified_at"), F.lit(False)))
        .alias("newer_file"))


def run_log_daily_load(run_log: DataFrame) -> DataFrame:
    """Load activity per UTC day and domain; an exactly repeated log row counts once."""
    return (run_log.distinct()
            .groupBy(utc_day(F.col("event_timestamp")).alias("day"), "domain").agg(
                F.count_distinct("run_id").alias("runs"),
                F.sum("files_claimed").cast("bigint").alias("files_claimed"),
                F.sum("files_processed").cast("bigint").alias("files_processed"),
                F.sum("files_rejected").cast("bigint").alias("files_rejected"),
                F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
                F.count_if(F.col("files_claimed") == 0).cast("bigint").alias("empty_runs")))


def unreachable_files(raw: DataFrame, inventory: DataFrame, feed: Feed) -> DataFrame:
    """Files with raw lines that no load can claim: unlisted, or rejected by the pattern.

    Lines are counted per file map-side first, so the join sees one row per file.
    """
    per_file = raw.groupBy("source_filename").agg(F.count("*").alias("raw_rows"))
    listed = inventory.select(F.col("uri").alias("source_filename"), F.lit(True).alias("_listed"))
    j = per_file.join(listed, "source_filename", "left")
    reason = (F.when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(~F.col("source_filename").like(feed.pattern), F.lit("unrouted")))
    return (j.select(F.lit(feed.domain).alias("domain"), "source_filename",
                     reason.alias("reason"), F.col("raw_rows").cast("bigint"))
            .where(F.col("reason").isNotNull()))
