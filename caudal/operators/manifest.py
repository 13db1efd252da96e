"""The file manifest: routing, claims, commits and the run log.

The manifest is stored as append-only row versions: every claim and every
commit appends the new state of the rows it touches, tagged with a version
number. The state is the latest version per (domain, source_filename), so the
previous state stays readable until a commit has been fully written, and no
row is ever deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.feeds import EMPTY_FILE_ERROR, LEASE_MINUTES, RETRYABLE_STATUSES, Feed
from caudal.functions import timestamp_literal, whole_minutes_between
from caudal.sources.sinks import table_exists

MANIFEST_KEY = ["domain", "source_filename"]
MANIFEST_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("source_filename", T.StringType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("md5_hash", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("claimed_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("row_count_loaded", T.LongType()),
    T.StructField("error_message", T.StringType()),
])
MANIFEST_COLUMNS = MANIFEST_SCHEMA.fieldNames()

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("files_claimed", T.LongType()),
    T.StructField("files_processed", T.LongType()),
    T.StructField("files_rejected", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("run_status", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
])


def route_files(inventory: DataFrame, feeds: list[Feed]) -> DataFrame:
    """Label each stored object with the feed whose pattern it matches, else NULL."""
    domain = F.lit(None).cast("string")
    for feed in reversed(feeds):
        domain = F.when(F.col("uri").like(feed.pattern), F.lit(feed.domain)).otherwise(domain)
    return inventory.select("uri", "updated", domain.alias("domain"))


def feed_files(inventory: DataFrame, feed: Feed) -> DataFrame:
    """Listed files a feed may load (case-sensitive LIKE; `%` spans folders)."""
    return inventory.where(F.col("uri").like(feed.pattern))


def latest_state(versions: DataFrame) -> DataFrame:
    """The current manifest: the newest version of each (domain, source_filename)."""
    latest = F.max_by(F.struct(*MANIFEST_COLUMNS), F.col("version")).alias("row")
    return versions.groupBy(*MANIFEST_KEY).agg(latest).select("row.*")


def claim_files(inventory: DataFrame, state: DataFrame, feed: Feed, run_id: str,
                now: datetime, lease_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Files of `feed` that this run claims, with the claim kind 'new' or 'reclaim'.

    A listed, routed file is claimed when the feed has no manifest row for
    it, when its stored time is strictly older than the listing, when its
    status is retryable, or when its 'processing' lease is older than
    `lease_minutes` whole minutes. The hash is stored, never compared.
    Returned rows carry every manifest column: the claim refreshes time,
    hash, run and claim time, clears the error and keeps the last commit.
    """
    files = feed_files(inventory, feed)
    prior = state.where(F.col("domain") == feed.domain).select(
        F.col("source_filename").alias("uri"), F.lit(True).alias("_known"),
        *[F.col(c).alias(f"_p_{c}") for c in ("file_modified_at", "status", "claimed_at",
                                               "processed_at", "row_count_loaded")])
    j = files.join(prior, "uri", "left")
    now_col = timestamp_literal(now)
    lease_expired = ((F.col("_p_status") == "processing")
                     & (whole_minutes_between(F.col("_p_claimed_at"), now_col) > lease_minutes))
    claimable = (F.col("_known").isNull()
                 | (F.col("_p_file_modified_at") < F.col("updated"))
                 | F.col("_p_status").isin(*RETRYABLE_STATUSES)
                 | lease_expired)
    return j.where(claimable).select(
        F.lit(feed.domain).alias("domain"),
        F.col("uri").alias("source_filename"),
        F.col("updated").alias("file_modified_at"),
        F.col("md5_hash"),
        F.lit("processing").alias("status"),
        F.lit(run_id).alias("run_id"),
        now_col.alias("claimed_at"),
        F.col("_p_processed_at").alias("processed_at"),
        F.col("_p_row_count_loaded").alias("row_count_loaded"),
        F.lit(None).cast("string").alias("error_message"),
        F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("reclaim")).alias("claim"),
    )


def claim_new_files(inventory: DataFrame, state: DataFrame, feed: Feed, run_id: str,
                    now: datetime) -> DataFrame:
    """Claims of files the feed has never seen."""
    return claim_files(inventory, state, feed, run_id, now).where(F.col("claim") == "new")


def reclaim_files(inventory: DataFrame, state: DataFrame, feed: Feed, run_id: str,
                  now: datetime, lease_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Claims of known files: newer listing, retryable status or expired lease."""
    return (claim_files(inventory, state, feed, run_id, now, lease_minutes)
            .where(F.col("claim") == "reclaim"))


def claimed_files(state: DataFrame, domain: str, run_id: str) -> DataFrame:
    """This run's open claims: the files it may read."""
    return state.where((F.col("domain") == domain) & (F.col("run_id") == run_id)
                       & (F.col("status") == "processing"))


def rows_per_file(bronze: DataFrame, run_id: str) -> DataFrame:
    """Bronze rows this run loaded per file.

    Each run appends its own files, so the `run_id` filter skips the other
    runs' row groups from their Parquet statistics.
    """
    return (bronze.where(F.col("run_id") == run_id)
            .groupBy("source_filename").agg(F.count("*").alias("n")))


def commit_manifest(claims: DataFrame, counts: DataFrame, now: datetime,
                    checked: DataFrame | None = None) -> DataFrame:
    """Close each claim from the rows its file loaded in this run.

    `checked(source_filename, md5_hash, problem)` adds what reading the files showed: a file
    with a problem is closed as 'failed' with that reason.
    """
    j = claims.join(counts, "source_filename", "left")
    md5, problem = F.col("md5_hash"), F.lit(None).cast("string")
    if checked is not None:
        j = j.join(checked.select("source_filename", F.col("md5_hash").alias("_md5"), F.col("problem").alias("_problem")),
                   "source_filename", "left")
        md5, problem = F.coalesce("_md5", "md5_hash"), F.col("_problem")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    loaded = n > 0
    return j.select(
        "domain", "source_filename", "file_modified_at", md5.alias("md5_hash"),
        F.when(problem.isNotNull(), F.lit("failed")).when(loaded, F.lit("processed"))
        .otherwise(F.lit("processed_with_errors")).alias("status"),
        "run_id", "claimed_at",
        timestamp_literal(now).alias("processed_at"),
        n.alias("row_count_loaded"),
        F.when(~loaded, F.coalesce(problem, F.lit(EMPTY_FILE_ERROR))).alias("error_message"),
    )


def run_log_row(state: DataFrame, domain: str, run_id: str, now: datetime) -> DataFrame:
    """The one run-log row of a run and domain, also when nothing was claimed."""
    mine = state.where((F.col("domain") == domain) & (F.col("run_id") == run_id))
    return mine.agg(
        F.count("*").cast("bigint").alias("files_claimed"),
        F.count_if(F.col("status") == "processed").cast("bigint").alias("files_processed"),
        F.count_if(F.col("status").isin("processed_with_errors", "failed")).cast("bigint").alias("files_rejected"),
        F.coalesce(F.sum("row_count_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    ).select(F.lit(run_id).alias("run_id"), F.lit(domain).alias("domain"),
             "files_claimed", "files_processed", "files_rejected", "rows_loaded",
             F.lit("SUCCESS").alias("run_status"), timestamp_literal(now).alias("event_timestamp"))


class ManifestStore:
    """The manifest table at `path`, as versioned row appends.

    Each append is written to its own `version=N` folder. `compact` writes one
    domain's current state as one more version and records it as that domain's
    snapshot; older versions of the domain are then no longer read, and the
    other domains keep theirs. Older folders are kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._next: int | None = None

    @property
    def snapshots_path(self) -> str:
        return self.path.rstrip("/") + "_snapshots"

    def _snapshots(self) -> dict[str, int]:
        """The first version to read for each compacted domain."""
        if not table_exists(self.spark, self.snapshots_path):
            return {}
        rows = (self.spark.read.schema("domain string, version bigint").parquet(self.snapshots_path)
                .groupBy("domain").agg(F.max("version").alias("version")).collect())
        return {r["domain"]: r["version"] for r in rows}

    def versions(self) -> DataFrame:
        schema = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("version", T.LongType())])
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        # the schema is given: a folder whose only writes held no rows has none to infer
        rows = self.spark.read.schema(schema).parquet(self.path)
        first = self._snapshots()
        for domain, version in first.items():
            rows = rows.where((F.col("domain") != domain) | (F.col("version") >= version))
        return rows

    def state(self) -> DataFrame:
        return latest_state(self.versions())

    def next_version(self) -> int:
        """The version number of the next append.

        Read once from the table, then counted by this store: a domain has one
        writer, and versions only order the rows of one (domain, file) key.
        """
        if self._next is None:
            top = self.versions().agg(F.max("version")).first()[0]
            self._next = 0 if top is None else int(top) + 1
        return self._next

    def append(self, rows: DataFrame) -> int:
        """Write the new state of some rows as the next version; return its number."""
        version = self.next_version()
        (rows.select(*MANIFEST_COLUMNS).withColumn("version", F.lit(version).cast("bigint"))
         .write.mode("append").partitionBy("version").parquet(self.path))
        self._next = version + 1
        return version

    def versions_since_snapshot(self, domain: str) -> int:
        return self.next_version() - self._snapshots().get(domain, 0)

    def compact(self, domain: str) -> int:
        """Write one domain's current state as one version and make it that domain's read start.

        Other domains keep their versions, so a load of another feed that is still open
        loses no commit.
        """
        version = self.append(self.state().where(F.col("domain") == domain))
        self.spark.createDataFrame([(domain, version)], "domain string, version bigint") \
            .write.mode("append").parquet(self.snapshots_path)
        return version

    def seed(self, manifest: DataFrame) -> None:
        """Start from an existing manifest table; exact copies collapse to one row."""
        self.append(manifest.select(*MANIFEST_COLUMNS).dropDuplicates(MANIFEST_KEY))
