"""Running national monthly oil totals from a stream of raw oil lines.

A stateful streaming aggregation keeps (month, field) partial totals in the
checkpoint with no watermark, so a line for an old month still counts
whenever it arrives. Each micro-batch emits only the (month, field) groups
it changed; they are written under the batch id (a replayed batch rewrites
the same folder) and the totals of the touched months are recomputed from
the newest version of each group and written the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caudal.feeds import OIL
from caudal.operators.bronze import typed_rows
from caudal.operators.gold import SUM_TYPE, calendar_keys
from caudal.sources.sinks import table_exists

STATE_DDL = ("mes bigint, campo string, total decimal(38,9), rows bigint, batch_id bigint, "
             "batch bigint, anio bigint")


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row (highest batch id) per key; NULL key parts group together."""
    newest = F.max_by(F.struct(*[c for c in df.columns if c not in keys]), F.col("batch_id"))
    return df.groupBy(*keys).agg(newest.alias("v")).select(*keys, "v.*")


def month_field_state(spark: SparkSession, state_path: str,
                      months: DataFrame | None = None) -> DataFrame:
    """Newest (month, field) totals, optionally only for the given months.

    The month filter is applied to the stored versions before the newest
    version is picked, so it prunes year partitions at the scan.
    """
    # the schema is given: batches without any valid line leave no file to infer it from
    versions = spark.read.schema(STATE_DDL).parquet(state_path).drop("batch")
    if months is not None:
        versions = versions.join(months, ["anio", "mes"], "left_semi")
    return latest_versions(versions, ["anio", "mes", "campo"])


def monthly_totals(state: DataFrame) -> DataFrame:
    """National totals per month from the (month, field) state."""
    return state.groupBy("anio", "mes").agg(
        F.sum("total").cast(SUM_TYPE).alias("total_petroleo"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("campo").cast("bigint").alias("fields"))


def start_monthly_totals(stream: DataFrame, state_path: str, totals_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the monthly totals table current as raw oil lines stream in."""
    per_field = (calendar_keys(typed_rows(stream, OIL)).groupBy("anio", "mes", "campo")
                 .agg(F.sum("petroleo_mbd").alias("total"), F.count("*").alias("rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # versions are partitioned by year: the lookup of touched months reads
        # only those years (dynamic partition pruning)
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").partitionBy("anio").parquet(f"{state_path}/batch={batch_id}"))
        touched = batch.select("anio", "mes").distinct()
        state = month_field_state(spark, state_path, touched)
        (monthly_totals(state).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}"))

    writer = (per_field.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current totals: the newest version of each month."""
    if not table_exists(spark, totals_path):
        return spark.createDataFrame([], "anio bigint, mes bigint, total_petroleo decimal(38,9), "
                                         "rows bigint, fields bigint")
    latest = latest_versions(spark.read.parquet(totals_path).drop("batch"), ["anio", "mes"])
    latest = latest.withColumn("anio", F.col("anio").cast("bigint"))
    return latest.select("anio", "mes", "total_petroleo", "rows", "fields")
