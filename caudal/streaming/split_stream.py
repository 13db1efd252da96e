"""Continuous bronze load that keeps what it rejects.

Every batch of raw lines is divided once: lines that type go to bronze, the others to the quarantine
with their raw text and the reason. Both parts are written under the batch's number. A batch that was
interrupted is read again from the checkpoint and replaces what it had written, in both tables; a
finished batch never runs again. So each line stands in exactly one table, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caudal.feeds import Feed
from caudal.operators.bronze import quarantine_rows, typed_rows
from caudal.sources.sinks import table_exists


def start_split_stream(stream: DataFrame, feed: Feed, bronze: str, quarantine: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Divide each arriving batch of raw lines between the tables `bronze` and `quarantine`."""
    def divide(batch: DataFrame, number: int) -> None:
        for rows, path in ((typed_rows(batch, feed), bronze), (quarantine_rows(batch, feed), quarantine)):
            rows.write.mode("overwrite").parquet(f"{path}/batch={number}")

    writer = stream.writeStream.foreachBatch(divide).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batches(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows of all batches written so far, with the columns of `like`."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
