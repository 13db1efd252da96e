"""Continuous bronze load: type raw lines as they arrive, append them exactly once.

The file sink records every committed batch in its metadata log next to the
data, and the checkpoint records which source files each batch read. A
restart replays an unfinished batch into the same files and skips finished
ones, so no row is lost or repeated whatever the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caudal.feeds import Feed
from caudal.operators.bronze import typed_rows


def start_bronze_stream(stream: DataFrame, feed: Feed, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Type and filter each arriving batch of raw lines and append it to `sink`."""
    writer = (typed_rows(stream, feed).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now stream to read everything that has landed."""
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a streaming file sink (read through its metadata log)."""
    return spark.read.parquet(sink)
