"""Bronze: typing of raw text lines, row filtering, quarantine and lineage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.feeds import GRAIN, Feed
from caudal.functions import parse_date, parse_decimal, timestamp_literal
from caudal.functions.joins import broadcast_if_small


def quoted(name: str) -> str:
    """A column name that may hold any character, for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def type_rows(raw: DataFrame, feed: Feed, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every raw line typed, nothing filtered: failed values become NULL.

    Dimensions and the file name are copied unchanged; `carry` names further
    columns passed through after them.
    """
    cols = [parse_date("fecha").alias("fecha")]
    cols += [F.col(c) for c in GRAIN[1:]]
    cols += [parse_decimal(m).alias(m) for m in (feed.primary, *feed.secondary)]
    cols += [F.col("source_filename"), *[F.col(quoted(c)) for c in carry]]
    return raw.select(*cols)


def drop_invalid_rows(typed: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows whose date and primary measure are both known."""
    return typed.where(F.col("fecha").isNotNull() & F.col(feed.primary).isNotNull())


def typed_rows(raw: DataFrame, feed: Feed, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows that bronze keeps: repeats kept, bad rows dropped.

    A NULL raw date or primary measure can never type, so those two
    not-null conditions are stated on the raw columns, where the Parquet
    reader can apply them.
    """
    present = raw.where(F.col("fecha").isNotNull() & F.col(feed.primary).isNotNull())
    return drop_invalid_rows(type_rows(present, feed, carry), feed)


def quarantine_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """The raw lines that typing drops, with their raw text and the reason.

    Together with `typed_rows` this accounts for every raw line.
    """
    date = parse_date("fecha")
    primary = parse_decimal(feed.primary)
    return (raw.where(date.isNull() | primary.isNull())
            .select(F.lit(feed.domain).alias("domain"), "source_filename",
                    *GRAIN, F.col(feed.primary).alias("primary_raw"),
                    F.when(date.isNull(), F.lit("bad_date"))
                    .otherwise(F.lit("bad_primary_measure")).alias("reason")))


def stamp_lineage(df: DataFrame, run_id: str, now: datetime) -> DataFrame:
    """Add the run id and the ingestion clock; `file_modified_at` comes from the claim."""
    return df.withColumns({
        "run_id": F.lit(run_id),
        "ingestion_timestamp_utc": timestamp_literal(now),
    })


def restrict_to_claimed(raw: DataFrame, claimed: DataFrame) -> DataFrame:
    """Raw lines of claimed files, with each file's modification time attached.

    `claimed` has one row per file (`source_filename`, `file_modified_at`);
    the caller decides whether it is small enough to broadcast.
    """
    return raw.join(claimed.select("source_filename", "file_modified_at"),
                    "source_filename", "inner")


def bronze_rows(raw: DataFrame, claimed: DataFrame, feed: Feed, run_id: str,
                now: datetime, added: Sequence[str] = ()) -> DataFrame:
    """Bronze rows of one load: claimed lines, typed, filtered, with lineage; `added` columns stay text."""
    lines = restrict_to_claimed(raw, claimed)
    typed = typed_rows(lines, feed, carry=("file_modified_at", *added))
    return stamp_lineage(typed, run_id, now).select(*feed.bronze_columns, *map(quoted, added))


def newest_loads(bronze: DataFrame) -> DataFrame:
    """The rows of each file's newest load; a file that was sent again, or loaded again after a stop, counts once."""
    load = F.struct("ingestion_timestamp_utc", "run_id")
    newest = bronze.groupBy(F.col("source_filename").alias("_file")).agg(F.max(load).alias("_load"))
    return (bronze.join(broadcast_if_small(newest), (F.col("source_filename") == F.col("_file")) & (load == F.col("_load")))
            .select(*bronze.columns))
