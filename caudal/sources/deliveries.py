"""CSV deliveries: whole files as rows, checked and split by each file's own header.

`files` always has one row per file: `uri`, `updated` and `content`, the text of the file. They come
from a folder (`read_deliveries`) or from any table of that shape. Columns bind by header name, in any
order, ignoring case and white space; a file may also bring columns of its own.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.feeds import Feed

# Lines of one file that stay together; a long file is split into such pieces, typed by many tasks.
LINES_PER_PIECE = 20_000
# One field and the comma before it; a quoted field may hold commas and doubled quotes.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
STORED_FILE = "uri string, updated timestamp, size_bytes bigint"


def file_inventory(spark: SparkSession, root: str, with_hash: bool = False) -> DataFrame:
    """Every file under `root`, empty ones included: `uri`, `updated`, `size_bytes`, `md5_hash`.

    Hashing reads every file, so the hash is NULL unless asked for.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    rows = []
    while files.hasNext():
        file = files.next()
        when = datetime.fromtimestamp(file.getModificationTime() / 1000, timezone.utc)
        rows.append((file.getPath().toString(), when, file.getLen()))
    listed = spark.createDataFrame(rows, STORED_FILE)
    if not with_hash:
        return listed.withColumn("md5_hash", F.lit(None).cast("string"))
    hashes = read_deliveries(spark, root, listed).select("uri", F.md5("content").alias("md5_hash"))
    return listed.join(hashes, "uri")


def read_deliveries(spark: SparkSession, root: str, wanted: DataFrame) -> DataFrame:
    """The files `wanted(uri, updated)` under `root` with their `content`; empty files have empty text.

    Files older than every wanted one are not opened.
    """
    oldest = wanted.agg(F.unix_seconds(F.min("updated"))).first()[0] or 0
    since = datetime.fromtimestamp(oldest - 1, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("modifiedAfter", since).option("timeZone", "UTC").load(root)
              .select(F.col("path").alias("uri"), F.col("content").cast("string").alias("content")))
    return (wanted.select("uri", "updated").join(stored, "uri", "left")
            .withColumn("content", F.coalesce("content", F.lit(""))))


def fields(line: Column) -> Column:
    """The values of a comma-separated line; quotes around a value go, an empty value is NULL."""
    def plain(v: Column) -> Column:
        quoted = v.startswith('"') & v.endswith('"') & (F.length(v) > 1)
        return F.when(quoted, F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)),
                       lambda v: F.nullif(plain(v), F.lit("")))


def _lines(content: Column) -> Column:
    """The lines of a file that are not blank, without a byte order mark."""
    return F.filter(F.split(F.ltrim(content, F.lit("\ufeff")), "\r?\n"), lambda x: x.rlike(r"\S"))


def check_headers(files: DataFrame, feed: Feed) -> DataFrame:
    """Per file its hash, size, header names and what is wrong with them.

    Columns: `source_filename`, `md5_hash`, `size_bytes`, `header`, `problem`. A file without any line
    has no header and no problem. A feed column that is missing or given twice is one.
    """
    name = lambda v: F.lower(F.regexp_replace(F.coalesce(v, F.lit("")), r"(?U)\s+", ""))
    first = F.regexp_extract(F.ltrim("content", F.lit("\ufeff")), r"[^\r\n]*\S[^\r\n]*", 0)
    columns = F.array(*map(F.lit, feed.raw_columns))
    times = lambda c: F.size(F.filter("header", lambda h: h == c))
    listed = lambda label, test: F.when(F.size(F.filter(columns, test)) > 0, F.concat(
        F.lit(f"{label}: "), F.array_join(F.filter(columns, test), ", ")))
    problem = F.concat_ws("; ", listed("MISSING_COLUMNS", lambda c: times(c) == 0), listed("REPEATED_COLUMNS", lambda c: times(c) > 1))
    return (files.select(F.col("uri").alias("source_filename"), F.md5("content").alias("md5_hash"),
                         F.octet_length("content").cast("bigint").alias("size_bytes"),
                         F.when(first != "", F.transform(fields(first), name)).alias("header"))
            .withColumn("problem", F.when(F.col("header").isNotNull(), F.nullif(problem, F.lit("")))))


def added_columns(checked: DataFrame, feed: Feed) -> list[str]:
    """Header names of sound files beyond the feed's columns and those that bronze sets itself."""
    own = {*feed.raw_columns, *feed.bronze_columns, "periodo", ""}
    names = checked.where("problem is null").select(F.explode("header").alias("name")).distinct().collect()
    return sorted({r["name"] for r in names} - own)


def delivered_lines(files: DataFrame, checked: DataFrame, feed: Feed, added: list[str]) -> DataFrame:
    """Raw text lines of sound files, blank ones left out: the feed's columns, `added` ones, `source_filename`."""
    sound = checked.where("header is not null and problem is null").select(F.col("source_filename").alias("uri"), "header")
    pieces = (files.select("uri", _lines(F.col("content")).alias("lines")).join(sound, "uri")
              .select("uri", "header", F.explode(F.transform(
                  F.sequence(F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(LINES_PER_PIECE)),
                  lambda i: F.slice("lines", i, F.lit(LINES_PER_PIECE)))).alias("piece"))
              .hint("rebalance"))
    lines = pieces.select("uri", "header", F.explode("piece").alias("line")).select("uri", "header", fields(F.col("line")).alias("v"))
    value = lambda c: F.get("v", F.array_position("header", c).cast("int") - 1)
    return lines.select(*[value(c).alias(c) for c in (*feed.raw_columns, *added)], F.col("uri").alias("source_filename"))


def scan_raw_csv(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Raw text lines of all files under `root` whose header holds the feed's columns."""
    files = read_deliveries(spark, root, file_inventory(spark, root))
    return delivered_lines(files, check_headers(files, feed), feed, [])
