"""Quality rules: repetition and length rules, then a likelihood ratio of hashed n-grams.

The ratio compares two multinomials over hashed word and word-pair buckets: one
counted on trusted documents (labelled quality 1, up to MAX_TRUSTED_DOCUMENTS of them,
a random choice by their ids), one on the whole corpus. A
document's score is the mean log ratio of its n-grams; documents under a fixed
score go. Only DataFrame functions run; the bucket table has a fixed size, so it
reaches every task as one constant.

NULL and empty texts have no words, fail the length rule and are not kept.
Repeated rows are judged alike. Without trusted documents every ratio is 0.
Columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
MIN_SCORE = -0.7
MAX_TRUSTED_DOCUMENTS = 20_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\x09-\\x0D]+"), "")


def _ngram_buckets(text: Column) -> Column:
    """Hash buckets of letter runs and symbol runs, and of each run with its successor."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    codes = F.transform(runs, lambda w: F.xxhash64(w))
    return codes


def _ratio_terms(codes: str) -> Column:
    nxt = lambda i: F.get(F.col(codes), i + 1)
    pairs = F.transform(F.col(codes), lambda c, i: F.pmod(F.xxhash64(c, nxt(i)), F.lit(BUCKETS)).cast("int"))
    return F.concat(F.transform(F.col(codes), lambda c: F.pmod(c, F.lit(BUCKETS)).cast("int")), pairs)


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row holding `weights`: per bucket, log P(trusted) - log P(corpus), add-one smoothed."""
    known = F.broadcast(trusted.select(F.col("doc_id").alias("_known")).distinct()
                        .orderBy(F.xxhash64("_known"), "_known").limit(MAX_TRUSTED_DOCUMENTS))
    grams = (docs.select("doc_id", _ngram_buckets(F.col("text")).alias("codes"))
             .join(known, F.col("doc_id") == F.col("_known"), "left")
             .select(F.col("_known").isNotNull().cast("int").alias("t"), "codes")
             .select("t", F.explode(_ratio_terms("codes")).alias("b")))
    counts = grams.groupBy("b").agg(F.count("*").alias("raw"), F.sum("t").alias("target"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("b"))
    filled = every.join(counts, "b", "left").fillna(0)
    rows = F.array_sort(F.collect_list(F.struct("b", "raw", "target")))
    return (filled.agg(rows.alias("r"), F.sum("raw").alias("n"), F.sum("target").alias("m"))
            .select(F.transform("r", lambda x: F.when(F.col("m") == 0, 0.0).otherwise(
                F.log((x["target"] + 1) / (F.col("m") + BUCKETS))
                - F.log((x["raw"] + 1) / (F.col("n") + BUCKETS)))).alias("weights")))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """`docs` with `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed`, `score` (mean log ratio) and `kept`; columns of these names are replaced."""
    weights = ngram_weights(docs, trusted).first()["weights"]
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    df = docs.withColumns({"_w": _words(F.coalesce("text", F.lit(""))),
                           "_codes": _ngram_buckets(F.coalesce("text", F.lit("")))})
    df = df.withColumns({
        "n_words": F.size("_w").cast("bigint"),
        "word_chars": F.length(F.concat_ws("", "_w")).cast("bigint"),
        "n_symbols": F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]")).cast("bigint"),
        "_lines": F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                           lambda x: x.rlike("[^ \\x09-\\x0D]")),
        "_terms": _ratio_terms("_codes"),
        # every window of three words as (hash, position), equal windows side by side
        "_tri": F.sort_array(F.transform(
            F.slice("_w", F.lit(1), F.greatest(F.size("_w") - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get("_w", i + 1), F.get("_w", i + 2)).alias("h"),
                                  i.alias("i")))),
    })
    same = lambda x, i: F.coalesce(x["h"] == F.get("_tri", i)["h"], F.lit(False))
    df = df.withColumn("_at", F.sort_array(F.transform(
        F.filter("_tri", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    total = lambda xs, zero: F.aggregate(xs, zero, lambda a, x: a + x)
    df = df.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": total(F.transform("_at", lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3))).cast("bigint")), F.lit(0).cast("bigint")),
        "score": F.aggregate("_terms", F.lit(0.0), lambda a, b: a + F.get(table, b))
        / F.greatest(F.size("_terms"), F.lit(1)),
    })
    df = df.withColumn("base_failed", (F.col("n_words") < 50)
                       | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    df = df.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    return df.drop("_w", "_codes", "_lines", "_terms", "_tri", "_at")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(docs, trusted_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = quality_verdicts(docs.select("doc_id", "text", F.struct("*").alias("_row")),
                              trusted_documents(spark, folder))
    # a filter on a row's position stays above the counts; planned into them, it would compute them anew for each word
    placed = judged.select("kept", "_row", F.monotonically_increasing_id().alias("_at"))
    return placed.where("kept and _at >= 0").select("_row.*")
