"""Quality classifier: document scores learned from preference pairs (Bradley-Terry).

Of every labelled good and bad document that meet in a pair, the good one is preferred. The chance
of that is the logistic function of the difference of their scores, a score being a weighted sum of
features of the text's form: its length, the characters and words it is made of, and how often
lines, words and word pairs repeat. So a logistic regression on feature differences, without an
intercept, gives the weights. The level between good and bad is the quantile of the labelled
documents' scores at the share of bad labels; scores are returned as the chance to beat that level.

NULL and empty texts are scored like any other. Without both labels every score is 0.5. Repeated
rows score alike, and other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.functions.joins import broadcast_if_small
from caudal.llm.storage import working_folder

PAIRS = 8  # preference pairs per labelled document
FEATURES = ("log_words", "log_chars", "few_words", "word_length", "long_words", "letters", "upper", "digits", "symbols",
            "marks", "bars", "other", "symbol_words", "upper_words", "marked_words", "distinct_words", "next_same",
            "distinct_pairs", "commonest_word", "repeated_lines", "words_per_line")

_LETTERS = re.compile(r"[^\W\d_]+")


def form(text: str | None) -> list[float]:
    """The features of one text, in the order of FEATURES; shares lie between 0 and 1."""
    text = text or ""
    words, chars = text.split(), Counter(text)
    lines = [line for line in text.split("\n") if line.strip()]
    n, size = max(len(words), 1), max(len(text) - sum(c for x, c in chars.items() if x.isspace()), 1)
    of = lambda test: sum(c for x, c in chars.items() if test(x)) / size
    letters = of(str.isalpha)
    upper, digits, symbols = of(str.isupper), of(str.isdigit), of("#*$%&<>=+~^@\\{}[]_/".__contains__)
    marks, bars = of("!?".__contains__), of("|".__contains__)
    count, pairs = Counter(words), set(zip(words, words[1:]))
    plain = sum(c for w, c in count.items() if w.strip(".,;:").isalpha())
    no_letter = sum(c for w, c in count.items() if not _LETTERS.search(w))
    return [
        math.log1p(len(words)), math.log1p(len(text)), 1 / n, size / n / 10, sum(c for w, c in count.items() if len(w) > 20) / n,
        letters, upper, digits, symbols, marks, bars, max(0.0, 1 - letters - digits - symbols - marks - bars),
        no_letter / n, sum(c for w, c in count.items() if len(w) > 1 and w.isupper()) / n, 1 - (plain + no_letter) / n,
        len(count) / n, sum(a == b for a, b in zip(words, words[1:])) / n, len(pairs) / max(len(words) - 1, 1),
        max(count.values(), default=0) / n, 1 - len(set(lines)) / max(len(lines), 1), math.log1p(n / max(len(lines), 1)),
    ]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = pa.array([form(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), forms], ["row", "x"])


def with_features(docs: DataFrame) -> DataFrame:
    """(row, x): the `row` of every document of `docs(row, text)` with the features of its text."""
    kind = docs.schema["row"].dataType.simpleString()
    return docs.select("row", "text").mapInArrow(_features, f"row {kind}, x array<double>")


def preference_pairs(labelled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """(label, features): differences between a good and a bad document of `labelled(row, x)`.

    Both kinds are numbered in random order, that of their ids' hashes: within ranges of hashes,
    each starting at the number of documents in the ranges before it. In PAIRS rounds, every
    document of the larger kind meets another of the smaller one. Every second difference is
    turned over and gets label 0.
    """
    kind, place = F.col("row.good"), F.xxhash64("row.doc_id")
    ranged = labelled.select(kind.alias("good"), F.shiftright(place, 54).alias("range"), place.alias("place"), "row.doc_id", "x")
    before = Window.partitionBy("good").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("good", "range").count().select("good", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("good", "range").orderBy("place", "doc_id")
    numbered = ranged.withColumn("n", F.row_number().over(order) - 1).join(F.broadcast(starts), ["good", "range"]).select(
        "good", "x", (F.col("start") + F.col("n")).alias("i"))
    good, bad = (numbered.where(F.col("good") == kind).select(F.col("i").alias(i), F.col("x").alias(x))
                 for kind, i, x in ((1, "i", "a"), (0, "j", "b")))
    most = max(n_good, n_bad)
    met = labelled.sparkSession.range(PAIRS * most).select(
        "id", (F.col("id") % n_good).alias("i"), ((F.col("id") + F.floor(F.col("id") / most)) % n_bad).alias("j"))
    sign = F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0)
    return met.join(good, "i").join(bad, "j").select(
        (F.col("id") % 2 == 0).cast("double").alias("label"),
        array_to_vector(F.zip_with("a", "b", lambda a, b: (a - b) * sign)).alias("features"))


def _weighted(x: str, weights: list[float]) -> F.Column:
    terms = F.zip_with(x, F.array(*map(F.lit, weights)), lambda a, w: a * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, t: total + t)


def quantile(values: DataFrame, share: float, n: int) -> float:
    """The exact quantile of the `n` rows of `values(s)`; only rows close to it meet in one task."""
    near = 0.001 + 2 / n
    low, high = values.agg(F.percentile_approx("s", [max(share - near, 0.0), min(share + near, 1.0)], 10_000)).first()[0]
    below, close = values.agg(F.count_if(F.col("s") < low), F.count_if(F.col("s").between(low, high))).first()
    place = (share * (n - 1) - below) / max(close - 1, 1)
    return values.where(F.col("s").between(low, high)).agg(F.percentile("s", F.lit(min(max(place, 0.0), 1.0)))).first()[0]


def learn_preferences(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """Weights of the features and the level between bad and good, from all `labels(doc_id, good)`."""
    spark = docs.sparkSession
    judged = labels.where("good in (0, 1)").select("doc_id", F.col("good").cast("int").alias("good"))
    with working_folder(spark, "preferences") as folder:
        chosen = docs.select("doc_id", "text").join(broadcast_if_small(judged), "doc_id")
        with_features(chosen.select(F.struct("doc_id", "good").alias("row"), "text")).write.parquet(folder)
        labelled = spark.read.parquet(folder)
        n_good, n_bad = labelled.agg(F.count_if(F.col("row.good") == 1), F.count_if(F.col("row.good") == 0)).first()
        if not n_good or not n_bad:
            return [0.0] * len(FEATURES), 0.0
        model = LogisticRegression(fitIntercept=False, regParam=1e-4).fit(preference_pairs(labelled, n_good, n_bad))
        weights = model.coefficients.toArray().tolist()
        level = quantile(labelled.select(_weighted("x", weights).alias("s")), n_bad / (n_good + n_bad), n_good + n_bad)
    return weights, level


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of `docs(doc_id, text)`, learned from `labels(doc_id, good)`."""
    weights, level = learn_preferences(docs, labels)
    scored = with_features(docs.select(F.col("doc_id").alias("row"), "text"))
    return scored.select(F.col("row").alias("doc_id"), (1 / (1 + F.exp(level - _weighted("x", weights)))).alias("score"))


def document_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of a third of the documents are held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    return quality_scores(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
