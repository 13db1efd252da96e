"""Toxicity: a learned, weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: case and accents go, characters that look like Latin letters
and digits used as letters become those letters, everything else becomes a space.
From labelled documents the job learns beginnings of words (and whole words) that mark
toxic text, weighted by their log odds. Words that begin like a lexicon entry but are
common in clean text become exceptions of weight 0; the longest entry at a word decides.

The summed weight of the distinct entries found, divided by the logarithm of the length,
is compared with a level `t` fitted on the same labels: score = x / (x + t), so 0.5 is the
level itself. NULL and empty texts score 0; without labels every score is 0. Repeated rows
score alike, and other columns are ignored.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.storage import working_folder

MAX_TRAINING_DOCUMENTS = 20_000   # labelled documents used to learn, a random choice
MAX_ENTRIES = 20_000              # lexicon entries kept, most frequent first
MIN_ODDS = math.log(8)            # weight from which a word beginning enters the lexicon
PREFIXES = range(4, 9)

# Greek and Cyrillic letters that look like Latin ones, and digits and signs used as letters.
LOOKALIKES = dict(zip("авсеһіјкморԛѕтухуԝαβεικνορτυχ0134578@$", "abcehijkmopqstuxywabeiknoptuxoieastba s".replace(" ", "")))


class Folding(dict):
    """Translation table that folds a character when it first occurs."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code).lower())[0]
        base = LOOKALIKES.get(base, base)
        self[code] = base if base.isalpha() else " "
        return self[code]


def _fold(text: str, table: Folding) -> str:
    return f" {text.translate(table)} "


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word beginnings and whole words with the toxic and clean documents that hold them."""
    table, found = Folding(), (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(_fold(text or "", table).split())
            found[toxic].update({w[:n] for w in words for n in PREFIXES if len(w) >= n} | {f"{w} " for w in words})
    terms = list(found[0].keys() | found[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([found[1][t] for t in terms], pa.int64()),
                                      pa.array([found[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of word beginnings from `labelled(text, toxic)`; at most MAX_ENTRIES."""
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
              .mapInArrow(_terms, "term string, toxic bigint, clean bigint")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    odds = (F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1)))
    scored = counts.withColumn("weight", odds)
    marks = (scored.where((F.col("toxic") >= 3) & (F.col("weight") >= MIN_ODDS))
             .orderBy(F.desc("toxic"), "term").limit(MAX_ENTRIES).collect())
    lexicon = {r["term"]: r["weight"] for r in marks}
    clean = F.broadcast(labelled.sparkSession.createDataFrame(
        [(t,) for t in lexicon if not t.endswith(" ")] or [("",)], "stem string"))
    words = scored.where("term like '% ' and clean >= 2 and weight < 0")
    pieces = words.select("term", F.explode(F.array(*(F.substring("term", 1, k) for k in PREFIXES))).alias("stem"), "clean")
    for r in pieces.join(clean, "stem").select("term", "clean").distinct().orderBy(F.desc("clean")).limit(MAX_ENTRIES).collect():
        lexicon[r["term"]] = 0.0
    return lexicon


def toxic_weight(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """`docs(doc_id, text, ...)` rows as (doc_id, toxic, x): matched weight over log length."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            found.add_word(f" {term}", (len(term) + 1, term, weight))
        found.make_automaton()
        table = Folding()
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                folded, best = _fold(text or "", table), {}
                for end, (size, term, weight) in found.iter(folded) if lexicon else ():
                    start = end - size
                    if start not in best or best[start][0] < size:
                        best[start] = (size, term, weight)
                weights = {term: weight for _, term, weight in best.values()}
                out.append(sum(weights.values()) / math.log(20 + len(folded) / 6))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(out, pa.float64())],
                                             ["doc_id", "toxic", "x"])

    return docs.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        weigh, "doc_id bigint, toxic int, x double")


def fit_level(weighed: DataFrame) -> float:
    """The level of `x` that divides toxic from clean rows with the fewest errors."""
    bins = (weighed.groupBy(F.least(F.floor(F.col("x") * 50), F.lit(1000)).alias("b"))
            .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).orderBy("b").collect())
    errors = sum(r["n"] - r["t"] for r in bins)
    best, level, after = math.inf, 0.5, None
    for r in bins:
        errors += 2 * r["t"] - r["n"]  # rows of this bin now count as clean
        if errors < best:
            best, level, after = errors, (r["b"] + 1) / 50, None
        elif after is None:
            after = r["b"] / 50
            level = (level + after) / 2
    return max(level, 0.02)


def training_sample(labelled: DataFrame) -> DataFrame:
    """At most MAX_TRAINING_DOCUMENTS labelled rows; the choice reads only ids, so texts stay where they are."""
    usable = labelled.where("toxic in (0, 1)")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS)
    return usable.join(F.broadcast(chosen), "doc_id", "left_semi")


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of `docs(doc_id, text)`, learned from `labelled(doc_id, text, toxic)`."""
    spark = docs.sparkSession
    with working_folder(spark, "toxicity") as folder:
        training_sample(labelled).select("text", "toxic").write.parquet(folder)
        sample = spark.read.parquet(folder)
        lexicon = learn_lexicon(sample)
        level = fit_level(toxic_weight(sample.withColumn("doc_id", F.lit(0).cast("bigint")), lexicon)) if lexicon else 1.0
    scored = toxic_weight(docs.select("doc_id", "text", F.lit(0).alias("toxic")), lexicon)
    return scored.select("doc_id", (F.col("x") / (F.col("x") + level)).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are held out of learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    return toxicity_scores(docs, docs.join(F.broadcast(training_sample(labels)), "doc_id")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
